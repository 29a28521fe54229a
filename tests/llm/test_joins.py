"""Similarity join, benchmark leaks, page languages and the pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from baobab.llm import benchmark_leaks, components, page_language, similar_texts
from baobab.llm.components import connected_components
from tests.llm.conftest import prose, tokenizer_file


def changed(text: str, places: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for k in rng.sample(range(len(words)), places):
        words[k] = f"new{seed}"
    return " ".join(words)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (22, 20), (30, 30)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 1 for i in range(1, 13)}, 20: 20, 21: 20, 22: 20}


def test_few_links_need_few_tasks(spark, monkeypatch):
    tasks = []

    def stored(df):
        out = similar_texts.stored(df)
        tasks.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(components, "stored", stored)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.root for r in found} == {0} and len(found) == 31
    assert len(tasks) > 2 and max(tasks[1:]) <= components.LEAST_TASKS


def test_similar_texts_by_brute_force(docs_of):
    base = [prose(i, 150) for i in range(12)]
    texts = base + [base[0], base[0].upper()] + [changed(base[i % 12], p, 50 + i) for i, p in enumerate([1, 2, 3, 4, 5, 6, 8] * 6)] + ["only three words"] * 2 + ["", None]
    found = {r.doc_id: r for r in similar_texts.join_similar_texts(docs_of(texts)).collect()}
    sets = [frozenset(similar_texts.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        others = {b for b in sets if b != a and a and len(a & b) >= 0.8 * len(a | b)}
        assert found[i].n_links == len(others)
        for j, b in enumerate(sets):
            if a and (a == b or b in others) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i].group_id for i in range(len(texts))] == group
    assert sum(r.first for r in found.values()) == len(set(group))


def test_pruning_keeps_what_can_still_reach_the_threshold():
    limits = [similar_texts.fewest_matches(n, 0.8, 1e-6) for n in (16, 80, 160)]
    assert limits == sorted(limits) and 0 < limits[0] < 10 and 90 < limits[2] < 128
    assert similar_texts.reaches_threshold(160, 160, 0.8) == pytest.approx(1, abs=1e-9)


def test_one_of_each_group_on_odd_rows(odd_docs, docs_of):
    kept = similar_texts.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 7
    assert similar_texts.one_of_each_group(docs_of([])).count() == 0


QUESTION = "Tom has 12 apples and gives 5 of them to Mary before he walks 3 km to the market where Tom sells the remaining apples for a small price"


def test_leaks_with_other_values(spark, docs_of, odd_docs):
    other = QUESTION.replace("Tom", "Ahmed").replace("12", "40").replace("km", "miles")
    uneven = QUESTION.replace("Tom has", "Ahmed has")
    texts = [f"{prose(1)} {QUESTION} {prose(2)}", f"{prose(3)} {other}", prose(4), uneven, " ".join(QUESTION.split()[3:20])]
    items = spark.createDataFrame([(7, QUESTION), (8, prose(8, 40)), (9, "too short"), (10, None)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks.find_leaks(docs_of(texts), items).collect()}
    assert {i: r.item_id for i, r in found.items()} == {0: 7, 1: 7, 3: 7, 4: 7}
    assert (found[0].share, found[0].n_changed) == (1.0, 0)
    assert found[1].share == 1.0 and found[1].n_changed == 4
    assert found[3].share < 1.0 and found[3].n_changed == 0
    shuffled = benchmark_leaks.find_leaks(docs_of(texts), items, broadcast_rows=1)
    assert {r.doc_id for r in shuffled.collect()} == set(found)
    clean = benchmark_leaks.without_leaks(docs_of(texts), items)
    assert [r.doc_id for r in clean.collect()] == [2] and clean.columns == docs_of([]).columns
    assert benchmark_leaks.without_leaks(odd_docs, items).count() == 8
    assert benchmark_leaks.find_leaks(docs_of(texts), items.limit(0)).count() == 0


def test_leaks_of_questions_dense_in_names_and_numbers(spark, docs_of):
    # Made-up questions: the first has hardly a window with three literal words, the second has one literal word at all.
    train, paid = "Der Zug fährt um 8 Uhr von Berlin nach Hamburg", "In 2019 Anna Schmidt paid Max Weber 300 euros"
    other = "Der Bus fährt um 9 Uhr von Wien nach Salzburg"
    head = [" ".join(prose(5).split()[:n]) for n in range(20, 25)]
    texts = [f"{h} {question} {prose(6)}" for question in (train, paid, other) for h in head] + [prose(7)]
    items = spark.createDataFrame([(1, train), (2, paid)], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs_of(texts), items).collect()
    assert {r.doc_id: r.item_id for r in found} == {i: 2 if 5 <= i < 10 else 1 for i in range(15)}


def test_leaks_with_names_of_another_length(spark, docs_of):
    # A made-up question whose names and numbers are replaced by longer and shorter ones.
    question = "When Tom meets his friend near New York they share 12 of the pears that Tom bought for 3 dollars from a farmer named Lee"
    changes = [("Tom", "Mary Ann"), ("New York", "Paris"), ("12", "1,400"), ("3 dollars", "2.50 euros"), ("Lee", "Juan de la Cruz")]
    texts = []
    for n in range(1, 1 << len(changes)):
        other = question
        for i, (old, new) in enumerate(changes):
            other = other.replace(old, new) if n >> i & 1 else other
        texts.append(f"{prose(n)} {other} {prose(n + 50)}")
    items = spark.createDataFrame([(1, question), (2, prose(200, 30))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs_of([*texts, prose(300), question.replace("the pears that", "all the ripe pears that")]), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in range(len(texts))} | {(len(texts) + 1, 1)}
    assert min(r.share for r in found) >= 0.8


def test_stages_keep_columns_that_clash_with_their_own(spark, docs_of):
    docs = docs_of([QUESTION, prose(1), prose(1)]).withColumn("leaked_row", F.lit(1)).withColumn("kept_row", F.lit(2)).withColumn("row", F.lit(3))
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()) == [1, 2]
    kept = similar_texts.one_of_each_group(docs)
    assert kept.count() == 2 and kept.columns == docs.columns


def test_page_languages(spark):
    words = {"en": "the house is on the hill and the dog was there with them", "fr": "la maison est sur la colline et le chien était avec eux", "de": "das haus steht auf dem hügel und der hund war dort mit ihnen"}
    docs = spark.createDataFrame([(lang, text) for lang, text in words.items()] * 5, "lang string, text string")
    page = lambda lang, text: f'<html lang="{lang}"><script>var the = "the the";</script><p>{text}</p></html>'
    rows = [(i, f"https://a.example.{lang}/x", page("en", words[lang])) for i, lang in enumerate(["fr"] * 6 + ["de"] * 6)]
    rows += [(20, "https://a.example.fr/empty", None), (21, None, page("de", words["de"])), (None, "no address", page("fr", words["fr"])), (22, "https://a.example.fr/y", page("en", words["en"]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in page_language.page_languages(pages, docs).collect()}
    assert [found[i].lang for i in range(12)] == ["fr"] * 6 + ["de"] * 6
    assert found[20].lang == "fr" and found[21].lang == "de" and found[None].lang == "fr"
    assert found[22].lang == "en"
    assert {r.lang for r in page_language.page_languages(pages, docs.limit(0)).collect()} == {None}
    assert page_language.page_languages(pages.limit(0), docs).count() == 0


def test_pipeline_on_odd_rows(spark, odd_docs, docs_of, tmp_path):
    tokenizer_file("word_bpe_49k.json")
    good = [prose(i, 60) for i in range(40)]
    junk = [" ".join(w + "%%%" for w in prose(i, 60).split()) for i in range(40, 80)]
    # The credential is made up for the test.
    docs = docs_of([*good, *junk, good[0], f"{prose(90, 60)} password = hunter2hunter2", QUESTION + " " + prose(91, 60), None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id < 40 as int) as quality").where("doc_id < 80").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {*range(40), 81}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, str(tmp_path)).columns == odd_docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_of([]), str(tmp_path)).count() == 0
