"""Licence scan, compression rules, quality model, token counts and BPE encoding against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from baobab.llm import compression_rules, license_rules, license_scan, quality_model, token_counts, word_encoding
from baobab.llm.license_rules import all_rules
from tests.llm.conftest import prose, tokenizer_file

LICENSE_TEXTS = [
    "Released under the MIT License. The mit-license, MIT LICENSE mit license",
    "GNU General Public License, version 3 or Apache License, Version 2.0.",
    "CC BY-NC 4.0", "cc by", "commit license", "Kelvin K licenſe mit licenſe", None, "", "...",
    "SPDX-License-Identifier: Apache-2.0", "All rights reserved.", "all rights reserved under the BSD 3-Clause License",
]


def test_license_phrases_by_hand(docs_of):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs_of(LICENSE_TEXTS)).collect()}
    for i, text in enumerate(LICENSE_TEXTS):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None)), text
        assert r.base_labels == sorted({label for _, label in places}) and set(r.base_labels) <= set(r.labels)
    assert found[1].labels == ["apache", "apache-2.0", "gpl", "gpl-3.0"]
    assert "cc-by-nc-4.0" in found[2].labels
    assert (found[9].labels, found[9].score) == (["apache-2.0"], 1.0)
    assert found[10].labels == ["proprietary"] and "bsd-3-clause" in found[11].labels


def test_licenses_named_by_field_or_sentence(docs_of):
    # Made-up notices.
    texts = {
        '"license": "MIT",': "mit", "License: ISC": "isc", 'license = "Zlib"': "zlib", "Licensed under MIT.": "mit", "released under the BSD license": "bsd",
        "License: Apache-2.0": "apache-2.0", "license: GPL-3.0": "gpl-3.0", "Distributed under the terms of the Boost license": "bsl-1.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl-2.0",
        "Neither the name of Some Company, Inc. nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "The Software shall be used for Good, not Evil.": "json", "the NetHack General Public License": "ngpl",
        "This is free software; you can redistribute it and/or modify it under the same terms as Perl itself": "artistic-1.0-perl",
        "eine License mit der Nummer 4": "", "He lost his licence in May, with MIT students": "", "a zlib stream": "", "Permission to speak": "",
    }
    found = {r.doc_id: ",".join(r.labels) for r in license_scan.scan_licenses(docs_of(list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_every_license_rule_is_reached(docs_of):
    """Texts made of each rule's own words pass the gates and give a finding."""
    written = license_rules.parsed(license_rules.NAMED + license_rules.SENTENCES, 2)
    plain = lambda regex: re.sub(r"\[\^ \]\+ ", "acme ", re.sub(r"\{1,12\}\?", "", regex.replace("[sc]", "s").replace("( [0-9]+)*", "")))
    unfolded = lambda regex: re.sub(r"\((?:([^()|]*)\|[^()]*|([^()]*))\)\??", r"\1\2", plain(regex)).replace("?", "")
    texts = [unfolded(r.regex) for r in written]
    found = {r.doc_id: r.findings for r in license_scan.scan_licenses(docs_of(texts)).collect()}
    assert [t for i, t in enumerate(texts) if not found[i]] == []


def test_license_rules_are_many_and_have_their_gate():
    rules = all_rules()
    assert sum(map(len, (license_rules.VERSIONED, license_rules.NAMED, license_rules.SENTENCES, license_rules.SHORT_NAMES, license_rules.GENERAL))) > 300
    for rule in rules:
        re.compile(rule.regex)
        assert any(g in f"{rule.keyword} {rule.regex}" or g.strip() in rule.keyword for g in license_scan.GATES), rule


def test_overlapping_findings(spark):
    one = "named_struct('start', {0}, 'rank', -{1}, 'end', {1}, 'priority', {2}, 'label', '{3}')"
    spans = [(0, 9, 2, "outer"), (2, 5, 2, "inner"), (10, 30, 3, "vague"), (12, 20, 1, "exact"), (40, 41, 2, "alone")]
    found = spark.sql(f"select array({', '.join(one.format(*s) for s in spans)}) as found")
    kept = found.select(license_scan.without_overlaps(found["found"]).alias("k")).first().k
    assert [k.label for k in kept] == ["outer", "exact", "alone"]


def test_repeated_words_by_hand():
    rng = random.Random(2)
    for _ in range(400):
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 14))]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in (i, i + 1, i + 2)}
        assert compression_rules.repeated_words(words) == len(covered)


def test_compression_bands(docs_of, odd_docs):
    rng = random.Random(1)
    noise = " ".join("".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(40)) for _ in range(400))
    varied_head = prose(4, 900) + " " + " ".join(f"{w} spam" for w in map(str, range(60))) + " x y z" * 3000
    texts = [prose(1, 400), noise, varied_head, "a\nb\na\n\n", "one two three"]
    found = [r for r in compression_rules.quality_rules(docs_of(texts)).orderBy("doc_id").collect()]
    assert [r.kept for r in found] == [True, False, False, False, False]
    assert not found[1].base_failed
    assert found[3].n_dup_lines == 1
    odd = compression_rules.quality_rules(odd_docs)
    assert odd.count() == 8 and odd.where("n_words = 0 and kept").count() == 0
    assert compression_rules.quality_rules(docs_of([])).count() == 0


def test_repetition_at_the_end_counts_like_at_the_beginning():
    varied, repeated = prose(11, 3000).replace("é", "e")[:8200], "buy this now " * 292
    for text in (f"{repeated} {varied}", f"{varied} {repeated}"):
        whole, bad = compression_rules.compression(text)
        assert bad > compression_rules.MOST_BAD_CHUNKS and not compression_rules.within_bands(text, whole, bad)
    assert compression_rules.compression(varied[:4000])[1] == 0


def test_quality_model_learns(spark, docs_of, odd_docs):
    junk = lambda seed: " ".join(w + "%%%" for w in prose(seed, 60).split())
    docs = docs_of([prose(i, 60) if i % 2 else junk(i) for i in range(300)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = quality_model.fit_on_labels(docs, labels)
    found = quality_model.score_quality(docs, model).where("held_out").collect()
    assert len(found) > 30 and np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95
    odd = quality_model.score_quality(odd_docs, model).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)
    assert [r.score for r in odd if r.doc_id in (0, 1, 6)] == [0.0] * 3
    untaught = quality_model.fit_on_labels(docs, labels.limit(0))
    assert untaught.score("some text") == 0.5


def test_scalar_weights_equal_full_model():
    rng = np.random.default_rng(1)
    text = prose(3)
    rows = quality_model.hashed_features(text)
    model = quality_model.QualityModel(rng.normal(size=1 << quality_model.BUCKET_BITS), 0.2)
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-0.2 - np.mean([model.weights[r] for r in rows]))))


def strange_texts(n: int) -> list[str]:
    rng = random.Random(7)
    alphabet = ["a", "B", "s'", " ", "  ", "1", ".", "!", ",", "\t", "\n", "\x1c", "\x85", "\xa0", " ", "　", "é", "é", "Σ", "İ", "中", "<|endoftext|>", "<|startoftext|>", "'ll"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_token_counts_equal_the_library(docs_of, odd_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = strange_texts(3000) + [prose(5, 30_000), "x" * 50_000]
    found = token_counts.count_tokens(docs_of(texts), path).orderBy("doc_id").collect()
    plain = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [r.n_tokens for r in found] == [len(e) for e in plain]
    assert [r.n_bytes for r in found] == [len(t.encode()) for t in texts]
    odd = token_counts.count_tokens(odd_docs, path).collect()
    assert len(odd) == 8 and [r.n_tokens for r in odd if r.doc_id in (0, 1)] == [0, 0]
    assert token_counts.count_tokens(docs_of([]), path).count() == 0


def test_encoding_equals_the_library(docs_of, odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    texts = strange_texts(1500) + [prose(6, 5000)]
    # Small blocks, so that words are shared between many of them.
    found = {r.doc_id: r for r in word_encoding.encode_and_decode(docs_of(texts), path, block_bytes=2000).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, plain in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert found[i].ids == plain.ids, repr(texts[i])
        assert found[i].decoded == tokenizer.decode(plain.ids, skip_special_tokens=False)
    odd = word_encoding.encode_and_decode(odd_docs, path).collect()
    assert len(odd) == 8 and [(r.ids, r.decoded) for r in odd if r.doc_id == 0] == [([], "")]
    assert word_encoding.encode_and_decode(docs_of([]), path).count() == 0


def test_blocks_with_equal_ids_keep_their_own_words():
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("places", pa.binary()), ("words", pa.binary())])
    names = []
    for text in ("good morning", "bad evening", "good morning"):
        block = word_encoding.Block()
        block.add(None, text)
        names.append(block.row(schema)["block"][0].as_py())
    assert names[0] == names[2] != names[1]
