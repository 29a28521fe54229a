"""Large tables move between tasks no more often than their joins need."""

import re

import pytest
from pyspark.sql import functions as F

from baobab.functions.hashing import hash_key
from baobab.llm.benchmark_leaks import find_leaks
from baobab.llm.similar_texts import one_of_each_group
from baobab.operators.retries import flag_retries
from baobab.plans.customer_insights import vault_customer_sales
from baobab.plans.model import StoreModel
from baobab.plans.star import publish_fact
from baobab.plans.vault_model import VAULT_CHECKS, vault_relationship_checks_of
from baobab.sources.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sold_lines_are_compared_where_their_orders_are(spark, sf0001, large_tables):
    assert "hashpartitioning(id_ligne" not in plan(StoreModel(spark, sf0001).fait_ventes)


def test_orders_are_compared_where_their_customers_are(spark, sf0001, large_tables):
    assert "hashpartitioning(id_commande" not in plan(StoreModel(spark, sf0001).orders_resolved)


def test_attempts_are_ranked_where_their_orders_are(spark, sf0001, large_tables):
    moves = re.findall(r"hashpartitioning\(([^)]*)\)", plan(StoreModel(spark, sf0001).fait_paiements))
    assert sum(m.startswith("id_commande") for m in moves) == 2 and not any("statut_paiement" in m for m in moves)


def test_ranking_in_place_gives_the_same_flags(spark):
    rows = [(1, 1, "ok"), (1, 2, "ok"), (1, None, "ok"), (2, 3, "ok"), (2, 3, "ok"), (2, 1, "no"), (3, 4, None), (3, 5, "ok")]
    df = spark.createDataFrame(rows, "o long, id long, s string")
    flags = lambda in_place: flag_retries(df, ["o", "s"], "id", F.col("s") == "ok", in_place=in_place)
    assert sorted(map(str, flags(True).collect())) == sorted(map(str, flags(False).collect()))


def test_a_published_fact_is_written_where_its_rows_are(spark, sf0001):
    wh, fact = Warehouse.scratch(spark, "test-publish"), StoreModel(spark, sf0001).fait_ventes
    one_month = fact.where("jour_commande >= '2025-03-01' and jour_commande < '2025-04-01'").repartition(3)
    stored = publish_fact(wh, one_month, "fait_ventes")
    assert len(stored.inputFiles()) == 3 and stored.count() == one_month.count() > 0


def test_vault_keys_move_in_short_form(spark, sf0001, large_tables):
    assert "unhex" in plan(vault_customer_sales(spark, sf0001))


def test_rows_without_a_parent_are_kept_and_stay_in_place(spark):
    wh, plans = Warehouse.scratch(spark, "test-orphans"), {}
    key = lambda c: hash_key(F.col(c).cast("string"))
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "id long")
    tables = {}
    for child, col, parent, parent_col, _ in VAULT_CHECKS:
        for table, column in ((child, col), (parent, parent_col)):
            rows = ids if table == "sat_client" else ids.where("id < 3")
            tables[table] = tables.get(table, rows).withColumn(column, F.when(F.col("id").isNotNull(), key("id")))

    def keep(name, rows):
        plans[name] = plan(rows)
        return wh.write(rows, name)

    kept = {r.verification: r.echecs for r in vault_relationship_checks_of(tables, keep).collect()}
    assert kept == {r.verification: r.echecs for r in vault_relationship_checks_of(tables).collect()}
    assert kept.pop("sat_client.hub_client_hk") == 2 and not any(kept.values())
    assert [r.id for r in wh.read("sat_client_hub_client_hk").collect()] == [3, 3]
    assert "hashpartitioning" not in plans["sat_client_hub_client_hk"]


def test_only_texts_with_likely_questions_move(spark, docs_with_questions, large_tables):
    docs, questions = docs_with_questions
    found = find_leaks(docs, questions, broadcast_rows=1000)
    assert found.count() == 20
    assert "LeftSemi, BuildRight" in plan(found)


@pytest.fixture
def docs_with_questions(spark):
    """Questions made up for the test, each in a document of its own."""
    words = lambda i: " ".join("".join(chr(97 + (i * 7 + k * 3 + j * (i + k)) % 26) for j in range(5)) for k in range(20))
    questions = spark.createDataFrame([(i, words(i)) for i in range(20)], "item_id long, text string")
    return questions.select(F.col("item_id").alias("doc_id"), "text"), questions


def test_kept_documents_move_once(spark, large_tables):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l")], "doc_id long, text string")
    kept = one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert "hashpartitioning(doc_id" not in plan(kept)
