"""Data Vault tables against the reference SQL, plus vault invariants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from baobab.functions.hashing import hash_key
from baobab.operators.vault import link
from baobab.plans import vault_model as v

CASES = {
    "hub_customer": v.hub_customer,
    "hub_product": v.hub_product,
    "hub_order": v.hub_order,
    "link_sale": v.link_sale,
    "link_payment": v.link_payment,
    "link_same_as": v.link_same_as,
    "sat_customer": v.sat_customer,
    "sat_product": v.sat_product,
    "sat_sale": v.sat_sale,
    "sat_payment": v.sat_payment,
}


def test_hash_is_null_safe_and_order_sensitive(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("", "a"), ("a", "")], "x string, y string")
    hashes = [r[0] for r in df.select(hash_key(F.col("x"), F.col("y"))).collect()]
    assert len(set(hashes)) == 4


def test_vault_checks_report_nine_rows(spark, sf001):
    out = v.vault_relationship_checks(spark, sf001).collect()
    assert len(out) == 9
    by_name = {r.verification: r for r in out}
    assert by_name["sat_client.hub_client_hk"].statut == "pass"
    # Lines of orders whose customer is unknown keep a dangling customer key.
    assert by_name["link_vente.hub_client_hk"].echecs > 0
    assert by_name["link_vente.hub_client_hk"].statut == "warn"


def test_hub_customers_are_survivors_plus_merged_ids(spark, sf001):
    from baobab.plans.model import StoreModel

    m = StoreModel(spark, sf001)
    vt = v.Vault(m)
    hub_ids = vt.hub_client().where(F.col("business_key_id_client").isNotNull()).count()
    mapped = m.int_correspondance_clients.select("id_client").where(F.col("id_client").isNotNull()).distinct().count()
    same_as = vt.link_client_same_as().select("id_client").distinct().count()
    survivors = m.int_correspondance_clients.where(F.col("id_client") == F.col("id_client_valide")).select("id_client").distinct().count()
    assert mapped == survivors + same_as
    assert hub_ids >= mapped


def test_links_are_hashed_after_repeated_rows_are_dropped(spark, capsys):
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (None, 7)], "line long, item long")
    made = link(lines, ("line_hk", ["line"]), [("item_hk", ["item"])], ["line"], dt.datetime(2026, 1, 1), "test")
    assert made.count() == 3
    made.explain()
    plan = capsys.readouterr().out
    assert "md5" not in plan[plan.index("Exchange"):]
