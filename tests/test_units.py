"""Unit cases on small rows built here, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from baobab.functions import canonical_country, capitalize_first, is_missing, parse_amount, parse_timestamp, safe_int
from baobab.operators.dedupe import dedupe_survivor
from baobab.plans import staging
from baobab.plans.model import build_fact_sales, resolved_orders
from baobab.sources.raw import raw_schema, RAW_COLUMNS


def rows(spark, table, data):
    return spark.createDataFrame(data, raw_schema(RAW_COLUMNS[table]))


def test_order_dates_and_status(spark):
    raw = rows(spark, "commandes", [
        ("1", "5", "2024-01-25 15:30:00", "livree", "site_web"),
        ("2", "5", "17/05/2023 09:15", "LIVREE", "site_web"),
        ("3", "5", "04-18-2024", "annulee", "whatsapp"),
        ("4", "5", "25 janvier 2024", "expediee", "appli_mobile"),
    ])
    out = {r.id_commande: r for r in staging.stage_orders_from(raw).collect()}
    assert out[1].date_commande == dt.datetime(2024, 1, 25, 15, 30)
    assert out[2].date_commande == dt.datetime(2023, 5, 17, 9, 15) and out[2].statut == "livree"
    assert out[3].date_commande == dt.datetime(2024, 4, 18)
    assert out[4].date_commande is None and out[4].statut == "expediee"


def test_payment_retries(spark):
    raw = rows(spark, "paiements", [
        ("1", "100", "5000", "mobile_money", "reussi"),
        ("2", "100", "5000", "mobile_money", "reussi"),
        ("3", "200", "8000", "carte_bancaire", "echoue"),
        ("4", "200", "8000", "Mobile Money", "reussi"),
    ])
    out = {r.id_paiement: (r.est_reussi, r.vrai_reussi, r.est_doublon, r.methode) for r in staging.stage_payments_from(raw).collect()}
    assert out == {
        1: (1, 1, 0, "mobile_money"),
        2: (1, 0, 1, "mobile_money"),
        3: (0, 0, 0, "carte_bancaire"),
        4: (1, 1, 0, "mobile_money"),
    }


def test_copied_first_success_counts_once_and_null_id_success_is_dropped(spark):
    raw = rows(spark, "paiements", [
        ("7", "300", "10", "x", "reussi"),
        ("7", "300", "10", "x", "reussi"),
        ("", "400", "10", "x", "reussi"),
        ("9", "400", "10", "x", "reussi"),
    ])
    out = sorted((r.id_paiement, r.vrai_reussi, r.est_doublon) for r in staging.stage_payments_from(raw).collect())
    assert out == [(7, 0, 1), (7, 1, 0), (9, 0, 1)]


def _model_rows(spark):
    orders = staging.stage_orders_from(rows(spark, "commandes", [
        ("10", "5", "2024-03-01 10:00:00", "livree", "site_web"),
        ("20", "999", "2024-03-01 10:00:00", "livree", "site_web"),
        ("30", "5", "2024-03-09 00:00:00", "livree", "site_web"),
        ("40", "5", "2024-03-05 00:00:00", "livree", "site_web"),
    ]))
    products = staging.stage_products_from(rows(spark, "produits", [("7", "P", "c", "1000", "600", "actif")]))
    id_map = spark.createDataFrame([(5, 5)], "id_client bigint, id_client_valide bigint")
    return orders, products, id_map


def test_measures_and_orphans(spark):
    orders, products, id_map = _model_rows(spark)
    lines = staging.stage_order_lines_from(rows(spark, "lignes_commande", [("1", "10", "7", "3"), ("2", "20", "7", "1")]))
    fact = {r.id_ligne: r for r in build_fact_sales(lines, resolved_orders(orders, id_map), products).collect()}
    assert (fact[1].id_client, fact[1].montant_ligne, fact[1].cout_ligne, fact[1].marge_ligne) == (5, 3000, 1800, 1200)
    assert (fact[2].id_client, fact[2].montant_ligne, fact[2].cout_ligne, fact[2].marge_ligne) == (-1, 1000, 600, 400)


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("12.5", "jean-PAUL marie", " CI ", "12500 XOF", None), ("abc", None, "senegal", "12 500 XOF", "  "),
         ("", None, " Ghana ", "12500XOF", "NaN"), (" 12 ", None, "côte d'ivoire", "", "abc")],
        "i string, n string, c string, a string, m string",
    )
    out = df.select(safe_int("i").alias("i"), capitalize_first("n").alias("n"), canonical_country("c").alias("c"),
                    parse_amount("a").alias("a"), is_missing("m").alias("m")).collect()
    assert [r.i for r in out] == [None, None, None, 12]
    assert out[0].n == "Jean-paul marie"
    assert [r.c for r in out] == ["Côte d'Ivoire", "Sénégal", "Ghana", "Côte d'Ivoire"]
    assert [r.a for r in out] == [12500, 12, None, None]
    assert [r.m for r in out] == [True, True, True, False]


def test_date_rules(spark):
    df = spark.createDataFrame([(v,) for v in ["03/04/2024", "03-04-2024", "5/3/2024", "31/02/2024", "2024-01-25 15:30", "2024"]], "d string")
    got = [r.t for r in df.select(parse_timestamp("d").alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 4, 3), dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 5)]
    assert got[3:] == [None, None, None]


def test_times_are_kept_as_written_in_any_session_zone(spark):
    # Daylight saving skips the first hour in Paris and repeats the second.
    texts = ["2024-03-31 02:30:00", "27/10/2024 02:30", "1899-1-1", "2024-02-29 Z", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([(v,) for v in texts], "d string")
        got = [r.t for r in df.select(parse_timestamp("d").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-31 02:30:00", "2024-10-27 02:30:00", "1899-01-01 00:00:00", None, None]


def test_survivor_is_earliest_day_then_lowest_id_nulls_first(spark):
    df = spark.createDataFrame(
        [("a@x", dt.date(2024, 1, 2), 1), ("a@x", dt.date(2024, 1, 1), 9), ("a@x", dt.date(2024, 1, 1), 3),
         ("b@x", dt.date(2024, 1, 1), 1), ("b@x", None, 7)],
        "email string, d date, id long",
    )
    out = {r.email: r.id for r in dedupe_survivor(df, ["email"], ["d", "id"]).collect()}
    assert out == {"a@x": 3, "b@x": 7}
