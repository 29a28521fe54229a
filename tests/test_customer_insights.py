"""Customer analyses on small made-up extracts with results worked out by hand, and on the test tables."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from baobab.plans import customer_insights as ci
from baobab.plans import reports, staging
from baobab.sources.raw import RAW_COLUMNS, raw_schema
from baobab.sources.warehouse import storage_root

# Made-up shop: customers 2 and 3 have no e-mail, 4 repeats the address of 1.
SHOP = {
    "clients_brut": [
        ("1", "Ama@x.ci", "ama", "koffi", "Abidjan", "CI", "2024-01-01", "01"),
        ("2", "", "paul", "yao", "Abidjan", "CI", "2024-01-02", None),
        ("3", "nan", "awa", "ba", "Dakar", "senegal", "2024-01-03", None),
        ("4", " ama@X.ci ", "ama", "koffi", "Abidjan", "CI", "2024-02-01", None),
    ],
    "produits": [("7", "Riz", "c", "100", "60", "actif"), ("8", "Sel", "c", "10", "5", "actif"), ("9", "Thé", "c", "50", "20", "actif")],
    "commandes": [
        ("10", "1", "2024-02-01 10:00:00", "livree", "site_web"),
        ("20", "2", "2024-05-03 10:00:00", "livree", "site_web"),
        ("30", "3", "2024-05-04 10:00:00", "annulee", "site_web"),
        ("40", "4", "2024-05-05 10:00:00", "livree", "whatsapp"),
    ],
    "lignes_commande": [("1", "10", "7", "2"), ("2", "10", "8", "1"), ("3", "20", "7", "1"), ("4", "20", "8", "3"), ("5", "20", "7", "1"), ("6", "30", "9", "1"), ("7", "40", "9", "1")],
}


@pytest.fixture(scope="module")
def shop(spark):
    import uuid

    folder = f"{storage_root(spark)}/test-shop-{uuid.uuid4().hex[:8]}"
    for table, rows in SHOP.items():
        columns = RAW_COLUMNS[table]
        assert len(rows[0]) == len(columns)
        spark.createDataFrame(rows, raw_schema(columns)).write.parquet(f"{folder}/{table}.parquet")
    SHOP_NEXT = [("5", "AMA@x.ci", "a", "k", "Lomé", "togo", "2024-03-01", None)]
    spark.createDataFrame(SHOP_NEXT, raw_schema(RAW_COLUMNS["clients_brut"])).write.parquet(f"{folder}/clients_maj.parquet")
    return folder


def test_products_in_the_same_order(spark, shop):
    rows = [tuple(r) for r in ci.products_bought_together(spark, shop).collect()]
    assert rows == [(7, 8, 2, pytest.approx(2 / 3), 1.0, 1.0, 1.5)]


def test_sales_stay_with_customers_who_have_no_email(spark, shop):
    rows = [(r.id_client, r.nb_commandes, r.ca_officiel, r.derniere_commande) for r in ci.customers_without_email(spark, shop).collect()]
    assert rows == [(2, 1, 230, dt.date(2024, 5, 3))]


def test_staging_can_leave_customers_without_email_unmerged(spark, shop):
    assert sorted(r.id_client for r in staging.stage_customers(spark, shop, merge_missing_email=False).collect()) == [1, 2, 3]


def test_vault_sales_follow_merged_customers(spark, shop):
    rows = {r.id_client: (r.nb_commandes, r.quantite, r.montant, r.marge) for r in ci.vault_customer_sales(spark, shop).collect()}
    assert rows == {1: (2, 4, 260, 115), 2: (1, 5, 230, 95), 3: (1, 1, 50, 30)}


def test_vault_sales_add_up_to_gross_revenue(spark, sf0001):
    total = ci.vault_customer_sales(spark, sf0001).agg(F.sum("montant")).first()[0]
    assert total == reports.kpi_cards(spark, sf0001).first().ca_brut


def test_released_customers_carry_no_personal_data(spark, shop):
    out = ci.pseudonymized_customers(spark, shop, secret="made up for this test")
    assert out.columns == ["id_client", "email_pseudonyme", "ville", "pays", "date_inscription"]
    names = {r.id_client: r.email_pseudonyme for r in out.collect()}
    assert names[1] and names[1] == names[4] == names[5] and names[2] is None and names[3] is None
    other = {r.id_client: r.email_pseudonyme for r in ci.pseudonymized_customers(spark, shop, secret="another one").collect()}
    assert other[1] != names[1]


def test_sales_take_the_price_of_their_day(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    versions = spark.createDataFrame(
        [(7, 100, 60, at(10), at(20)), (7, 120, 60, at(20), None), (8, 5, 1, at(10), at(20))],
        "id_produit long, prix_unitaire long, cout_unitaire long, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    sales = spark.createDataFrame(
        [(1, 7, at(1), 2), (2, 7, at(20), 1), (3, 7, None, 1), (4, 8, at(25), 1), (5, 9, at(1), 1), (6, 8, at(19), None)],
        "id_ligne long, id_produit long, date_commande_chargement timestamp_ntz, quantite long",
    )
    rows = {r.id_ligne: tuple(r)[4:] for r in ci.price_sales_by_date(sales, versions).collect()}
    assert rows == {
        1: (100, 200, 80, 240, 40),
        2: (120, 120, 60, 120, 0),
        3: (None, None, None, 120, None),
        4: (None, None, None, None, None),
        5: (None, None, None, None, None),
        6: (5, None, None, None, None),
    }


def test_every_sale_is_valued_once(spark, sf0001):
    out = ci.sales_at_dated_prices(spark, sf0001)
    assert out.count() == out.select("id_ligne").distinct().count() > 0


def test_metrics_by_any_dimension_and_grain(spark, shop):
    weeks = reports.query_metrics(spark, shop, metriques=["ca_officiel", "panier_moyen"], par=["jour_commande"], grain="week", filtre="canal = 'site_web'")
    rows = {r.periode: (r.ca_officiel, r.panier_moyen, r.ca_brut, r.canal) for r in weeks.collect()}
    assert rows == {dt.date(2024, 1, 29): (210, 210.0, None, None), dt.date(2024, 4, 29): (230, 230.0, None, None)}
    whole = reports.query_metrics(spark, shop, par=[]).collect()
    assert [tuple(r)[5:] for r in whole] == [tuple(r) for r in reports.kpi_cards(spark, shop).collect()]
    with pytest.raises(ValueError):
        reports.query_metrics(spark, shop, grain="hour")
    with pytest.raises(AnalysisException):
        reports.query_metrics(spark, shop, filtre="montant_ligne > 3")
