"""Dashboard and semantic-layer queries over the sales and payment facts.

Every revenue figure uses the same governed definitions (``SalesMetrics``),
so the cards, charts and slices always add up to the same official revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.functions import safe_int
from baobab.operators.metrics import SalesMetrics, sum0
from baobab.plans.marts import Marts, labels_for
from baobab.plans.model import UNCATEGORIZED, UNKNOWN_CUSTOMER, StoreModel, is_official



def sales_metrics() -> SalesMetrics:
    """The governed sales metrics over the sales fact's columns."""
    return SalesMetrics(official=is_official("statut"))

HEADLINE = ("ca_brut", "ca_officiel", "marge", "nb_commandes_officiel", "taux_marge", "panier_moyen")


def kpi_cards_of(m: StoreModel) -> DataFrame:
    return sales_metrics().query(m.fait_ventes, HEADLINE)


def kpi_cards(spark, source_dir: str) -> DataFrame:
    """One row of headline metrics: gross and official revenue, margin, orders, rates."""
    return kpi_cards_of(StoreModel(spark, source_dir))


#: What governed metrics can be sliced and filtered by.
DIMENSIONS = {"jour_commande": "date", "statut": "string", "canal": "string", "id_client": "bigint", "id_produit": "bigint"}
GRAINS = ("day", "week", "month", "quarter", "year")


def query_metrics(
    spark,
    source_dir: str,
    metriques: Sequence[str] = HEADLINE,
    par: Sequence[str] = ("jour_commande", "canal", "id_produit"),
    grain: str = "quarter",
    filtre: Column | str | None = None,
) -> DataFrame:
    """Any of the headline metrics by any dimensions, with order days grouped by ``grain``.

    ``filtre`` is a condition on the dimensions and applies to single lines.
    Distinct orders and ratios are computed at the grain asked for. Columns of
    metrics and dimensions that were not asked for are NULL.
    """
    unknown = [*set(metriques).difference(HEADLINE), *set(par).difference(DIMENSIONS), *{grain}.difference(GRAINS)]
    if unknown:
        raise ValueError(f"not a metric, dimension or grain: {unknown}")
    sales = StoreModel(spark, source_dir).fait_ventes
    if filtre is not None:
        condition = F.expr(filtre) if isinstance(filtre, str) else filtre
        # Conditions on other columns fail here.
        spark.createDataFrame([], ", ".join(map(" ".join, DIMENSIONS.items()))).where(condition)
        sales = sales.where(condition)
    day = F.col("jour_commande")
    keys = {"periode" if d == "jour_commande" else d: (day if grain == "day" else F.trunc(day, grain)) if d == "jour_commande" else F.col(d) for d in par}
    found = sales_metrics().query(sales, list(dict.fromkeys(metriques)), by=[c.alias(name) for name, c in keys.items()])
    types = {"periode": "date"} | {d: t for d, t in DIMENSIONS.items() if d != "jour_commande"}
    types |= {name: "double" if name in SalesMetrics.RATIOS else "bigint" for name in HEADLINE}
    return found.select(*[F.col(c) if c in found.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])


def metrics_by_day_channel(spark, source_dir: str) -> DataFrame:
    """Governed metrics by order day and channel, the finest grain of the semantic layer."""
    m = StoreModel(spark, source_dir)
    cols = ("ca_brut", "ca_officiel", "marge", "quantite", "nb_lignes", "nb_commandes_officiel", "taux_marge", "panier_moyen")
    return sales_metrics().query(m.fait_ventes, cols, by=["jour_commande", "canal"])


def metrics_by_month_status(spark, source_dir: str) -> DataFrame:
    """Monthly volume by order status, cancelled and returned beside official sales."""
    f = StoreModel(spark, source_dir).fait_ventes
    return (
        f.withColumn("mois", F.trunc("jour_commande", "month"))
        .groupBy("mois", "statut")
        .agg(
            sum0("montant_ligne").alias("ca"),
            sum0("marge_ligne").alias("marge"),
            sum0("quantite").alias("quantite"),
            F.count(F.lit(1)).cast("long").alias("nb_lignes"),
            F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        )
    )


def revenue_by_country_of(m: StoreModel) -> DataFrame:
    sales = m.ventes_officielles.join(m.dim_clients.select("id_client", "pays"), on="id_client", how="left")
    return (
        sales.groupBy("pays")
        .agg(
            F.sum("montant_ligne").cast("long").alias("ca_officiel"),
            F.count_distinct("id_commande").cast("long").alias("nb_commandes_officiel"),
        )
        .orderBy(F.col("ca_officiel").desc_nulls_last(), F.col("pays").asc_nulls_first())
    )


def revenue_by_country(spark, source_dir: str) -> DataFrame:
    """Official revenue per customer country; the unknown customer forms the NULL group."""
    return revenue_by_country_of(StoreModel(spark, source_dir))


def revenue_by_product_name(spark, source_dir: str) -> DataFrame:
    """Official revenue per product name, highest first."""
    m = StoreModel(spark, source_dir)
    sales = m.ventes_officielles.join(m.dim_produits.select("id_produit", "nom_produit"), on="id_produit", how="left")
    return (
        sales.groupBy("nom_produit")
        .agg(F.sum("montant_ligne").cast("long").alias("ca_officiel"))
        .orderBy(F.col("ca_officiel").desc_nulls_last(), F.col("nom_produit").asc_nulls_first())
    )


def revenue_by_year(spark, source_dir: str) -> DataFrame:
    """Official revenue per calendar year, highest first; days outside the calendar group as NULL."""
    m = StoreModel(spark, source_dir)
    cal = F.broadcast(m.dim_calendrier.select(F.col("jour").alias("jour_commande"), "annee"))
    sales = m.ventes_officielles.join(cal, on="jour_commande", how="left")
    return (
        sales.groupBy("annee")
        .agg(F.sum("montant_ligne").cast("long").alias("ca_officiel"))
        .orderBy(F.col("ca_officiel").desc_nulls_last(), F.col("annee").asc_nulls_first())
    )


def revenue_by_customer_label(spark, source_dir: str) -> DataFrame:
    """Official revenue, customers and orders per customer segment."""
    m = StoreModel(spark, source_dir)
    labels = labels_for(Marts(m).decisions(), "Client").withColumnRenamed("entity_id", "id_client")
    sales = m.ventes_officielles.join(labels, on="id_client", how="left")
    return sales.groupBy("label").agg(
        F.count_distinct("id_client").cast("long").alias("nb_clients"),
        F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        F.sum("montant_ligne").cast("long").alias("ca_officiel"),
    )


def vip_customer_revenue(spark, source_dir: str, label: str = "ClientVIP") -> DataFrame:
    """Official revenue of one customer segment (VIP by default); 0 when empty."""
    m = StoreModel(spark, source_dir)
    members = labels_for(Marts(m).decisions(), "Client").where(F.col("label") == label).select(F.col("entity_id").alias("id_client"))
    sales = m.ventes_officielles.join(members.distinct(), on="id_client", how="left_semi")
    return sales.agg(sum0("montant_ligne").alias("ca_segment"))


def unknown_customer_revenue(spark, source_dir: str) -> DataFrame:
    """Official revenue on the unknown customer, by why the order's customer did not resolve.

    'id_manquant': the order has no usable customer id; 'client_absent': the id
    matches no raw customer; 'email_non_rapproche': the customer exists but its
    e-mail did not map to a survivor.
    """
    m = StoreModel(spark, source_dir)
    orders = m.stg_commandes.select("id_commande", F.col("id_client").alias("_raw_client")).distinct()
    known = m.raw("clients_brut").select(safe_int("id_client").alias("_raw_client")).where(F.col("_raw_client").isNotNull()).distinct()
    orders = orders.join(known.withColumn("_known", F.lit(True)), on="_raw_client", how="left")
    sales = m.ventes_officielles.where(F.col("id_client") == UNKNOWN_CUSTOMER).join(orders, on="id_commande", how="inner")
    raison = (
        F.when(F.col("_raw_client").isNull(), "id_manquant")
        .when(F.col("_known").isNull(), "client_absent")
        .otherwise("email_non_rapproche")
    )
    return sales.withColumn("raison", raison).groupBy("raison").agg(
        F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        F.count(F.lit(1)).cast("long").alias("nb_lignes"),
        F.sum("montant_ligne").cast("long").alias("ca_officiel"),
    )


def sales_star_view(spark, source_dir: str) -> DataFrame:
    """The sales fact with customer, product, calendar and label attributes, as dashboards read it.

    Every join is many-to-one and left, so no line is dropped or repeated.
    The calendar is a fixed four-year table and is broadcast; customer and
    product sides are left to the planner, which broadcasts them at run time
    only when their measured size allows.
    """
    m = StoreModel(spark, source_dir)
    mk = Marts(m)
    decisions = mk.decisions()
    cust_labels = labels_for(decisions, "Client").select(F.col("entity_id").alias("id_client"), F.col("label").alias("label_client"))
    prod_labels = labels_for(decisions, "Produit").select(F.col("entity_id").alias("id_produit"), F.col("label").alias("label_produit"))
    cal = F.broadcast(m.dim_calendrier.select(F.col("jour").alias("jour_commande"), "annee", "annee_mois", "nom_jour"))
    f = m.fait_ventes
    return (
        f.join(m.dim_clients.select("id_client", "nom_complet", "ville", "pays"), on="id_client", how="left")
        .join(m.dim_produits.select("id_produit", "nom_produit", "categorie"), on="id_produit", how="left")
        .join(cal, on="jour_commande", how="left")
        .join(cust_labels, on="id_client", how="left")
        .join(prod_labels, on="id_produit", how="left")
        .select(*f.columns, "nom_complet", "ville", "pays", "nom_produit", "categorie", "annee", "annee_mois", "nom_jour", "label_client", "label_produit")
    )


def approx_distinct_customers_by_month(spark, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month, estimated with a HyperLogLog++ sketch.

    The sketch merges map-side, so the estimate costs one small partial
    aggregate per partition instead of a distinct shuffle; ``rsd`` (default
    1 %) keeps estimates well within 5 % of the exact count.
    """
    sales = StoreModel(spark, source_dir).ventes_officielles
    return sales.groupBy(F.trunc("jour_commande", "month").alias("mois")).agg(
        F.sum("montant_ligne").cast("long").alias("ca_officiel"),
        F.approx_count_distinct("id_client", rsd=rsd).cast("double").alias("nb_clients"),
    )


def payment_outcomes_by_method(spark, source_dir: str) -> DataFrame:
    """Attempts, successes, failures, retries and collected amounts per payment method."""
    f = StoreModel(spark, source_dir).fait_paiements
    return f.groupBy("methode").agg(
        F.count(F.lit(1)).cast("long").alias("nb_tentatives"),
        F.count(F.when(F.col("est_reussi") == 1, 1)).cast("long").alias("nb_reussis"),
        F.count(F.when(F.col("statut_paiement") == "echoue", 1)).cast("long").alias("nb_echecs"),
        F.count(F.when(F.col("est_doublon") == 1, 1)).cast("long").alias("nb_doublons"),
        sum0(F.when(F.col("vrai_reussi") == 1, F.col("montant"))).alias("encaisse"),
        sum0(F.when(F.col("est_doublon") == 1, F.col("montant"))).alias("montant_doublons"),
        F.try_divide(F.count(F.when(F.col("est_reussi") == 1, 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("taux_reussite"),
    )


def retried_payments(spark, source_dir: str) -> DataFrame:
    """Successful payments repeating an order's first success, with that first success."""
    f = StoreModel(spark, source_dir).fait_paiements
    firsts = (
        f.where(F.col("vrai_reussi") == 1)
        .groupBy("id_commande")
        .agg(F.min_by("id_paiement", "id_paiement").alias("premier_succes"), F.min_by("montant", "id_paiement").alias("montant_premier"))
    )
    return (
        f.where(F.col("est_doublon") == 1)
        .join(firsts, on="id_commande", how="left")
        .select("id_paiement", "id_commande", "id_client", "montant", "premier_succes", "montant_premier")
    )


def metrics_by_month(spark, source_dir: str) -> DataFrame:
    """Governed metrics by order month and channel, regrouped from the fact, not from daily rows.

    Distinct orders and ratios are recomputed at the month grain, so they are
    never sums of daily distinct counts or averages of daily ratios.
    """
    m = StoreModel(spark, source_dir)
    cols = ("ca_brut", "ca_officiel", "marge", "quantite", "nb_lignes", "nb_commandes_officiel", "taux_marge", "panier_moyen")
    return sales_metrics().query(m.fait_ventes, cols, by=[F.trunc("jour_commande", "month").alias("mois"), "canal"])


def revenue_by_category(spark, source_dir: str) -> DataFrame:
    """Governed sales metrics per product category; uncategorized products form their own group.

    The category comes from the same catalogue row that priced each line, so
    repeated catalogue rows never count a line twice.
    """
    m = StoreModel(spark, source_dir)
    sales = m.sales_with_product_attributes("categorie").withColumn(
        "categorie", F.coalesce("categorie", F.lit(UNCATEGORIZED))
    )
    cols = ("ca_brut", "ca_officiel", "marge", "nb_commandes_officiel", "taux_marge", "panier_moyen")
    return sales_metrics().query(sales, cols, by=["categorie"])


def payment_reconciliation_by_order(spark, source_dir: str) -> DataFrame:
    """The orders behind a failed payment reconciliation.

    For every order with a first successful payment (successful, not a
    retry copy), the sum of those payments against the order's line total
    over all statuses; one row per order whose figures differ, NULL-safely
    (an order without priced lines has a NULL line total). Both sides are
    reduced to one row per order before they meet, so the join is a plain
    one-to-one shuffle on the order id.
    """
    m = StoreModel(spark, source_dir)
    paid = (
        m.fait_paiements.where((F.col("est_reussi") == 1) & (F.col("est_doublon") == 0))
        .groupBy("id_commande")
        .agg(F.sum("montant").cast("long").alias("ca_paiements"))
    )
    sales = m.fait_ventes.groupBy("id_commande").agg(F.sum("montant_ligne").cast("long").alias("ca_ventes"))
    return (
        paid.join(sales, on="id_commande", how="left")
        .where(~F.col("ca_paiements").eqNullSafe(F.col("ca_ventes")))
        .select("id_commande", "ca_paiements", "ca_ventes", (F.col("ca_paiements") - F.col("ca_ventes")).alias("ecart"))
    )


def category_label_mix(spark, source_dir: str) -> DataFrame:
    """Which product categories each customer segment buys.

    Official sales carry the category of the catalogue row that priced each
    line and the buyer's segment; per (segment, category): distinct buyers,
    distinct orders and official revenue. Sales of customers without a
    segment row group under a NULL label. The segment side holds one row per
    customer, so the join is many-to-one and a heavy customer (such as the
    unknown one) is split by adaptive skew handling, never gathered in one task.
    """
    m = StoreModel(spark, source_dir)
    labels = Marts(m).customer_labels()
    sales = m.sales_with_product_attributes("categorie").where(is_official("statut")).select(
        "id_client", "id_commande", "montant_ligne", F.coalesce("categorie", F.lit(UNCATEGORIZED)).alias("categorie")
    )
    return (
        sales.join(labels, on="id_client", how="left")
        .groupBy("label", "categorie")
        .agg(
            F.count_distinct("id_client").cast("long").alias("nb_clients"),
            F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
            F.sum("montant_ligne").cast("long").alias("ca_officiel"),
        )
    )
