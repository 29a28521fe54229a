"""Decision marts and labels: customer recency/frequency/value, product performance.

Both marts are computed over official sales only. Labels are one rule chain
per entity over the marts, so labelling costs no extra shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.operators.classify import first_match
from baobab.operators.joins import attach_scalar
from baobab.operators.metrics import pct_half_up
from baobab.plans.model import UNKNOWN_CUSTOMER, StoreModel
from baobab.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CustomerThresholds:
    """Customer segment rules (revenue in XOF, durations in days)."""

    vip_ca: int = 500_000
    vip_cmd: int = 8
    risque_ca: int = 300_000
    risque_jours: int = 365
    nouveau_jours: int = 180
    nouveau_cmd: int = 2


@dataclass(frozen=True)
class ProductThresholds:
    """Product segment rules over revenue (XOF) and the rounded margin percent."""

    star_ca: int = 15_000_000
    star_marge: float = 45.0
    faible_marge: float = 35.0


# Customer labels in priority order, then product labels in priority order.
CUSTOMER_LABELS = ("ClientNonIdentifie", "ClientVIP", "ClientARisque", "NouveauClient", "ClientStandard")
PRODUCT_LABELS = ("ProduitStar", "ProduitMargeFaible", "ProduitStandard")


def customer_rfm_of(m: StoreModel) -> DataFrame:
    """Per customer with official sales: orders, revenue, last order day, inactivity, tenure.

    "Today" is the latest official order day over all customers, not the clock.
    """
    per_customer = m.ventes_officielles.groupBy("id_client").agg(
        F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        F.sum("montant_ligne").cast("long").alias("ca_total"),
        F.max("jour_commande").alias("derniere_commande"),
    )
    date_ref = per_customer.agg(F.max("derniere_commande").alias("_date_ref"))
    joined = attach_scalar(per_customer, date_ref).join(m.dim_clients, on="id_client", how="inner")
    return joined.select(
        "id_client", "nom_complet", "pays", "date_inscription", "nb_commandes", "ca_total", "derniere_commande",
        F.datediff("_date_ref", "derniere_commande").cast("long").alias("jours_inactivite"),
        F.datediff("_date_ref", "date_inscription").cast("long").alias("anciennete_jours"),
    )


def product_performance_of(m: StoreModel) -> DataFrame:
    """Per catalogue product: quantity, orders, revenue, margin and margin percent; unsold at 0."""
    per_product = m.ventes_officielles.groupBy("id_produit").agg(
        F.sum("quantite").cast("long").alias("quantite_vendue"),
        F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        F.sum("montant_ligne").cast("long").alias("ca_total"),
        F.sum("marge_ligne").cast("long").alias("marge_total"),
    )
    d = m.dim_produits.select("id_produit", "nom_produit", "categorie", "statut")
    measures = ["quantite_vendue", "nb_commandes", "ca_total", "marge_total"]
    joined = d.join(per_product, on="id_produit", how="left").fillna(0, subset=measures)
    return joined.select(
        "id_produit", "nom_produit", "categorie", "statut", *measures,
        F.when(F.col("ca_total") > 0, pct_half_up("marge_total", "ca_total", 1)).otherwise(F.lit(0.0)).alias("taux_marge_pct"),
    )


def customer_label(t: CustomerThresholds = CustomerThresholds()):
    return first_match(
        [
            ("ClientNonIdentifie", F.col("id_client") == UNKNOWN_CUSTOMER),
            ("ClientVIP", (F.col("ca_total") >= t.vip_ca) & (F.col("nb_commandes") >= t.vip_cmd)),
            ("ClientARisque", (F.col("ca_total") >= t.risque_ca) & (F.col("jours_inactivite") > t.risque_jours)),
            ("NouveauClient", (F.col("anciennete_jours") <= t.nouveau_jours) & (F.col("nb_commandes") <= t.nouveau_cmd)),
        ],
        "ClientStandard",
    )


def product_label(t: ProductThresholds = ProductThresholds()):
    return first_match(
        [
            ("ProduitStar", (F.col("ca_total") >= t.star_ca) & (F.col("taux_marge_pct") >= t.star_marge)),
            ("ProduitMargeFaible", F.col("taux_marge_pct") < t.faible_marge),
        ],
        "ProduitStandard",
    )


def classify_customers_of(rfm: DataFrame, t: CustomerThresholds = CustomerThresholds()) -> DataFrame:
    return rfm.select("id_client", customer_label(t).alias("label"))


def classify_products_of(perf: DataFrame, t: ProductThresholds = ProductThresholds()) -> DataFrame:
    return perf.where(F.col("id_produit").isNotNull()).select("id_produit", product_label(t).alias("label"))


def decision_labels_of(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Flat (entity_type, entity_id, label) table; customer and product ids may coincide."""
    c = customers.select(F.lit("Client").alias("entity_type"), F.col("id_client").alias("entity_id"), "label")
    p = products.select(F.lit("Produit").alias("entity_type"), F.col("id_produit").alias("entity_id"), "label")
    return c.unionByName(p)


def labels_for(decisions: DataFrame, entity_type: str) -> DataFrame:
    """Labels of one entity type only, split before any join so ids never cross types."""
    return decisions.where(F.trim("entity_type") == entity_type).select("entity_id", "label")


class Marts:
    """Marts and labels of one model, with the thresholds in force."""

    def __init__(self, m: StoreModel, customers: CustomerThresholds = CustomerThresholds(), products: ProductThresholds = ProductThresholds()):
        self.m = m
        self.customer_thresholds = customers
        self.product_thresholds = products
        self._rfm = None
        self._perf = None

    @property
    def rfm(self) -> DataFrame:
        if self._rfm is None:
            self._rfm = customer_rfm_of(self.m)
        return self._rfm

    @property
    def perf(self) -> DataFrame:
        if self._perf is None:
            self._perf = product_performance_of(self.m)
        return self._perf

    def with_tables(self, rfm: DataFrame, perf: DataFrame) -> "Marts":
        """Use stored marts from now on."""
        self._rfm, self._perf = rfm, perf
        return self

    def customer_labels(self) -> DataFrame:
        return classify_customers_of(self.rfm, self.customer_thresholds)

    def product_labels(self) -> DataFrame:
        return classify_products_of(self.perf, self.product_thresholds)

    def decisions(self) -> DataFrame:
        return decision_labels_of(self.customer_labels(), self.product_labels())


# -- entry points over a folder of raw extracts -------------------------------

def customer_rfm(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per customer recency, frequency and value over official sales, written as ``mart_decision_clients``."""
    return (warehouse or Warehouse.scratch(spark, "marts")).write(Marts(StoreModel(spark, source_dir)).rfm, "mart_decision_clients")


def product_performance(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per product quantity, orders, revenue and margin, unsold at zero, written as ``mart_decision_produits``."""
    return (warehouse or Warehouse.scratch(spark, "marts")).write(Marts(StoreModel(spark, source_dir)).perf, "mart_decision_produits")


def classify_customers(spark, source_dir: str, thresholds: CustomerThresholds = CustomerThresholds()) -> DataFrame:
    """Label each customer: unidentified, VIP, at risk, new, else standard."""
    return Marts(StoreModel(spark, source_dir), customers=thresholds).customer_labels()


def classify_products(spark, source_dir: str, thresholds: ProductThresholds = ProductThresholds()) -> DataFrame:
    """Label each product: star, low margin, else standard."""
    return Marts(StoreModel(spark, source_dir), products=thresholds).product_labels()


def write_decisions(warehouse, decisions: DataFrame) -> tuple[DataFrame, int]:
    """Replace ``mart_decisions`` under its explicit schema; return it and the row count read back."""
    from baobab.plans.contracts import decisions_schema

    written = warehouse.write(decisions.to(decisions_schema()), "mart_decisions")
    return written, written.count()


def decision_labels(spark, source_dir: str, warehouse=None) -> DataFrame:
    """Every customer and product label as one flat decision table, written back for dashboards."""
    import logging

    wh = warehouse or Warehouse.scratch(spark, "decisions")
    written, n = write_decisions(wh, Marts(StoreModel(spark, source_dir)).decisions())
    logging.getLogger(__name__).info("mart_decisions: %d rows", n)
    return written


def customer_labels_view(spark, source_dir: str) -> DataFrame:
    """The customer mart with each customer's label (customer labels only)."""
    mk = Marts(StoreModel(spark, source_dir))
    labels = labels_for(mk.decisions(), "Client").withColumnRenamed("entity_id", "id_client")
    return mk.rfm.join(labels, on="id_client", how="left").select(
        "id_client", "nom_complet", "pays", "nb_commandes", "ca_total", "jours_inactivite", "label"
    )
