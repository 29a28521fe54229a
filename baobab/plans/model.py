"""The store's warehouse as one lazily built graph of DataFrames.

``StoreModel`` names every layer once (staging, identity map, dimensions,
facts, marts, labels) and builds each on first use. Queries built from one
model share sub-plans, so Spark can reuse the same shuffle output where a
layer is read twice in one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.operators.dimensional import add_unknown_member, calendar, day_range
from baobab.operators.joins import resolve_key
from baobab.plans import staging
from baobab.sources.raw import RawSource

# Order statuses that do not count as sales: cancelled and returned.
EXCLUDED_STATUSES = ("annulee", "retournee")
UNKNOWN_CUSTOMER = -1
UNKNOWN_CUSTOMER_NAME = "Client inconnu"
UNCATEGORIZED = "Non catégorisé"
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

FACT_SALES_COLUMNS = (
    "id_ligne", "id_commande", "id_client", "id_produit", "jour_commande",
    "date_commande_chargement", "statut", "canal", "quantite",
    "montant_ligne", "cout_ligne", "marge_ligne",
)
FACT_PAYMENTS_COLUMNS = (
    "id_paiement", "id_commande", "id_client", "jour_commande", "canal", "methode",
    "statut_paiement", "est_reussi", "vrai_reussi", "est_doublon", "montant",
    "date_commande_chargement",
)


def is_official(statut="statut"):
    """The governed revenue filter: a known status that is neither cancelled nor returned."""
    c = F.col(statut) if isinstance(statut, str) else statut
    return c.isNotNull() & ~c.isin(*EXCLUDED_STATUSES)


def official_sales(fact: DataFrame) -> DataFrame:
    return fact.where(is_official())


def line_measures(qty, price, cost):
    """Amount, cost and margin of a line: NULL when a factor is NULL."""
    return (
        (qty * price).alias("montant_ligne"),
        (qty * cost).alias("cout_ligne"),
        (qty * (price - cost)).alias("marge_ligne"),
    )


def resolved_orders(orders: DataFrame, id_map: DataFrame) -> DataFrame:
    """Distinct staged orders with their customer re-routed to its survivor, or -1."""
    o = orders.select("id_commande", "id_client", "date_commande", "jour_commande", "statut", "canal")
    return resolve_key(o, id_map, key="id_client", mapped="id_client_valide", unknown=UNKNOWN_CUSTOMER)


def build_fact_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, product_attributes: tuple[str, ...] = ()) -> DataFrame:
    """Sales at line grain: lines joined to their (resolved) order and product.

    ``orders`` must already carry the re-routed customer. Lines without an
    order or product are left out; every status is kept; amounts use the
    catalogue's current price. ``product_attributes`` are catalogue columns
    carried from the same product row that priced the line, so a report by
    product attribute never joins the catalogue a second time.
    """
    f = (
        lines.select("id_ligne", "id_commande", "id_produit", "quantite")
        .join(orders, on="id_commande", how="inner")
        .join(products.select("id_produit", "prix_unitaire", "cout_unitaire", *product_attributes), on="id_produit", how="inner")
    )
    return f.select(
        "id_ligne", "id_commande", "id_client", "id_produit", "jour_commande",
        F.col("date_commande").alias("date_commande_chargement"),
        "statut", "canal", "quantite",
        *line_measures(F.col("quantite"), F.col("prix_unitaire"), F.col("cout_unitaire")),
        *product_attributes,
    )


def build_fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments at attempt grain with the order's day, channel and resolved customer."""
    o = orders.select("id_commande", "id_client", "jour_commande", "canal", F.col("date_commande").alias("date_commande_chargement"))
    return payments.join(o, on="id_commande", how="inner").select(*FACT_PAYMENTS_COLUMNS)


class StoreModel:
    """Every layer of the warehouse over one set of raw extracts.

    ``source`` is a folder of raw extracts (or a ``RawSource``); ``tables``
    renames inputs, e.g. ``{"commandes": "commandes_maj"}`` to model the next
    extract instead of the base one.
    """

    def __init__(
        self,
        spark: SparkSession,
        source,
        tables: dict[str, str] | None = None,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
    ):
        self.spark = spark
        self.source = RawSource(spark, source) if isinstance(source, str) else source
        self.tables = dict(tables or {})
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._overrides: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return self.source.table(self.tables.get(name, name))

    def with_layer(self, name: str, df: DataFrame) -> "StoreModel":
        """Use ``df`` (for example a table read back from storage) as layer ``name``."""
        self.__dict__[name] = df
        return self

    # -- staging ---------------------------------------------------------------
    @cached_property
    def stg_clients(self) -> DataFrame:
        return staging.stage_customers_from(self.raw("clients_brut"))

    @cached_property
    def stg_produits(self) -> DataFrame:
        return staging.stage_products_from(self.raw("produits"))

    @cached_property
    def stg_commandes(self) -> DataFrame:
        return staging.stage_orders_from(self.raw("commandes"))

    @cached_property
    def stg_lignes_commandes(self) -> DataFrame:
        return staging.stage_order_lines_from(self.raw("lignes_commande"))

    @cached_property
    def stg_paiements(self) -> DataFrame:
        return staging.stage_payments_from(self.raw("paiements"))

    @cached_property
    def int_correspondance_clients(self) -> DataFrame:
        return staging.customer_identity_map_from(self.raw("clients_brut"), self.stg_clients)

    # -- dimensions ------------------------------------------------------------
    @cached_property
    def dim_clients(self) -> DataFrame:
        d = self.stg_clients.select("id_client", "nom_complet", "ville", "pays", "date_inscription")
        return add_unknown_member(d, {"id_client": UNKNOWN_CUSTOMER, "nom_complet": UNKNOWN_CUSTOMER_NAME})

    @cached_property
    def dim_produits(self) -> DataFrame:
        p = self.stg_produits
        return p.select(
            "id_produit", "nom_produit",
            F.coalesce("categorie", F.lit(UNCATEGORIZED)).alias("categorie"),
            "prix_unitaire", "cout_unitaire", "statut",
        )

    @cached_property
    def dim_calendrier(self) -> DataFrame:
        return calendar(day_range(self.spark, self.calendar_start, self.calendar_end))

    # -- facts -----------------------------------------------------------------
    @cached_property
    def survivor_ids(self) -> DataFrame:
        """(email, surviving id) from the three columns the survivor rule reads.

        Rows tied on (sign-up day, id) share the id, so this narrow pick gives
        the same survivor id as the full staging while scanning three columns.
        """
        raw = self.raw("clients_brut").select(
            staging.lower_trim("email").alias("email"),
            F.to_date(staging.parse_timestamp("date_inscription")).alias("date_inscription"),
            staging.safe_int("id_client").alias("id_client_valide"),
        )
        return staging.dedupe_survivor(raw, keys=["email"], order=["date_inscription", "id_client_valide"]).select("email", "id_client_valide")

    @cached_property
    def customer_pairs(self) -> DataFrame:
        """(raw id, survivor id) pairs before de-duplication: enough for a min-per-id lookup."""
        keys = self.raw("clients_brut").select(
            staging.safe_int("id_client").alias("id_client"), staging.lower_trim("email").alias("email")
        ).where(F.col("email").isNotNull() & F.col("id_client").isNotNull())
        return keys.join(self.survivor_ids, on="email", how="inner").select("id_client", "id_client_valide")

    @cached_property
    def orders_resolved(self) -> DataFrame:
        cols = ["id_commande", "id_client", "date_commande", "jour_commande", "statut", "canal"]
        # Dealt by customer first, orders are compared and re-routed in one place.
        orders = staging.stage_orders_from(self.raw("commandes")).select(*cols).repartition("id_client").distinct()
        return resolved_orders(orders, self.customer_pairs)

    @cached_property
    def fait_ventes(self) -> DataFrame:
        return self.sales_with_product_attributes()

    def sales_with_product_attributes(self, *attributes: str) -> DataFrame:
        """The sales fact plus catalogue columns of the product row behind each line."""
        cols = ["id_ligne", "id_commande", "id_produit", "quantite"]
        # Dealt by order first, lines are compared and joined to their orders in one place.
        lines = staging.stage_order_lines_from(self.raw("lignes_commande")).select(*cols).repartition("id_commande").distinct()
        return build_fact_sales(lines, self.orders_resolved, self.stg_produits, attributes)

    @cached_property
    def fait_paiements(self) -> DataFrame:
        payments = staging.stage_payments_from(self.raw("paiements"), distinct_rows=True)
        return build_fact_payments(payments, self.orders_resolved)

    @cached_property
    def ventes_officielles(self) -> DataFrame:
        return official_sales(self.fait_ventes)
