"""The store's Data Vault: three hubs, three links and four satellites.

Hubs of customers keep every raw id, duplicates merged by e-mail included,
so the vault can always be traced back to the source; the same-as link
records which ids were merged into which survivor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.functions import (
    blank_to_null,
    full_name,
    lower_trim,
    parse_amount,
    parse_timestamp,
    safe_int,
    trim_ws,
)
from baobab.operators.quality import orphan_keys, rows_with_keys
from baobab.operators.vault import hub, link, satellite
from baobab.plans.model import line_measures, StoreModel

# Default audit values: the load time stamped on every vault row and the
# name of the source system.
DEFAULT_LOAD_DATE = dt.datetime(2026, 1, 1, 6, 0, 0)
DEFAULT_SOURCE = "csv_brut"
SAME_AS_SOURCE = "int_correspondance_clients"


class Vault:
    """Vault tables of one model with fixed audit columns."""

    def __init__(self, m: StoreModel, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE):
        self.m = m
        self.load_date = load_date
        self.source = record_source

    def hub_client(self) -> DataFrame:
        raw = self.m.raw("clients_brut").where(F.col("id_client").isNotNull())
        keys = raw.select(safe_int("id_client").alias("id_client"))
        return hub(keys, "id_client", "hub_client_hk", "business_key_id_client", self.load_date, self.source)

    def hub_produit(self) -> DataFrame:
        return hub(self.m.stg_produits, "id_produit", "hub_produit_hk", "business_key_id_produit", self.load_date, self.source)

    def hub_commande(self) -> DataFrame:
        return hub(self.m.stg_commandes, "id_commande", "hub_commande_hk", "business_key_id_commande", self.load_date, self.source)

    def link_vente(self) -> DataFrame:
        orders = self.m.stg_commandes.select("id_commande", F.col("id_client").alias("_client")).distinct()
        lines = self.m.stg_lignes_commandes.select("id_ligne", "id_commande", "id_produit").join(orders, on="id_commande", how="inner")
        return link(
            lines,
            ("link_vente_hk", ["id_ligne"]),
            [("hub_client_hk", ["_client"]), ("hub_produit_hk", ["id_produit"]), ("hub_commande_hk", ["id_commande"])],
            ["id_ligne"],
            self.load_date,
            self.source,
        )

    def link_paiement(self) -> DataFrame:
        p = self.m.stg_paiements.select("id_paiement", "id_commande")
        return link(p, ("link_paiement_hk", ["id_paiement"]), [("hub_commande_hk", ["id_commande"])], ["id_paiement"], self.load_date, self.source)

    def link_client_same_as(self) -> DataFrame:
        mp = self.m.int_correspondance_clients.where(
            F.col("id_client").isNotNull() & F.col("id_client_valide").isNotNull() & (F.col("id_client") != F.col("id_client_valide"))
        )
        return link(
            mp,
            ("link_client_same_as_hk", ["id_client", "id_client_valide"]),
            [("hub_client_hk", ["id_client"]), ("hub_client_valide_hk", ["id_client_valide"])],
            ["id_client", "id_client_valide"],
            self.load_date,
            SAME_AS_SOURCE,
        )

    def sat_client(self) -> DataFrame:
        raw = self.m.raw("clients_brut").where(F.col("id_client").isNotNull())
        desc = raw.select(
            safe_int("id_client").alias("_id"),
            trim_ws(full_name("prenom", "nom")).alias("nom_complet"),
            trim_ws("pays").alias("pays"),
            trim_ws("ville").alias("ville"),
            parse_timestamp("date_inscription").alias("date_inscription"),
        )
        return satellite(
            desc, ("hub_client_hk", ["_id"]), ["nom_complet", "pays", "ville", "date_inscription"],
            ["nom_complet", "pays", "ville", "date_inscription"], self.load_date, self.source,
        )

    def sat_produit(self) -> DataFrame:
        raw = self.m.raw("produits").where(F.col("id_produit").isNotNull())
        desc = raw.select(
            safe_int("id_produit").alias("_id"),
            trim_ws("nom_produit").alias("nom_produit"),
            blank_to_null("categorie").alias("categorie"),
            parse_amount("prix_unitaire").alias("prix_unitaire"),
            parse_amount("cout_unitaire").alias("cout_unitaire"),
            lower_trim("statut").alias("statut"),
        )
        attrs = ["nom_produit", "categorie", "prix_unitaire", "cout_unitaire", "statut"]
        return satellite(desc, ("hub_produit_hk", ["_id"]), attrs, attrs, self.load_date, self.source)

    def sat_vente(self) -> DataFrame:
        prices = self.m.stg_produits.select("id_produit", "prix_unitaire", "cout_unitaire")
        # Dealt by line before they are priced, lines move in their short form and are compared in one place.
        sold = self.m.stg_lignes_commandes.select("id_ligne", "id_produit", "quantite").repartition("id_ligne")
        lines = sold.join(prices, on="id_produit", how="inner")
        amount, _, margin = line_measures(F.col("quantite"), F.col("prix_unitaire"), F.col("cout_unitaire"))
        desc = lines.select("id_ligne", "quantite", "prix_unitaire", "cout_unitaire", amount, margin)
        return satellite(
            desc, ("link_vente_hk", ["id_ligne"]), ["quantite", "montant_ligne", "marge_ligne"],
            ["quantite", "prix_unitaire", "cout_unitaire"], self.load_date, self.source,
        )

    def sat_paiement(self) -> DataFrame:
        attrs = ["montant", "methode", "statut_paiement", "est_reussi", "vrai_reussi", "est_doublon"]
        p = self.m.stg_paiements.select("id_paiement", *attrs)
        return satellite(p, ("link_paiement_hk", ["id_paiement"]), attrs, attrs, self.load_date, self.source)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "hub_client": self.hub_client(),
            "hub_produit": self.hub_produit(),
            "hub_commande": self.hub_commande(),
            "link_vente": self.link_vente(),
            "link_paiement": self.link_paiement(),
            "link_client_same_as": self.link_client_same_as(),
            "sat_client": self.sat_client(),
            "sat_produit": self.sat_produit(),
            "sat_vente": self.sat_vente(),
            "sat_paiement": self.sat_paiement(),
        }


# The nine vault relationship checks: (child table, column, parent table,
# parent column, severity).
VAULT_CHECKS = (
    ("sat_client", "hub_client_hk", "hub_client", "hub_client_hk", "error"),
    ("sat_produit", "hub_produit_hk", "hub_produit", "hub_produit_hk", "error"),
    ("link_vente", "hub_client_hk", "hub_client", "hub_client_hk", "warn"),
    ("link_vente", "hub_produit_hk", "hub_produit", "hub_produit_hk", "warn"),
    ("link_vente", "hub_commande_hk", "hub_commande", "hub_commande_hk", "error"),
    ("sat_vente", "link_vente_hk", "link_vente", "link_vente_hk", "error"),
    ("link_paiement", "hub_commande_hk", "hub_commande", "hub_commande_hk", "error"),
    ("sat_paiement", "link_paiement_hk", "link_paiement", "link_paiement_hk", "error"),
    ("link_client_same_as", "hub_client_hk", "hub_client", "hub_client_hk", "error"),
)


def _vault(spark, source_dir, load_date=DEFAULT_LOAD_DATE, record_source=DEFAULT_SOURCE) -> Vault:
    return Vault(StoreModel(spark, source_dir), load_date, record_source)


def hub_customer(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hub of every raw customer id, merged duplicates included."""
    return _vault(spark, source_dir, load_date, record_source).hub_client()


def hub_product(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hub of staged product ids."""
    return _vault(spark, source_dir, load_date, record_source).hub_produit()


def hub_order(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hub of staged order ids."""
    return _vault(spark, source_dir, load_date, record_source).hub_commande()


def link_sale(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Link of each order line to its order, product and the order's raw customer."""
    return _vault(spark, source_dir, load_date, record_source).link_vente()


def link_payment(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Link of each payment attempt to its order, retries included."""
    return _vault(spark, source_dir, load_date, record_source).link_paiement()


def link_same_as(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE) -> DataFrame:
    """Same-as link of each duplicate customer id merged into its survivor."""
    return _vault(spark, source_dir, load_date).link_client_same_as()


def sat_customer(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Satellite of raw customer descriptions in original case, with a change hash."""
    return _vault(spark, source_dir, load_date, record_source).sat_client()


def sat_product(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Satellite of product descriptions with a change hash."""
    return _vault(spark, source_dir, load_date, record_source).sat_produit()


def sat_sale(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Satellite of line measures, hashed over quantity, price and cost."""
    return _vault(spark, source_dir, load_date, record_source).sat_vente()


def sat_payment(spark, source_dir: str, load_date: dt.datetime = DEFAULT_LOAD_DATE, record_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Satellite of payment attempt details and retry flags."""
    return _vault(spark, source_dir, load_date, record_source).sat_paiement()


def vault_relationship_checks_of(tables: dict[str, DataFrame], keep=None) -> DataFrame:
    """One row per vault check; ``keep(name, rows)`` may store the failing keys and rows of each and return them.

    Hash keys are compared as the 16 bytes that their text stands for.
    """
    rows = None
    for child, col, parent, pcol, severity in VAULT_CHECKS:
        keys = orphan_keys(tables[child], col, tables[parent], pcol, F.unhex)
        if keep is None:
            n = keys.agg(F.coalesce(F.sum("lignes"), F.lit(0)).cast("long").alias("echecs"))
        else:
            keys = keep(f"{child}_{col}_cles", keys)
            n = keep(f"{child}_{col}", rows_with_keys(tables[child], col, keys, F.unhex)).agg(F.count(F.lit(1)).cast("long").alias("echecs"))
        r = n.select(
            F.lit(f"{child}.{col}").alias("verification"),
            F.lit(parent).alias("parent"),
            "echecs",
            F.lit(severity).alias("severite"),
            F.when(F.col("echecs") == 0, F.lit("pass")).otherwise(F.lit(severity)).alias("statut"),
        )
        rows = r if rows is None else rows.unionByName(r)
    return rows


def vault_relationship_checks(spark, source_dir: str) -> DataFrame:
    """The nine vault relationship checks: orphan hash keys per child table."""
    return vault_relationship_checks_of(_vault(spark, source_dir).tables())
