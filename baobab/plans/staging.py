"""Staging: type and clean each raw extract, flag missing values, keep the rows.

Rules shared by every table: values are trimmed of spaces, tabs, CR, LF and
no-break spaces; integers must be an optional '-' and digits; a value is
missing when it is NULL, blank or 'nan'. Customers are the one table where
rows are merged: one survivor per normalized e-mail address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.functions import (
    blank_to_null,
    canonical_country,
    capitalize_first,
    full_name,
    is_missing,
    lower_trim,
    parse_amount,
    parse_timestamp,
    safe_int,
    snake_code,
    trim_ws,
    upper_trim,
)
from baobab.operators.dedupe import dedupe_survivor, identity_map
from baobab.operators.retries import flag_retries
from baobab.sources.raw import RAW_COLUMNS


def missing_flags(raw: DataFrame, columns) -> list:
    return [is_missing(F.col(c)).alias(f"is_missing_{c}") for c in columns]


def typed_customers(raw: DataFrame) -> DataFrame:
    """Every raw customer row typed and cleaned, before the e-mail dedupe."""
    cols = RAW_COLUMNS["clients_brut"]
    prenom = capitalize_first("prenom")
    nom = upper_trim("nom")
    return raw.select(
        safe_int("id_client").alias("id_client"),
        lower_trim("email").alias("email"),
        prenom.alias("prenom"),
        nom.alias("nom"),
        full_name(prenom, nom).alias("nom_complet"),
        lower_trim("ville").alias("ville"),
        canonical_country("pays").alias("pays"),
        F.to_date(parse_timestamp("date_inscription")).alias("date_inscription"),
        blank_to_null("telephone").alias("telephone"),
        *missing_flags(raw, cols),
    )


def stage_customers_from(raw: DataFrame, merge_missing_email: bool = True) -> DataFrame:
    """One survivor per normalized e-mail: earliest sign-up day, then lowest id (NULLs first).

    All NULL e-mails form one group, as do all blank ones. Without
    ``merge_missing_email``, customers that have no e-mail stay apart, one row
    per id.
    """
    typed = typed_customers(raw)
    if merge_missing_email:
        return dedupe_survivor(typed, keys=["email"], order=["date_inscription", "id_client"])
    apart = typed.withColumn("_own_id", F.when(F.col("is_missing_email"), F.col("id_client")))
    return dedupe_survivor(apart, keys=["email", "_own_id"], order=["date_inscription", "id_client"]).drop("_own_id")


def customer_identity_map_from(raw: DataFrame, survivors: DataFrame | None = None) -> DataFrame:
    """Every parsed raw customer id mapped to the survivor sharing its e-mail."""
    survivors = stage_customers_from(raw) if survivors is None else survivors
    keys = raw.select(safe_int("id_client").alias("id_client"), lower_trim("email").alias("email"))
    return identity_map(keys, survivors, match="email", key="id_client", survivor_key="id_client_valide")


def stage_products_from(raw: DataFrame) -> DataFrame:
    cols = RAW_COLUMNS["produits"]
    return raw.select(
        safe_int("id_produit").alias("id_produit"),
        trim_ws("nom_produit").alias("nom_produit"),
        blank_to_null("categorie").alias("categorie"),
        parse_amount("prix_unitaire").alias("prix_unitaire"),
        parse_amount("cout_unitaire").alias("cout_unitaire"),
        lower_trim("statut").alias("statut"),
        *missing_flags(raw, cols),
    )


def stage_orders_from(raw: DataFrame) -> DataFrame:
    cols = RAW_COLUMNS["commandes"]
    ts = parse_timestamp("date_commande")
    return raw.select(
        safe_int("id_commande").alias("id_commande"),
        safe_int("id_client").alias("id_client"),
        ts.alias("date_commande"),
        F.to_date(ts).alias("jour_commande"),
        lower_trim("statut").alias("statut"),
        lower_trim("canal").alias("canal"),
        *missing_flags(raw, cols),
    )


def stage_order_lines_from(raw: DataFrame) -> DataFrame:
    cols = RAW_COLUMNS["lignes_commande"]
    return raw.select(*[safe_int(c).alias(c) for c in cols], *missing_flags(raw, cols))


def stage_payments_from(raw: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Typed attempts with first-success and retry flags; NULL ids dropped after ranking.

    With ``distinct_rows`` identical typed rows count once before ranking and
    attempts without an order are left out, as the payment fact wants; staging
    itself keeps every row. Dealt by order first, those attempts are compared
    and ranked in one place.
    """
    cols = RAW_COLUMNS["paiements"]
    typed = raw.select(
        safe_int("id_paiement").alias("id_paiement"),
        safe_int("id_commande").alias("id_commande"),
        safe_int("montant").alias("montant"),
        snake_code("methode").alias("methode"),
        lower_trim("statut_paiement").alias("statut_paiement"),
        *missing_flags(raw, cols),
    )
    if distinct_rows:
        typed = typed.where(F.col("id_commande").isNotNull()).repartition("id_commande").distinct()
    flagged = flag_retries(
        typed,
        group=["id_commande", "statut_paiement"],
        order="id_paiement",
        success=F.col("statut_paiement") == "reussi",
        in_place=distinct_rows,
    )
    out = [
        "id_paiement", "id_commande", "montant", "methode", "statut_paiement",
        "est_reussi", "vrai_reussi", "est_doublon",
        *[f"is_missing_{c}" for c in cols],
    ]
    return flagged.where(F.col("id_paiement").isNotNull()).select(*out)


# -- entry points over a folder of raw extracts ------------------------------

def _raw(spark, source_dir, name):
    from baobab.sources.raw import RawSource

    return RawSource(spark, source_dir).table(name)


def stage_customers(spark, source_dir: str, table: str = "clients_brut", merge_missing_email: bool = True) -> DataFrame:
    """Type and clean raw customers and keep one survivor per normalized e-mail."""
    return stage_customers_from(_raw(spark, source_dir, table), merge_missing_email)


def stage_products(spark, source_dir: str, table: str = "produits") -> DataFrame:
    """Type the catalogue, parsing prices written with a currency suffix."""
    return stage_products_from(_raw(spark, source_dir, table))


def stage_orders(spark, source_dir: str, table: str = "commandes") -> DataFrame:
    """Type orders: mixed-format order times, order day, normalized status and channel."""
    return stage_orders_from(_raw(spark, source_dir, table))


def stage_order_lines(spark, source_dir: str, table: str = "lignes_commande") -> DataFrame:
    """Type order lines into integer ids and quantities, flagging missing values."""
    return stage_order_lines_from(_raw(spark, source_dir, table))


def stage_payments(spark, source_dir: str, table: str = "paiements") -> DataFrame:
    """Type payment attempts and flag first successes and retried successes."""
    return stage_payments_from(_raw(spark, source_dir, table))


def customer_identity_map(spark, source_dir: str, table: str = "clients_brut") -> DataFrame:
    """Map every raw customer id to the surviving id that shares its e-mail."""
    return customer_identity_map_from(_raw(spark, source_dir, table))
