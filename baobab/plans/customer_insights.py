"""Analyses for marketing and pricing: baskets, unmerged customers, dated prices, data release.

Each one starts from the governed facts, the history tables or the vault, so
its figures can be traced to the same rows as the dashboards.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baobab.functions import is_missing, lower_trim, parse_amount, safe_int
from baobab.operators.metrics import sum0
from baobab.plans.history_jobs import incremental_sales_load, snapshot_products
from baobab.plans.model import UNKNOWN_CUSTOMER, StoreModel
from baobab.plans.staging import typed_customers
from baobab.plans.vault_model import Vault
from baobab.sources.raw import RawSource
from baobab.sources.warehouse import Warehouse

#: Raw customer columns, and whether they identify a person.
PERSONAL = {
    "id_client": False,
    "email": True,
    "prenom": True,
    "nom": True,
    "ville": False,
    "pays": False,
    "date_inscription": False,
    "telephone": True,
}


def products_bought_together(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pairs of products that share an order, with support, confidence both ways and lift.

    The distinct (order, product) rows are written once; pairs, product counts
    and the number of orders all come from that table.
    """
    wh = warehouse or Warehouse.scratch(spark, "baskets")
    baskets = wh.write(StoreModel(spark, source_dir).ventes_officielles.select("id_commande", "id_produit").distinct(), "paniers")
    orders_with = baskets.groupBy("id_produit").agg(F.count("*").alias("n"))
    a, b = (baskets.select("id_commande", F.col("id_produit").alias(f"id_produit_{x}")) for x in "ab")
    pairs = a.join(b, "id_commande").where("id_produit_a < id_produit_b").groupBy("id_produit_a", "id_produit_b").agg(F.count("*").alias("nb_commandes"))
    for x in "ab":
        pairs = pairs.join(orders_with.select(F.col("id_produit").alias(f"id_produit_{x}"), F.col("n").cast("double").alias(f"n_{x}")), f"id_produit_{x}")
    total = baskets.agg(F.count_distinct("id_commande").cast("double").alias("n_total"))
    both = F.col("nb_commandes")
    return pairs.crossJoin(F.broadcast(total)).select(
        "id_produit_a",
        "id_produit_b",
        "nb_commandes",
        (both / F.col("n_total")).alias("support"),
        (both / F.col("n_a")).alias("confiance_ab"),
        (both / F.col("n_b")).alias("confiance_ba"),
        (both * F.col("n_total") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def customers_without_email(spark, source_dir: str) -> DataFrame:
    """Official sales of each customer without an e-mail, and the customer that the facts credit with them."""
    m = StoreModel(spark, source_dir)
    raw = m.raw("clients_brut").select(safe_int("id_client").alias("id_client"), is_missing("email").alias("sans_email"))
    customers = raw.where("id_client IS NOT NULL").groupBy("id_client").agg(F.bool_and("sans_email").alias("sans_email")).where("sans_email").select("id_client")
    orders = m.stg_commandes.select("id_commande", "id_client").distinct().join(customers, "id_client")
    sales = m.ventes_officielles.withColumnRenamed("id_client", "id_client_defaut").join(orders, "id_commande")
    return sales.groupBy("id_client").agg(
        F.min("id_client_defaut").alias("id_client_defaut"),
        F.count_distinct("id_commande").cast("long").alias("nb_commandes"),
        sum0("montant_ligne").alias("ca_officiel"),
        F.max("jour_commande").alias("derniere_commande"),
    )


def vault_customer_sales(spark, source_dir: str) -> DataFrame:
    """Gross sales per customer from the vault alone, merged customers under their surviving key."""
    v = Vault(StoreModel(spark, source_dir))
    # Hash keys move as the 16 bytes that their text stands for.
    short = lambda table: table.select(*[F.unhex(c).alias(c) if c.endswith("_hk") else F.col(c) for c in table.columns])
    survivors = short(v.link_client_same_as()).groupBy("hub_client_hk").agg(F.min("hub_client_valide_hk").alias("valide"))
    names = short(v.hub_client()).select("hub_client_hk", F.col("business_key_id_client").alias("id_client"))
    measures = short(v.sat_vente()).select("link_vente_hk", "quantite", "montant_ligne", "marge_ligne")
    sales = short(v.link_vente()).where("id_ligne IS NOT NULL").join(measures, "link_vente_hk").join(survivors, "hub_client_hk", "left")
    totals = sales.groupBy(F.coalesce("valide", "hub_client_hk").alias("hub_client_hk")).agg(
        F.count_distinct("hub_commande_hk").cast("long").alias("nb_commandes"),
        sum0("quantite").alias("quantite"),
        sum0("montant_ligne").alias("montant"),
        sum0("marge_ligne").alias("marge"),
    )
    return totals.join(names, "hub_client_hk", "left").select(F.lower(F.hex("hub_client_hk")).alias("hub_client_hk"), "id_client", "nb_commandes", "quantite", "montant", "marge")


def price_sales_by_date(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` valued at the catalogue version in force at order time, beside the current price.

    ``versions`` is the type-2 history of the catalogue. A product's first
    version also holds for everything ordered before it. A sale without an
    order time has no dated price; no sale is dropped or repeated.
    """
    first = versions.groupBy("id_produit").agg(F.min("valid_from").alias("premiere"))
    dated = versions.join(first, "id_produit").select(
        F.col("id_produit").alias("produit"),
        F.when(F.col("valid_from") > F.col("premiere"), F.col("valid_from")).alias("debut"),
        F.col("valid_to").alias("fin"),
        F.col("prix_unitaire").alias("prix_applique"),
        F.col("cout_unitaire").alias("cout_applique"),
    )
    current = versions.where("valid_to IS NULL").select("id_produit", F.col("prix_unitaire").alias("prix_courant"))
    at = F.col("date_commande_chargement")
    in_force = (F.col("id_produit") == F.col("produit")) & at.isNotNull() & (F.col("debut").isNull() | (F.col("debut") <= at)) & (F.col("fin").isNull() | (at < F.col("fin")))
    quantity, price = F.col("quantite"), F.col("prix_applique")
    valued = sales.join(dated, in_force, "left").join(current, "id_produit", "left").select(
        "id_ligne",
        "id_produit",
        "date_commande_chargement",
        "quantite",
        "prix_applique",
        (quantity * price).alias("montant_date"),
        (quantity * (price - F.col("cout_applique"))).alias("marge_date"),
        (quantity * F.col("prix_courant")).alias("montant_courant"),
    )
    return valued.withColumn("ecart", F.col("montant_courant") - F.col("montant_date"))


def sales_at_dated_prices(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every sale at the price in force when it was ordered, and the difference to today's price."""
    sales = incremental_sales_load(spark, source_dir, warehouse)
    return price_sales_by_date(sales, snapshot_products(spark, source_dir, warehouse))


def pseudonym(value: Column, secret: str) -> Column:
    """A keyed hash of ``value``: equal for equal values, and not computable without ``secret``."""
    return F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), value), 256)), 256)


def pseudonymized_customers(spark, source_dir: str, secret: str | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Customers of both extracts without personal columns, written as ``clients_pseudonymises``.

    Duplicates can still be merged by ``email_pseudonyme``. Pseudonyms of
    several releases match only if they were made with the same ``secret``;
    without one, a new secret is drawn and forgotten.
    """
    secret = secret or secrets.token_hex(32)
    source = RawSource(spark, source_dir)
    raw = source.table("clients_brut").unionByName(source.table("clients_maj"))
    email = F.when(~is_missing("email"), pseudonym(lower_trim("email"), secret))
    # The pseudonym replaces the address before any other step reads the row.
    typed = typed_customers(raw.withColumn("email", email)).withColumnRenamed("email", "email_pseudonyme")
    released = [c for c, personal in PERSONAL.items() if not personal]
    out = typed.select(released[0], "email_pseudonyme", *released[1:]).distinct()
    return (warehouse or Warehouse.scratch(spark, "release")).write(out, "clients_pseudonymises")


def customer_retention(spark, source_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and what they spend.

    Sales are first summed per customer and month, so whatever follows handles
    at most one row for each month of a customer, however much one of them buys.
    """
    sales = StoreModel(spark, source_dir).ventes_officielles.where((F.col("id_client") != UNKNOWN_CUSTOMER) & F.col("jour_commande").isNotNull())
    monthly = sales.groupBy("id_client", F.trunc("jour_commande", "month").alias("mois")).agg(F.sum("montant_ligne").alias("ca"))
    placed = monthly.withColumn("cohorte", F.min("mois").over(Window.partitionBy("id_client")))
    elapsed = (F.year("mois") - F.year("cohorte")) * 12 + F.month("mois") - F.month("cohorte")
    counts = placed.groupBy("cohorte", elapsed.cast("long").alias("mois_ecoules")).agg(F.count(F.lit(1)).alias("nb_clients"), sum0("ca").alias("ca_officiel"))
    # Everyone of a cohort buys in its first month.
    size = F.max(F.when(F.col("mois_ecoules") == 0, F.col("nb_clients"))).over(Window.partitionBy("cohorte"))
    return counts.withColumn("taille_cohorte", size).select(
        "cohorte", "mois_ecoules", "nb_clients", "taille_cohorte", (F.col("nb_clients") / F.col("taille_cohorte")).alias("taux_retention"), "ca_officiel"
    )


def written_amount(text: str) -> Column:
    """The whole number that an amount means to a reader: white space inside it and a closing XOF do not count."""
    return safe_int(F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", ""), r"(?i)xof\z", ""))


def misread_prices(spark, source_dir: str) -> DataFrame:
    """Catalogue rows whose price or cost staging reads differently from what is written, and the revenue at stake."""
    m = StoreModel(spark, source_dir)
    products = m.raw("produits").select(
        safe_int("id_produit").alias("id_produit"),
        parse_amount("prix_unitaire").alias("prix_lu"),
        written_amount("prix_unitaire").alias("prix_ecrit"),
        parse_amount("cout_unitaire").alias("cout_lu"),
        written_amount("cout_unitaire").alias("cout_ecrit"),
    )
    misread = products.where("id_produit is not null and not (prix_lu <=> prix_ecrit and cout_lu <=> cout_ecrit)")
    sold = m.ventes_officielles.groupBy("id_produit").agg(F.sum("quantite").alias("vendue"), F.sum("montant_ligne").alias("ca"))
    quantity = F.coalesce(F.col("vendue"), F.lit(0)).cast("long")
    return misread.join(sold, on="id_produit", how="left").select(
        *products.columns, quantity.alias("quantite"), F.coalesce(F.col("ca"), F.lit(0)).cast("long").alias("ca_officiel"), (quantity * F.col("prix_ecrit")).alias("ca_corrige")
    )
