"""Orders that still owe money or must be refunded, kept current by the sales and payment streams.

Each stream calls ``update_balances`` with the orders that its batch touched.
Their balance is worked out anew from the stored orders, sales and payments, so
it does not matter which of them arrives first, and a repeated call changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.plans.model import EXCLUDED_STATUSES
from baobab.sources.change_log import ChangeLog
from baobab.sources.warehouse import Warehouse

BALANCES = "soldes_commandes"
COLUMNS = "id_commande bigint, statut string, montant_du bigint, encaisse bigint, reste bigint"


def balances_of(touched: DataFrame, orders: DataFrame | None, sales: DataFrame | None, flags: DataFrame | None) -> DataFrame:
    """Amount due, paid and left per touched order; an unknown amount leaves the balance unknown.

    Nothing is due for orders that are cancelled, returned, without a status or
    without lines. Each input may be missing as long as nothing of it arrived.
    """
    out = touched.where("id_commande is not null").select("id_commande").distinct()
    for rows, totals in (
        (orders, [F.min("statut").alias("statut")]),
        (sales, [F.when(F.count_if(F.col("montant_ligne").isNull()) == 0, F.sum("montant_ligne")).cast("long").alias("total"), F.lit(True).alias("vendue")]),
        (flags, [F.min(F.when(F.col("premier_succes").isNotNull(), F.struct("encaisse"))).alias("succes"), F.lit(True).alias("payee")]),
    ):
        if rows is not None:
            found = rows.join(out.select("id_commande"), on="id_commande", how="left_semi").groupBy("id_commande").agg(*totals)
            out = out.join(found, on="id_commande", how="left")
    for name, kind in (("statut", "string"), ("total", "bigint"), ("vendue", "boolean"), ("succes", "struct<encaisse:bigint>"), ("payee", "boolean")):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(kind))
    nothing_due = F.col("statut").isNull() | F.col("statut").isin(*EXCLUDED_STATUSES) | F.col("vendue").isNull()
    due = F.when(nothing_due, F.lit(0).cast("long")).otherwise(F.col("total"))
    paid = F.when(F.col("succes").isNull(), F.lit(0).cast("long")).otherwise(F.col("succes.encaisse"))
    known = out.where("vendue or payee")
    return known.select("id_commande", "statut", due.alias("montant_du"), paid.alias("encaisse"), (due - paid).alias("reste"))


def _log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, BALANCES, ["id_commande"])


def update_balances(warehouse: Warehouse, touched: DataFrame) -> None:
    """Store the balance of the touched orders anew."""
    from baobab.streaming.payments import flags_log
    from baobab.streaming.sales import fact_log, order_log

    _log(warehouse).add(balances_of(touched, order_log(warehouse).read(), fact_log(warehouse).read(), flags_log(warehouse).read()))


def open_balances(warehouse: Warehouse) -> DataFrame:
    """Orders whose balance is not zero: positive when the customer owes, NULL when an amount is unknown."""
    rows = _log(warehouse).read()
    return warehouse.spark.createDataFrame([], COLUMNS) if rows is None else rows.where("reste is null or reste != 0")
