"""Keep the sales fact and daily official revenue current from order and line streams.

Orders and lines arrive as files of raw text rows (a base extract, then
later extracts that re-send changed rows). One streaming query reads both
folders; each micro-batch, in ``foreachBatch``:

1. types its rows and adds them to the logs of orders (by ``id_commande``) and
   lines (by ``id_ligne``): a later arrival replaces an earlier row with the
   same id;
2. recomputes the fact rows of every line touched by the batch, including
   lines that arrived before their order and now find it;
3. adds those rows to the log of the fact and recomputes the daily official
   revenue of the days they left or entered, so a cancellation retracts a sale
   from its day, and the open balance of the orders concerned.

A batch writes only what it changes (see ``ChangeLog``), and marks itself done
after its last write, so a restart replays an unfinished batch and skips a
finished one: no change is lost or applied twice. The days and orders that a
batch affects are stored before the fact changes, because a replay could no
longer see which day a sale has left. Marks belong to one checkpoint: batch
numbers begin again with a new one.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.plans import staging
from baobab.plans.model import build_fact_sales, is_official, resolved_orders
from baobab.sources.change_log import ChangeLog
from baobab.sources.raw import RAW_COLUMNS, raw_schema
from baobab.sources.warehouse import Warehouse
from baobab.streaming.balances import update_balances

ORDER_STATE = "etat_commandes"
LINE_STATE = "etat_lignes"
FACT = "fait_ventes_flux"
DAILY = "ca_jour_flux"


def _tagged(spark: SparkSession, path: str, table: str, kind: str, files_per_trigger: int) -> DataFrame:
    cols = RAW_COLUMNS[table]
    stream = spark.readStream.schema(raw_schema(cols)).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    return stream.select(F.lit(kind).alias("_kind"), F.to_json(F.struct(*cols)).alias("_row"))


def _unpack(batch: DataFrame, kind: str, table: str) -> DataFrame:
    schema = raw_schema(RAW_COLUMNS[table])
    rows = batch.where(F.col("_kind") == kind).select(F.from_json("_row", schema).alias("r")).select("r.*")
    return rows


def daily_official_revenue(fact: DataFrame) -> DataFrame:
    """Official revenue, orders and lines per order day (NULL day included)."""
    return (
        fact.where(is_official("statut"))
        .groupBy("jour_commande")
        .agg(
            F.sum("montant_ligne").cast("long").alias("ca_officiel"),
            F.count_distinct("id_commande").cast("long").alias("nb_commandes_officiel"),
            F.count(F.lit(1)).cast("long").alias("nb_lignes"),
        )
    )


def checkpoint_name(checkpoint: str) -> str:
    """A short name for one checkpoint, for use in table names."""
    return sha256(checkpoint.encode()).hexdigest()[:12]


def order_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, ORDER_STATE, ["id_commande"])


def fact_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, FACT, ["id_ligne"])


def sales_fact(warehouse: Warehouse) -> DataFrame:
    """The sales fact as the stream has brought it up to date."""
    return fact_log(warehouse).read()


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Official revenue of every day that has official sales."""
    return ChangeLog(warehouse, DAILY, ["jour_commande"]).read().where("nb_lignes > 0")


class SalesFactStream:
    """Applies micro-batches of orders and lines to the sales fact, its daily revenue and the open balances."""

    def __init__(self, warehouse: Warehouse, products: DataFrame, id_map: DataFrame, checkpoint: str = ""):
        self.run = checkpoint_name(checkpoint)
        self.wh = warehouse
        self.products = products
        self.id_map = id_map
        self.orders = order_log(warehouse)
        self.lines = ChangeLog(warehouse, LINE_STATE, ["id_ligne"])
        self.fact = fact_log(warehouse)
        self.daily = ChangeLog(warehouse, DAILY, ["jour_commande"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        marker = f"_lot_{self.run}_{batch_id}"
        if self.wh.exists(marker):
            return
        orders = staging.stage_orders_from(_unpack(batch, "order", "commandes")).distinct()
        lines = staging.stage_order_lines_from(_unpack(batch, "line", "lignes_commande")).distinct()
        order_cols = ["id_commande", "id_client", "date_commande", "jour_commande", "statut", "canal"]
        line_cols = ["id_ligne", "id_commande", "id_produit", "quantite"]
        orders = self.orders.add(orders.select(*order_cols).where(F.col("id_commande").isNotNull()))
        lines = self.lines.add(lines.select(*line_cols).where(F.col("id_ligne").isNotNull()))

        touched_orders = orders.select("id_commande").unionByName(lines.select("id_commande")).distinct()
        touched_lines = self.lines.read().join(touched_orders, on="id_commande", how="left_semi")
        o = resolved_orders(self.orders.read().join(touched_orders, on="id_commande", how="left_semi"), self.id_map)
        changed = self.wh.write(build_fact_sales(touched_lines, o, self.products), f"_changements_{self.run}_{batch_id}")

        affected = f"_touches_{self.run}_{batch_id}"
        if not self.wh.exists(affected):
            places, old_fact = changed.select("id_commande", "jour_commande"), self.fact.read()
            if old_fact is not None:
                places = places.unionByName(old_fact.join(changed.select("id_ligne"), on="id_ligne", how="left_semi").select("id_commande", "jour_commande"))
            self.wh.write(places.distinct(), affected)
        places = self.wh.read(affected)
        self.fact.add(changed)

        days, fact = places.select("jour_commande").distinct(), self.fact.read()
        fresh = daily_official_revenue(fact.join(days, on=fact["jour_commande"].eqNullSafe(days["jour_commande"]), how="left_semi"))
        # A day that has lost its last official sale is stored with no lines.
        count = lambda name: F.coalesce(fresh[name], F.lit(0).cast("long")).alias(name)
        all_days = days.join(fresh, days["jour_commande"].eqNullSafe(fresh["jour_commande"]), "left")
        self.daily.add(all_days.select(days["jour_commande"], "ca_officiel", count("nb_commandes_officiel"), count("nb_lignes")))
        update_balances(self.wh, places.select("id_commande").unionByName(touched_orders))
        self.wh.write(batch.sparkSession.range(1).select(F.lit(batch_id).alias("lot")), marker)


def run_sales_fact_stream(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    products: DataFrame,
    id_map: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_trigger: int = 1,
) -> SalesFactStream:
    """Run the stream over all files available now, then stop; state survives in ``warehouse``.

    ``products`` is the staged catalogue and ``id_map`` the customer identity
    map used to value lines and re-route customers. Restarting with the same
    ``checkpoint`` and ``warehouse`` resumes where the last run stopped.
    """
    products = warehouse.write(products.select("id_produit", "prix_unitaire", "cout_unitaire"), "_produits_flux")
    id_map = warehouse.write(id_map, "_correspondance_flux")
    job = SalesFactStream(warehouse, products, id_map, checkpoint)
    events = _tagged(spark, orders_path, "commandes", "order", files_per_trigger).unionByName(
        _tagged(spark, lines_path, "lignes_commande", "line", files_per_trigger)
    )
    q = events.writeStream.foreachBatch(job.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return job
