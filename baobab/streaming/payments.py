"""Per-order payment flags kept by a stateful streaming aggregation.

Attempts stream in as raw rows. Identical rows count once (streaming
``dropDuplicates``), and a grouped aggregate per order keeps attempts, the
lowest successful id with its amount, further successes and failures in
Spark's checkpointed state store. A success arriving late with a lower id
simply becomes the new minimum. Each micro-batch adds the orders it updated to
the log of flags and works out their open balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baobab.functions import lower_trim, safe_int, snake_code
from baobab.sources.change_log import ChangeLog
from baobab.sources.raw import RAW_COLUMNS, raw_schema
from baobab.sources.warehouse import Warehouse
from baobab.streaming.balances import update_balances
from baobab.streaming.sales import checkpoint_name

FLAGS = "drapeaux_paiements"


def payment_flags(attempts: DataFrame) -> DataFrame:
    """Per order: attempts, first success id and amount, retried successes, failures."""
    ok = F.col("statut_paiement") == "reussi"
    return attempts.groupBy("id_commande").agg(
        F.count(F.lit(1)).cast("long").alias("nb_tentatives"),
        F.min(F.when(ok, F.col("id_paiement"))).alias("premier_succes"),
        F.min(F.when(ok, F.struct("id_paiement", F.col("montant").isNull(), "montant")))["montant"].alias("encaisse"),
        F.greatest(F.count_if(ok) - 1, F.lit(0)).cast("long").alias("nb_doublons"),
        F.count_if(F.col("statut_paiement") == "echoue").cast("long").alias("nb_echecs"),
    )


def flags_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse, FLAGS, ["id_commande"])


def typed_attempts(raw: DataFrame) -> DataFrame:
    """Typed attempts as staging types them, without ranking; NULL ids left out."""
    return raw.select(
        safe_int("id_paiement").alias("id_paiement"),
        safe_int("id_commande").alias("id_commande"),
        safe_int("montant").alias("montant"),
        snake_code("methode").alias("methode"),
        lower_trim("statut_paiement").alias("statut_paiement"),
    ).where(F.col("id_paiement").isNotNull() & F.col("id_commande").isNotNull())


def run_payment_flags_stream(spark: SparkSession, payments_path: str, warehouse: Warehouse, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the flag stream over all files available now; return the flags table."""
    raw = spark.readStream.schema(raw_schema(RAW_COLUMNS["paiements"])).option("maxFilesPerTrigger", files_per_trigger).parquet(payments_path)
    flags = payment_flags(typed_attempts(raw).dropDuplicates())

    def merge(batch: DataFrame, batch_id: int) -> None:
        marker = f"_lot_paiements_{checkpoint_name(checkpoint)}_{batch_id}"
        if warehouse.exists(marker):
            return
        updated = flags_log(warehouse).add(batch.select(*flags.columns))
        update_balances(warehouse, updated)
        warehouse.write(batch.sparkSession.range(1).select(F.lit(batch_id).alias("lot")), marker)

    q = flags.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return flags_log(warehouse).read()
