"""What incremental loading has missed in the sales fact, and its repair.

The daily load takes orders of the last three days only, at the catalogue and
identity map of that day. Late orders, new prices and merged customers
therefore never reach older lines. The audit rebuilds the fact from everything
received and compares it with the loaded one; the repair replaces the months
that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.operators.compare import differing_columns, paired_rows
from baobab.plans.history_jobs import incremental_sales_load
from baobab.plans.model import FACT_SALES_COLUMNS, StoreModel
from baobab.plans.star import MONTH_PARTITION, check_and_publish_fact, with_month_partition
from baobab.sources.raw import CombinedExtracts, RawSource
from baobab.sources.warehouse import Warehouse

REBUILT = "fait_ventes_reconstruit"


def _loaded_and_rebuilt(spark, source_dir: str, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The loaded fact, and the one rebuilt from all extracts, which gets a table of its own."""
    loaded = warehouse.read("fait_ventes").drop(MONTH_PARTITION) if warehouse.exists("fait_ventes") else incremental_sales_load(spark, source_dir, warehouse)
    rebuilt = StoreModel(spark, CombinedExtracts(RawSource(spark, source_dir))).fait_ventes
    checked = check_and_publish_fact(warehouse, rebuilt, "fait_ventes", stored_as=REBUILT)
    return loaded, checked


def drifted_lines(loaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Lines that only one of the facts has, or that differ between them, with the columns that do."""
    columns = [c for c in FACT_SALES_COLUMNS if c != "id_ligne"]
    pairs = paired_rows(loaded, rebuilt, "id_ligne", columns)
    found = F.when(F.col("old").isNull(), "absente").when(F.col("new").isNull(), "en_trop").when(F.col("old") != F.col("new"), "differente")
    none = F.array().cast("array<string>")
    return pairs.withColumn("ecart", found).where("ecart is not null").select(
        "id_ligne",
        "ecart",
        F.when(F.col("ecart") == "differente", differing_columns(columns)).otherwise(none).alias("colonnes"),
        F.col("old.montant_ligne").alias("montant_charge"),
        F.col("new.montant_ligne").alias("montant_reconstruit"),
    )


def incremental_drift_audit(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every sales line in which the loaded fact differs from one rebuilt from all extracts.

    The loaded fact is the warehouse's; without one, the incremental load runs
    first. It is not changed. No row means no drift.
    """
    return drifted_lines(*_loaded_and_rebuilt(spark, source_dir, warehouse or Warehouse.scratch(spark, "drift")))


def changed_months(loaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per month with a difference: lines added, removed and changed, and the month's amount before and after."""
    columns = [c for c in FACT_SALES_COLUMNS if c != "id_ligne"]
    month = lambda side: F.trunc(F.col(f"{side}.jour_commande"), "month")
    pairs = paired_rows(loaded, rebuilt, "id_ligne", columns)
    stays = F.col("old").isNotNull() & F.col("new").isNotNull() & month("old").eqNullSafe(month("new"))
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    here = lambda side, moved, changed: F.struct(
        month(side).alias("mois"),
        flag(F.lit(side == "new") & moved).alias("ajoutee"),
        flag(F.lit(side == "old") & moved).alias("retiree"),
        flag(changed).alias("modifiee"),
        (F.col("old.montant_ligne") if side == "old" else F.lit(None).cast("long")).alias("avant"),
        (F.col("new.montant_ligne") if side == "new" else F.lit(None).cast("long")).alias("apres"),
    )
    # A line counts in its old and in its new month; one that stays in its month is changed at most once.
    sides = F.array(
        F.when(F.col("old").isNotNull(), here("old", ~stays, stays & (F.col("old") != F.col("new")))),
        F.when(F.col("new").isNotNull(), here("new", ~stays, F.lit(False))),
    )
    total = lambda name: F.sum(name).cast("long")
    months = pairs.select(F.inline(F.array_compact(sides))).groupBy("mois").agg(
        total("ajoutee").alias("nb_ajoutees"), total("retiree").alias("nb_retirees"), total("modifiee").alias("nb_modifiees"),
        F.coalesce(total("avant"), F.lit(0)).alias("montant_avant"), F.coalesce(total("apres"), F.lit(0)).alias("montant_apres"),
    )
    return months.where("nb_ajoutees + nb_retirees + nb_modifiees > 0")


def sales_fact_repair(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Make the stored sales fact equal to one rebuilt from all extracts; report the months that changed.

    Only those months are written. The report is stored first, so a run that is
    stopped and started again writes the same months.
    """
    wh = warehouse or Warehouse.scratch(spark, "repair")
    loaded, rebuilt = _loaded_and_rebuilt(spark, source_dir, wh)
    report = wh.write(changed_months(loaded, rebuilt), "mois_repares")
    changed = F.broadcast(report.select(F.date_format("mois", "yyyy-MM").alias("_changed")))
    in_changed = lambda fact, how: fact.join(changed, fact[MONTH_PARTITION].eqNullSafe(F.col("_changed")), how)
    content = in_changed(with_month_partition(rebuilt), "left_semi")
    emptied = report.join(content.select(MONTH_PARTITION).distinct(), F.date_format("mois", "yyyy-MM").eqNullSafe(F.col(MONTH_PARTITION)), "left_anti")
    if emptied.isEmpty():
        wh.overwrite_partitions(content, "fait_ventes", [MONTH_PARTITION])
    else:
        # Overwriting cannot empty a month, so the fact becomes a new version without it.
        untouched = in_changed(wh.read("fait_ventes"), "left_anti")
        wh.write(untouched.unionByName(content), "fait_ventes", partition_by=[MONTH_PARTITION])
    return report
