"""Which checks each built row fails, so that a bad record can be repaired at its source.

The quality suite counts failures per check; this report lists them per row. All
checks of a table are worked out in one pass over it. Only relationships need a
join, to the distinct keys of the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.plans.model import StoreModel
from baobab.plans.quality_suite import ACCEPTED, NOT_NULL, RELATIONSHIPS, store_tables
from baobab.sources.warehouse import Warehouse

REPORT = "lignes_en_echec"


def failed_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """(table_name, cle, verifications, bloquant) of every row of ``table`` that fails a check.

    Identical rows stay repeated. A row blocks unless all the checks that it
    fails are of the warning kind.
    """
    rows = tables[table]
    key = rows.columns[0]
    checks = [(f"not_null:{c}", F.col(c).isNull(), True) for c in NOT_NULL.get(table, ())]
    checks += [(f"accepted_values:{c}", ~F.col(c).isin(*allowed), True) for t, c, allowed in ACCEPTED if t == table]
    if table == "stg_paiements":
        checks.append(("positif:montant", F.col("montant") < 0, True))
    for i, (child, column, parent, parent_key, severity) in enumerate(RELATIONSHIPS):
        if child == table:
            known = tables[parent].select(F.col(parent_key).alias(f"_parent_{i}")).distinct()
            rows = rows.join(known, rows[column] == known[f"_parent_{i}"], "left")
            checks.append((f"relationships:{column}", F.col(column).isNotNull() & F.col(f"_parent_{i}").isNull(), severity == "error"))
    failed = [F.when(condition, F.struct(F.lit(name).alias("name"), F.lit(blocks).alias("blocks"))) for name, condition, blocks in checks]
    found = rows.select(F.col(key).cast("string").alias("cle"), F.array_sort(F.array_compact(F.array(*failed))).alias("failed")).where(F.size("failed") > 0)
    return found.select(F.lit(table).alias("table_name"), "cle", F.col("failed.name").alias("verifications"), F.exists("failed", lambda f: f["blocks"]).alias("bloquant"))


def row_check_report(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the tables, and store beside them every row that fails a check with the names of those checks."""
    wh = warehouse or Warehouse.scratch(spark, "row-checks")
    tables = store_tables(StoreModel(spark, source_dir), wh)
    checked = sorted({*NOT_NULL, *(t for t, *_ in ACCEPTED), *(t for t, *_ in RELATIONSHIPS)})
    return wh.write(reduce(DataFrame.unionByName, (failed_rows(tables, t) for t in checked)), REPORT)
