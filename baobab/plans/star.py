"""Star schema: customer, product and calendar dimensions, sales and payment facts.

Facts are published partitioned by order month (``mois_commande``,
``yyyy-MM``) so that incremental loads rewrite only the months they touch
and readers filtering on a period prune whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.operators.dimensional import calendar, date_hierarchy as build_date_hierarchy, day_range
from baobab.plans.contracts import contract
from baobab.plans.model import CALENDAR_END, CALENDAR_START, StoreModel
from baobab.sources.warehouse import Warehouse

MONTH_PARTITION = "mois_commande"


def with_month_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH_PARTITION, F.date_format("jour_commande", "yyyy-MM"))


def publish_fact(warehouse: Warehouse, fact: DataFrame, table: str, stored_as: str | None = None) -> DataFrame:
    """Write a fact under its contract, partitioned by order month; return it read back.

    Each task writes to the folders of its months directly, as the fact is the
    largest table and would otherwise move once more only to be written.
    """
    checked = fact.select(*[f.name for f in contract(table).fields])
    written = warehouse.write(with_month_partition(checked), stored_as or table, partition_by=[MONTH_PARTITION], gather=False)
    return written.drop(MONTH_PARTITION)


def check_and_publish_fact(warehouse: Warehouse, fact: DataFrame, table: str, stored_as: str | None = None) -> DataFrame:
    """Like ``publish_fact`` but refuses a frame or an existing table that drifts from the contract.

    ``stored_as`` keeps another version of the fact under a name of its own.
    """
    from baobab.sources.warehouse import SchemaDriftError, enforce_schema, schema_differences

    expected = contract(table)
    fact = enforce_schema(fact, expected, table)
    existing = warehouse.schema(stored_as or table)
    if existing is not None:
        data_cols = type(existing)([f for f in existing.fields if f.name != MONTH_PARTITION])
        drift = schema_differences(expected, data_cols)
        if drift:
            raise SchemaDriftError(f"{table}: existing table differs from its contract: {drift}")
    return publish_fact(warehouse, fact, table, stored_as)


def dim_customers(spark, source_dir: str) -> DataFrame:
    """Customer dimension (no e-mail or phone) plus the unknown member -1."""
    return StoreModel(spark, source_dir).dim_clients


def dim_products(spark, source_dir: str) -> DataFrame:
    """Product dimension; a missing category reads 'Non catégorisé'."""
    return StoreModel(spark, source_dir).dim_produits


def dim_calendar(spark, source_dir: str | None = None, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day of the reporting calendar, French month and day names."""
    return calendar(day_range(spark, start, end))


def date_hierarchy(spark, source_dir: str) -> DataFrame:
    """Whole-year date table spanning the order days, with year, quarter, month, day levels."""
    return build_date_hierarchy(StoreModel(spark, source_dir).stg_commandes, "jour_commande")


def fact_sales(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Sales fact at line grain, written partitioned by order month and read back."""
    wh = warehouse or Warehouse.scratch(spark, "fact-sales")
    return check_and_publish_fact(wh, StoreModel(spark, source_dir).fait_ventes, "fait_ventes")


def fact_payments(spark, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Payment fact at attempt grain, written partitioned by order month and read back."""
    wh = warehouse or Warehouse.scratch(spark, "fact-payments")
    return check_and_publish_fact(wh, StoreModel(spark, source_dir).fait_paiements, "fait_paiements")
