"""Dimension helpers: unknown members, generated calendars and date hierarchies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# French month names, January to December, and ISO weekday names, Monday to
# Sunday, as the reports display them.
FRENCH_MONTHS = (
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
)
FRENCH_WEEKDAYS = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")

# English month names for the report date hierarchy.
ENGLISH_MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def add_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append one row holding ``values`` and typed NULLs everywhere else."""
    row = dim.sparkSession.range(1).select(
        *[
            (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return dim.unionByName(row)


def day_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``jour``.

    ``start`` and ``end`` may be Python dates or ``Column`` expressions over a
    one-row frame; the days are generated on the executors by ``sequence``.
    """
    def _lit(x):
        return F.lit(x).cast("date") if isinstance(x, (dt.date, str)) else x

    return spark.range(1).select(F.explode(F.sequence(_lit(start), _lit(end), F.expr("interval 1 day"))).alias("jour"))


def calendar(days: DataFrame, day: str = "jour") -> DataFrame:
    """Calendar attributes of each day: year, month, French names, ISO weekday, weekend."""
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    weekdays = F.array(*[F.lit(d) for d in FRENCH_WEEKDAYS])
    iso_dow = (F.weekday(day) + 1).cast("long")
    return days.select(
        F.col(day).alias("jour"),
        F.year(day).cast("long").alias("annee"),
        F.month(day).cast("long").alias("numero_mois"),
        F.element_at(months, F.month(day)).alias("nom_mois"),
        F.date_format(day, "yyyy-MM").alias("annee_mois"),
        iso_dow.alias("numero_jour_semaine"),
        F.element_at(weekdays, F.weekday(day) + 1).alias("nom_jour"),
        iso_dow.isin(6, 7).alias("est_weekend"),
    )


def date_hierarchy(df: DataFrame, col: str) -> DataFrame:
    """Whole-year date table covering the years of ``col`` (NULLs ignored).

    Year, quarter ('Qtr n'), month name and day-of-month levels, one row per
    day from January 1 of the first year to December 31 of the last. Only the
    two bounds are aggregated; days are generated from them on the executors.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("interval 1 day"),
            )
        ).alias("jour")
    )
    names = F.array(*[F.lit(m) for m in ENGLISH_MONTHS])
    return days.select(
        "jour",
        F.year("jour").cast("long").alias("annee"),
        F.concat(F.lit("Qtr "), F.quarter("jour").cast("string")).alias("trimestre"),
        F.quarter("jour").cast("long").alias("numero_trimestre"),
        F.element_at(names, F.month("jour")).alias("mois"),
        F.month("jour").cast("long").alias("numero_mois"),
        F.dayofmonth("jour").cast("long").alias("jour_du_mois"),
    )
