"""Keyed tables that change often, kept as a log of changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.sources.warehouse import Warehouse

ARRIVAL = "_arrivee"
COVERED = "_jusqua"


class ChangeLog:
    """A table whose changes are added as small files and resolved when it is read.

    Each change holds all new rows of the keys that it touches. A reader takes,
    for every key, the rows of its newest change: it drops the rows whose key
    occurs in a later one, so the first and largest change is only compared with
    the keys of later ones. Adding the same change again after a stop therefore
    alters nothing. After ``compact_after`` changes the
    whole table is written once, and later reads start from there. One job at a
    time may add changes; reading is always possible.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str], compact_after: int = 20):
        self.warehouse = warehouse
        self.name = name
        self.keys = list(keys)
        self.compact_after = compact_after
        self.whole = f"{name}_complet"

    def _same_key(self, a: DataFrame, b: DataFrame) -> Column:
        return reduce(lambda x, y: x & y, (a[k].eqNullSafe(b[k]) for k in self.keys))

    def _covered(self) -> int:
        """The last change that the compacted table includes."""
        row = self.warehouse.read(self.whole).select(COVERED).first() if self.warehouse.exists(self.whole) else None
        return row[COVERED] if row else 0

    def add(self, rows: DataFrame) -> DataFrame:
        """Add one change; return its rows as stored."""
        stored = self.warehouse.write(rows, self.name)
        changes = self.warehouse.loads(self.name)
        if len([c for c in changes if c > self._covered()]) >= self.compact_after:
            self.warehouse.write(self.read().withColumn(COVERED, F.lit(changes[-1])), self.whole)
        return stored

    def read(self) -> DataFrame | None:
        """The current rows of every key, or None before the first change."""
        covered = self._covered()
        whole = self.warehouse.read(self.whole).drop(COVERED) if covered else None
        changes = self._changes(after=covered)
        if changes is None:
            return whole
        current = changes
        first = min(c for c in self.warehouse.loads(self.name) if c > covered)
        later = self._changes(after=first)
        if later is not None:
            newest = later.groupBy(*self.keys).agg(F.max(ARRIVAL).alias(ARRIVAL))
            current = changes.join(newest, self._same_key(changes, newest) & (changes[ARRIVAL] < newest[ARRIVAL]), "left_anti")
        current = current.drop(ARRIVAL)
        if whole is None:
            return current
        touched = changes.select(*self.keys).distinct()
        return whole.join(touched, self._same_key(whole, touched), "left_anti").unionByName(current)

    def _changes(self, after: int) -> DataFrame | None:
        """The rows of all changes after change ``after``, with the number of theirs."""
        changes = self.warehouse.read_loads(self.name, after=after)
        arrival = F.regexp_extract(F.col("_metadata.file_path"), r"/v([0-9]+)/[^/]*\z", 1).cast("int")
        return None if changes is None else changes.select("*", arrival.alias(ARRIVAL))
