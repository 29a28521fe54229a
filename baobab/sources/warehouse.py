"""A folder of Parquet tables where every write is a new, atomically committed version.

A table lives at ``<root>/<name>/v000001``, ``v000002``... A version counts
only once Spark's job commit has written its ``_SUCCESS`` marker, and readers
always take the newest committed version. A job that stops half-way leaves
an uncommitted folder that nobody reads, so a rerun simply writes again, and
a table is never overwritten while a reader (or the job itself) scans it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partition folders that one task can write to at the same time; with more, it sorts its rows.
OPEN_FOLDERS = 64


class SchemaDriftError(ValueError):
    """A write would change a table's declared column names or types."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    In a local session without that setting a private folder is created and
    registered, so tests and single-machine runs work out of the box; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="baobab-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def schema_differences(expected: StructType, found: StructType) -> list[tuple[str, str | None, str | None]]:
    """(column, expected type, found type) for every column missing, extra or retyped.

    Columns are matched by name; order and nullability do not matter.
    """
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    out = []
    for name, t in exp.items():
        if got.get(name) != t:
            out.append((name, t, got.get(name)))
    for name, t in got.items():
        if name not in exp:
            out.append((name, None, t))
    return out


def enforce_schema(df: DataFrame, expected: StructType, table: str = "table") -> DataFrame:
    """Raise ``SchemaDriftError`` unless ``df`` has exactly the expected names and types."""
    diffs = schema_differences(expected, df.schema)
    if diffs:
        raise SchemaDriftError(f"{table}: schema differs from its contract: {diffs}")
    return df.select([f.name for f in expected.fields])


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with rows of one folder in few tasks, so a write makes few files; large folders are split."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "warehouse") -> "Warehouse":
        """A fresh warehouse inside the session's shared storage folder."""
        return cls(spark, f"{storage_root(spark)}/baobab/{prefix}-{uuid.uuid4().hex[:12]}")

    # -- file system helpers (Hadoop API, so HDFS, S3 and local paths all work)
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _committed_versions(self, name: str) -> list[int]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            base = st.getPath().getName()
            if st.isDirectory() and base.startswith("v") and base[1:].isdigit():
                marker, _ = self._fs(f"{st.getPath().toString()}/_SUCCESS")
                if fs.exists(marker):
                    out.append(int(base[1:]))
        return sorted(out)

    def _all_versions(self, name: str) -> list[int]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        return sorted(
            int(st.getPath().getName()[1:])
            for st in fs.listStatus(p)
            if st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()
        )

    def current_path(self, name: str) -> str | None:
        versions = self._committed_versions(name)
        return f"{self.root}/{name}/v{versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def schema(self, name: str) -> StructType | None:
        return self.read(name).schema if self.exists(name) else None

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | None = None,
        contract: StructType | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the committed table.

        Rows of one partition folder are gathered in few tasks first. Without
        ``gather`` each task writes its rows to their folders as they come, with
        no shuffle and no sort: for large tables with a few dozen folders.

        With a ``contract`` the frame must carry exactly those column names and
        types, and so must the table's current version if it has one.
        """
        if contract is not None:
            df = enforce_schema(df, contract, name)
            existing = self.schema(name)
            if existing is not None:
                data_cols = StructType([f for f in existing.fields if f.name not in (partition_by or ())])
                drift = schema_differences(contract, data_cols)
                if drift:
                    raise SchemaDriftError(f"{name}: existing table differs from its contract: {drift}")
        versions = self._all_versions(name)
        target = f"{self.root}/{name}/v{(versions[-1] + 1 if versions else 1):06d}"
        if partition_by and gather:
            df = clustered(df, partition_by)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if gather:
            writer.parquet(target)
        else:
            with self._setting("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
                writer.parquet(target)
        return self.spark.read.parquet(target)

    @contextmanager
    def _setting(self, key: str, value: str):
        """A session setting that holds for one write."""
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous)

    def add(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to ``name`` as files of their own; what earlier loads wrote stays as it is.

        Such a table is read with ``read_loads``: all its committed versions
        together. A load that was stopped has no committed version and adds
        nothing.
        """
        self.write(df, name)
        return self.read_loads(name)

    def loads(self, name: str) -> list[int]:
        """Numbers of the committed loads of ``name``, in order."""
        return self._committed_versions(name)

    def read_loads(self, name: str, after: int = 0) -> DataFrame | None:
        """The rows of every committed load of ``name`` that came after load ``after``, or None without one."""
        paths = [f"{self.root}/{name}/v{version:06d}" for version in self.loads(name) if version > after]
        return self.spark.read.parquet(*paths) if paths else None

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` inside the current version.

        ``df`` must not depend on the table itself (materialize it first); rows
        of partitions absent from ``df`` stay untouched.
        """
        path = self.current_path(name)
        if path is None:
            return self.write(df, name, partition_by=partition_by)
        with self._setting("spark.sql.sources.partitionOverwriteMode", "dynamic"):
            clustered(df, partition_by).write.mode("overwrite").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        return self.spark.read.parquet(path)
