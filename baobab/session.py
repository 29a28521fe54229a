"""Spark settings the warehouse jobs are designed for.

``cluster_settings`` sizes shuffles from the input volume so partitions stay
near a target size; ``local_session`` builds the single-machine session used
by tests and the command line when no cluster is configured.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def cluster_settings(input_bytes: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of raw extracts.

    * Scans split files into ``target_partition_mb`` pieces.
    * Shuffles start with enough partitions for that size and let adaptive
      execution coalesce small ones, split skewed join partitions and turn
      joins into broadcasts once a side's measured size is small.
    * Order times carry no zone, so the session zone is pinned to UTC.
    """
    partitions = max(200, math.ceil(input_bytes / (target_partition_mb * MB)))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * target_partition_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.parquet.compression.codec": "zstd",
    }


def local_session(cores: int = 8, app: str = "baobab") -> SparkSession:
    """A local session with the same planner settings and no web interface."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in cluster_settings(0).items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(2 * cores)).config("spark.ui.enabled", "false")
    return builder.getOrCreate()
