"""Storing the graph: no triple twice, no shuffle of triples, compressed exports."""

import glob

from pyspark.sql import functions as F
from baobab.sources.warehouse import Warehouse


def test_a_table_written_in_place_keeps_its_rows_and_the_session_settings(spark):
    wh = Warehouse.scratch(spark, "test-in-place")
    rows = spark.range(1000).select("id", F.concat(F.lit("p"), F.col("id") % 70).alias("p"))
    stored = wh.write(rows, "t", partition_by=["p"], gather=False)
    assert sorted(map(tuple, stored.select("id", "p").collect())) == sorted(map(tuple, rows.collect()))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
