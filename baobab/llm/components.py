"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.llm.tables import stored


# Links that one task takes in a round, and the tasks that even a few links are dealt to.
TASK_LINKS, LEAST_TASKS = 100_000, 8


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; ``root`` is the smallest node it is linked to, however far.

    Each round points every node's larger neighbours, then its smaller ones,
    at the smallest neighbour. Rounds shorten paths by about half, each is
    stored before the next, and they end when no link changes. Nodes can be of
    any orderable type; null nodes are left out.

    Links never become more, so their number says how many tasks a round needs.
    Every task leaves files of its own at each of the round's shuffles, and with
    few links those would take far more disk than the links.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()):
        tasks = max(LEAST_TASKS, state[0] // TASK_LINKS)
        edges = edges.coalesce(tasks)
        both = edges.select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("root").alias("node"), F.col("node").alias("root")))).alias("e")).select("e.*")
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        outward = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        outward = outward.coalesce(tasks).distinct().coalesce(tasks)
        smallest = outward.groupBy("node").agg(F.min("root").alias("least"))
        inward = outward.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(inward.unionByName(smallest.select("node", F.col("least").alias("root"))).coalesce(tasks).distinct().coalesce(tasks))
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
