"""A prefix trie over conversations, some of which continue the beginning of another one.

Chat logs repeat themselves: many conversations open alike, and an edited or
regenerated answer starts a branch that shares all turns before it. Each
distinct sequence of first turns is a node of the trie. Its figures show how
much text is stored more than once and where conversations part.

**Fingerprints.** A sequence of turns has the fingerprint
``sum(hash(turn i) * B**(i-1)) mod p``. Fingerprints can be composed: that of a
sequence followed by another one is ``first + second * B**length(first)``. So a
branch gets its fingerprints from those of the shared head and of its own later
turns, and no rebuilt text is ever made.

**Verification.** Turns are referred to by a hash that is first checked to name
one turn only. All members of a node must then agree in their last turn and in
the node before it. If either check fails, another seed is tried.

**Figures of subtrees.** Each node belongs to its smallest member, so a
conversation owns the last part of its own path. A subtree's figures are sums
over the members of its top node, and need no walk through the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baobab.llm.tables import stored

#: Two primes below 2**31, so that products fit into 64 bits, and a factor for each.
PRIMES = (2_147_483_647, 2_147_483_629)
FACTORS = (1_103_515_245, 1_220_703_125)
#: Bits of a turn's position.
POSITION_BITS = 31
NODE = ["depth", "fingerprint"]
#: Conversation ids in one piece of text when a node's members are digested.
IDS_IN_PIECE = 4096


def power(factor: int, exponent: Column, prime: int) -> Column:
    """``factor ** exponent mod prime``."""
    squares = [pow(factor, 1 << bit, prime) for bit in range(POSITION_BITS)]
    chosen = [F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(square)).otherwise(F.lit(1)) for bit, square in enumerate(squares)]
    return reduce(lambda product, next_factor: product * next_factor % prime, chosen, F.lit(1).cast("long"))


def both(part) -> Column:
    """``part(factor, prime, i)`` for both primes, as a pair."""
    return F.struct(*(part(factor, prime, i).alias(f"p{i}") for i, (factor, prime) in enumerate(zip(FACTORS, PRIMES))))


def numbered_turns(turns: DataFrame, seed: int) -> DataFrame:
    """(conv_id, position, turn, size, product, before, bytes) of every turn.

    ``turn`` refers to role and text, ``size`` is the text's length in bytes.
    ``product`` is the fingerprint up to this turn, ``before`` the one without
    it, and ``bytes`` what the turns before it hold.
    """
    said = F.struct("role", "text")
    known = turns.select("conv_id", F.xxhash64(F.lit(seed), said).alias("turn"), F.xxhash64(said).alias("tie"), F.octet_length("text").cast("long").alias("size"), F.col("turn").alias("number"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "tie")
    placed = known.select("conv_id", "turn", "size", F.row_number().over(in_order).cast("long").alias("position"), (F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("bytes"))
    term = both(lambda factor, prime, i: F.pmod("turn", F.lit(prime)) * power(factor, F.col("position") - 1, prime) % prime)
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("term", term).select("*", *(F.sum(f"term.p{i}").over(so_far).alias(f"sum{i}") for i in (0, 1)))
    product = both(lambda factor, prime, i: F.col(f"sum{i}") % prime)
    before = both(lambda factor, prime, i: (F.col(f"sum{i}") - F.col(f"term.p{i}")) % prime)
    return summed.select("conv_id", "position", "turn", "size", "bytes", product.alias("product"), before.alias("before"))


def names_one_turn_each(turns: DataFrame, seed: int) -> bool:
    """Whether no two different turns get the same reference."""
    said = F.struct("role", "text")
    named = turns.groupBy(F.xxhash64(F.lit(seed), said).alias("turn")).agg(F.min(said).alias("least"), F.max(said).alias("most"))
    return named.where(F.col("least") != F.col("most")).isEmpty()


def paths(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """(conv_id, depth, fingerprint, parent, turn, size, bytes, length, total) of every prefix of every conversation.

    The empty prefix is included. ``length`` and ``total`` are the number of
    turns and bytes of the whole conversation.
    """
    empty = both(lambda factor, prime, i: F.lit(0).cast("long"))
    own = turns.groupBy("conv_id").agg(F.max("position").alias("n_own"), F.sum("size").alias("own_bytes"))
    plan = own.join(branches.select("conv_id", "base_id", F.col("n_head").cast("long").alias("n_head")), "conv_id", "left")
    # Turns of the head, as their base has them.
    base = turns.withColumnRenamed("conv_id", "base_id")
    heads = plan.where("n_head > 0").select("conv_id", "base_id", "n_head").join(base, "base_id").where("position <= n_head").drop("base_id", "n_head")
    head_end = heads.groupBy("conv_id").agg(F.max(F.struct("position", "product", (F.col("bytes") + F.col("size")).alias("bytes"))).alias("head"))
    # Where a conversation's own turns begin to count: behind as many as its head was to have.
    left_out = plan.where("n_head > 0").select("conv_id", F.col("n_head").alias("position")).join(turns, ["conv_id", "position"])
    left_out = left_out.select("conv_id", F.struct("product", (F.col("bytes") + F.col("size")).alias("bytes")).alias("skipped"))

    no_head = F.struct(F.lit(0).cast("long").alias("position"), empty.alias("product"), F.lit(0).cast("long").alias("bytes"))
    nothing = F.struct(empty.alias("product"), F.lit(0).cast("long").alias("bytes"))
    plan = plan.join(head_end, "conv_id", "left").join(left_out, "conv_id", "left")
    plan = plan.select("conv_id", F.coalesce("n_head", F.lit(0)).alias("n_head"), "n_own", "own_bytes", F.coalesce("head", no_head).alias("head"), F.coalesce("skipped", nothing).alias("skipped"))
    has_own = F.col("n_own") > F.col("n_head")
    length = F.col("head.position") + F.greatest(F.lit(0), F.col("n_own") - F.col("n_head"))
    total = F.col("head.bytes") + F.when(has_own, F.col("own_bytes") - F.col("skipped.bytes")).otherwise(0)
    plan = plan.withColumn("length", length).withColumn("total", total)

    # The own part moves forward by the turns left out and back by those of the head.
    moved = F.col("n_head") - F.col("head.position")
    shift = both(lambda factor, prime, i: power(pow(factor, -1, prime), moved, prime))
    rest = turns.join(plan.where(has_own).withColumn("shift", shift).withColumnRenamed("bytes", "_"), "conv_id").where("position > n_head")

    def composed(product: str) -> Column:
        return both(lambda factor, prime, i: (F.col(f"head.product.p{i}") + F.pmod(F.col(f"{product}.p{i}") - F.col(f"skipped.product.p{i}"), F.lit(prime)) * F.col(f"shift.p{i}") % prime) % prime)

    rest = rest.select("conv_id", (F.col("position") - moved).alias("depth"), composed("product").alias("fingerprint"), composed("before").alias("parent"), "turn", "size", (F.col("bytes") - F.col("skipped.bytes") + F.col("head.bytes")).alias("bytes"), "length", "total")
    shared = heads.join(plan.select("conv_id", "length", "total"), "conv_id").select("conv_id", F.col("position").alias("depth"), F.col("product").alias("fingerprint"), F.col("before").alias("parent"), "turn", "size", "bytes", "length", "total")
    nowhere = F.lit(0).cast("long")
    roots = plan.select("conv_id", nowhere.alias("depth"), empty.alias("fingerprint"), empty.alias("parent"), nowhere.alias("turn"), nowhere.alias("size"), nowhere.alias("bytes"), "length", "total")
    return roots.unionByName(shared).unionByName(rest)


def join_digest(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each node; they arrive in order and are not gathered."""

    def result(node: tuple, digest) -> pa.RecordBatch:
        depth, fingerprint = node
        pair = pa.array([fingerprint], pa.struct([("p0", pa.int64()), ("p1", pa.int64())]))
        return pa.RecordBatch.from_arrays([pa.array([depth], pa.int64()), pair, pa.array([digest.hexdigest()])], names=[*NODE, "ends_sha256"])

    node, digest = None, None
    for batch in pieces:
        for depth, fingerprint, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
            if node == (depth, fingerprint):
                digest.update(b",")
            else:
                if node:
                    yield result(node, digest)
                node, digest = (depth, fingerprint), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield result(node, digest)


def digest_of_ends(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, a digest of their ids in ascending order."""
    piece = F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece")
    pieces = prefixes.where("depth = length").groupBy(*NODE, piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return in_order.mapInArrow(join_digest, "depth long, fingerprint struct<p0:long,p1:long>, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the smallest member of the node before.

    Nodes with more than a thousandth of all nodes as children, of which there
    are fewer than a thousand, are broadcast; only the others meet in a shuffle.
    """
    own = F.struct("depth", "fingerprint")
    above = F.struct((F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint"))
    owners = nodes.select(own.alias("above"), F.col("conv_id").alias("parent_conv_id"))
    large = nodes.groupBy(above.alias("above")).count().where(F.col("count") > nodes.count() / 1000).select("above")
    large = stored(large.join(owners, "above"))
    children = nodes.withColumn("above", above)
    under_large = children.join(F.broadcast(large), "above")
    others = children.join(F.broadcast(large.select("above")), "above", "left_anti").join(owners, "above", "left")
    return under_large.unionByName(others).drop("above")


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns(conv_id, turn, role, text)``.

    A row ``(conv_id, base_id, n_head)`` of ``branches`` says that a conversation
    begins with the first ``n_head`` turns of another one, in place of as many
    of its own. If the other one is shorter, all its turns are taken; if it is
    absent, none. A conversation has at most one such row.

    Per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree), ``saved_tokens`` (UTF-8 bytes of text in its subtree that need
    not be stored again) and ``ends_sha256`` (a digest of the conversations that
    end there).

    Ids are whole numbers; rows without one belong to no conversation. Turns
    without a number come first, and those that share one are ordered by a hash
    of role and text. A null role or text counts as empty. Other columns are
    not read, and an empty table gives an empty result.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if branches is None:
        branches = turns.sparkSession.createDataFrame([], "conv_id long, base_id long, n_head long")
    for seed in count():
        if not names_one_turn_each(turns, seed):
            continue
        prefixes = stored(paths(stored(numbered_turns(turns, seed)), branches))
        last = F.struct("parent", "turn")
        nodes = stored(
            prefixes.groupBy(*NODE).agg(
                F.count(F.lit(1)).alias("n_convs"),
                F.min(F.struct("conv_id", "bytes")).alias("owner"),
                F.min(last).alias("last"),
                (F.min(last) != F.max(last)).alias("mixed"),
                (F.count_if(F.col("depth") == F.col("length")) == F.count(F.lit(1))).alias("childless"),
            ).select(*NODE, "n_convs", "owner.conv_id", "owner.bytes", "last.parent", "mixed", "childless")
        )
        if nodes.where("mixed").isEmpty():
            break

    # From which byte on a conversation owns its path, and whether it ends in a leaf of its own.
    owned = nodes.groupBy("conv_id").agg(F.min("bytes").alias("owned_from"), F.bool_or("childless").alias("owns_leaf"))
    repeated = F.greatest(F.lit(0), F.coalesce("owned_from", "total") - F.col("bytes"))
    of_members = prefixes.join(owned, "conv_id", "left").select(*NODE, repeated.alias("saved"), F.coalesce("owns_leaf", F.lit(False)).cast("long").alias("leaf"), F.lit(0).alias("child"))
    of_children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint"), F.lit(0).alias("saved"), F.lit(0).alias("leaf"), F.lit(1).alias("child"))
    figures = of_members.unionByName(of_children).groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))

    result = with_parents(nodes).join(figures, NODE).join(digest_of_ends(prefixes), NODE, "left")
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256"))
