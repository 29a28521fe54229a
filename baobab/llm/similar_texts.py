"""Similarity join of texts on the Jaccard similarity of their word n-grams.

1. A text becomes the set of its five-word shingles. Texts with equal sets
   form one class, so copies are never compared.
2. MinHash values in bands find candidates: classes that agree in a band. At
   the threshold of 0.8, a pair misses all 32 bands once in 300,000 times.
3. Candidates are pruned in a Bayesian way: MinHash values are compared a few
   at a time, and a pair is dropped as soon as the posterior probability that
   its similarity reaches the threshold falls below a tolerance.
4. What remains is verified on the complete shingle sets.

A large group of near copies would give a pair for any two of its members.
Therefore every class is first compared with one leader per band, and then,
inside tasks, with the members of its bands that are still apart. That gives
groups of classes that may be similar. Each group is verified block against
block, and only a count and one link per class leave a task.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, ShortType, StructType

from baobab.llm.components import connected_components
from baobab.llm.tables import stored

BANDS, BAND_ROWS = 32, 5
WORDS = re.compile(r"\w+")


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` lower-case words; a shorter text is one run."""
    known: dict[str, int] = {}
    words = WORDS.findall((text or "").lower())
    for w in set(words):
        known[w] = xxhash.xxh3_64_intdigest(w)
    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(codes) - width + 1) if len(codes) else 0
    mixed = np.zeros(runs, np.uint64)
    for k in range(min(width, len(codes))):
        mixed = (mixed ^ codes[k : k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(2024)
    return tuple(random.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each non-empty set, one row per set; 16 bits of each tell sets apart."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors, offsets = permutations()
    rows = np.empty((len(factors), len(sets)), np.uint32)
    for i, (a, b) in enumerate(zip(factors, offsets)):
        rows[i] = np.minimum.reduceat((joined * a + b) >> np.uint64(32), starts)
    return rows.T.astype(np.uint16).view(np.int16)


@F.pandas_udf(StructType().add("class", BinaryType()).add("signature", ArrayType(ShortType())))
def minhash(texts: pd.Series) -> pd.DataFrame:
    """Digest and MinHash values of each text's shingles; null for a text without words."""
    found, group, size = [], [], 0

    def finish() -> None:
        full = [s for s in group if len(s)]
        rows = iter(signatures(full)) if full else iter(())
        found.extend((blake2b(s.tobytes(), digest_size=16).digest(), next(rows)) if len(s) else (None, None) for s in group)

    for text in texts:
        group.append(shingles(text))
        size += len(group[-1])
        if size > 200_000:
            finish()
            group, size = [], 0
    finish()
    return pd.DataFrame(found, columns=["class", "signature"])


@F.pandas_udf(BinaryType())
def shingle_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingles(t).tobytes())


def reaches_threshold(matches: int, compared: int, threshold: float) -> float:
    """Posterior probability of a similarity of ``threshold`` or more, from a uniform prior."""
    n = compared + 1
    return sum(comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(matches + 1))


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among ``compared`` values below which a pair is dropped."""
    return next(m for m in range(compared + 2) if m > compared or reaches_threshold(m, compared, threshold) >= tolerance)


def pruning(threshold: float, tolerance: float, step: int = 16):
    """A function on two tables of signatures: the rows in which the posterior does not rule the threshold out."""
    limits = [(n, fewest_matches(n, threshold, tolerance)) for n in range(step, BANDS * BAND_ROWS + 1, step)]

    def remaining(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
        for n, least in limits:
            matches[alive] += (a[alive, n - step : n] == b[alive, n - step : n]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        return alive

    return remaining


def still_likely(remaining):
    """The column function for ``remaining``, on two signatures."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=bool)
        return pd.Series(np.isin(np.arange(len(left)), remaining(np.stack(left.to_numpy()), np.stack(right.to_numpy()))))

    return F.pandas_udf(compare, BooleanType())


def bridge_finder(remaining):
    """A function on the members of a band: likely pairs that connect members of different roots, none twice."""

    def bridges(members: pd.DataFrame) -> pd.DataFrame:
        names, own = members["class"].to_numpy(), members["own"].to_numpy()
        group = np.unique(members["root"].to_numpy(), return_inverse=True)[1]
        values, found = np.stack(members["signature"].to_numpy()), []
        across = members["low"].iloc[0] != members["high"].iloc[0]
        for i in range(len(names)):
            apart = group != group[i]
            apart[: i + 1] = False
            others = np.flatnonzero(apart & (own != own[i]) if across else apart)
            for j in others[remaining(np.broadcast_to(values[i], (len(others), values.shape[1])), values[others])]:
                if group[j] != group[i]:
                    found.append((names[i], names[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return bridges


def row_key(docs: DataFrame) -> Column:
    """(no_id, doc_id, text_key): tells rows apart that share an id, and sorts rows without an id last."""
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_key"))


def block_meetings(members: DataFrame) -> DataFrame:
    """``members(class, n, ...)`` dealt to ``n`` blocks, once for every two blocks (``low``, ``high``) that meet."""
    own = F.pmod(F.xxhash64("class"), "n").cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("n", "other")


def likely_groups(classes: DataFrame, threshold: float, tolerance: float, block: int = 10_000) -> DataFrame:
    """(class, root) of the classes that may be similar to another one, directly or through others.

    ``classes`` has (class, signature). ``block`` is the number of signatures
    that a task holds of a band with many members.
    """
    remaining = pruning(threshold, tolerance)
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("signature", b * BAND_ROWS + 1, BAND_ROWS)))
    banded = classes.select("class", F.explode(bands).alias("band"))
    leaders = banded.groupBy("band").agg(F.min("class").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(banded.join(leaders, "band"))

    values = lambda side: classes.select(F.col("class").alias(side), F.col("signature").alias(f"{side}_values"))
    pairs = shared.where("class <> leader").select(F.col("leader").alias("a"), F.col("class").alias("b")).distinct()
    first = stored(pairs.join(values("a"), "a").join(values("b"), "b").where(still_likely(remaining)("a_values", "b_values")).select("a", "b"))

    placed = shared.join(connected_components(first).withColumnRenamed("node", "class"), "class", "left").select("band", "class", F.coalesce("root", "class").alias("root"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / block).cast("int").alias("n")).where("low <> high").select("band", "n")
    members = block_meetings(placed.join(mixed, "band").join(classes.select("class", "signature"), "class"))
    bridges = members.groupBy("band", "low", "high").applyInPandas(bridge_finder(remaining), "a binary, b binary")
    return stored(connected_components(first.union(bridges)).withColumnRenamed("node", "class"))


def verified_links(groups: DataFrame, sets: DataFrame, threshold: float, block: int = 1_000, block_bytes: int = 16 << 20) -> DataFrame:
    """(class, n_links, linked) for ``groups(class, root)`` and their ``sets(class, set)``.

    ``n_links`` is the exact number of linked classes; the classes in ``linked``
    connect all that are linked, directly or through others. Blocks have about
    ``block`` members, or fewer if their sets exceed ``block_bytes``.
    """
    members = groups.join(sets, "class")
    sizes = members.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / block, F.sum(F.length("set")) / block_bytes)).cast("int").alias("n"))
    met = block_meetings(members.join(sizes, "root"))
    found = met.groupBy("root", "low", "high").applyInPandas(link_counter(threshold), "class binary, n long, linked binary")
    return stored(found.groupBy("class").agg(F.sum("n").alias("n_links"), F.collect_set("linked").alias("linked")))


def shared_table(sets: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, place in ``shared``) of every shingle in ``shared``, by place."""
    owner, joined = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    place = np.minimum(np.searchsorted(shared, joined), len(shared) - 1)
    hit = shared[place] == joined
    order = np.argsort(place[hit], kind="stable")
    return owner[hit][order], place[hit][order]


def common_shingles(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Number of shingles that each set on the left shares with each on the right."""
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    both = np.zeros((len(left), len(right)), np.float32)
    if not len(shared):
        return both
    tables = [(len(sets), *shared_table(sets, shared)) for sets in (left, right)]
    for at in range(0, len(shared), width):
        parts = []
        for n, owner, place in tables:
            here = slice(*np.searchsorted(place, (at, at + width)))
            part = np.zeros((n, width), np.float32)
            part[owner[here], place[here] - at] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return both


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row it is connected to."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i] if label[i] < 0 else [], np.int64)
        while len(reached):
            label[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (label < 0))
    return label


def link_counter(threshold: float):
    def count(members: pd.DataFrame) -> pd.DataFrame:
        """Links of each member to the other block, or within the one block that meets itself."""
        low, high = members["low"].iloc[0], members["high"].iloc[0]
        members = members.sort_values("own", kind="stable")
        names, sets = members["class"].to_numpy(), [np.frombuffer(s, np.uint64) for s in members["set"]]
        size, cut = np.array([len(s) for s in sets]), int((members["own"] == low).sum())
        linked = np.zeros((len(sets), len(sets)), bool)
        rows, columns = (slice(None), slice(None)) if low == high else (slice(cut), slice(cut, None))
        if sets[rows] and sets[columns]:
            both = common_shingles(sets[rows], sets[columns]).astype(np.float64)
            linked[rows, columns] = both / (size[rows, None] + size[None, columns] - both) >= threshold
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return pd.DataFrame({"class": names, "n": linked.sum(axis=1), "linked": names[first_connected(linked)]})

    return count


def join_similar_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """(doc_id, text_key, group_id, n_links, first) for every row of ``docs(doc_id, text)``.

    ``group_id`` is the smallest id among the texts linked to this one,
    directly or through others; ``n_links`` counts the different shingle sets
    with a similarity of ``threshold`` or more to this text's, and ``first``
    marks the one row (with its exact repetitions) that stands for the group.
    Null, empty and wordless texts are linked to nothing. Rows with a null id
    take part; ids that repeat with other texts are told apart by
    ``text_key``. Other columns are not read; an empty table gives an empty
    result.
    """
    row = row_key(docs)
    read = stored(docs.select(row.alias("row"), minhash("text").alias("m")).select("row", "m.class", "m.signature"))
    classes = stored(read.where("class is not null").groupBy("class").agg(F.min("row").alias("row"), F.any_value("signature").alias("signature")))
    likely = likely_groups(classes, threshold, tolerance)
    texts = docs.select(row.alias("row"), "text").join(likely.join(classes.select("class", "row"), "class").select("class", "row"), "row")
    sets = stored(texts.dropDuplicates(["class"]).select("class", shingle_bytes("text").alias("set")))
    links = verified_links(likely, sets, threshold)
    groups = connected_components(links.select(F.col("class").alias("a"), F.explode("linked").alias("b"))).withColumnRenamed("node", "class")
    placed = classes.select("class", "row").join(links.select("class", "n_links"), "class", "left").join(groups, "class", "left")
    placed = placed.withColumn("root", F.coalesce("root", "class"))
    first = placed.groupBy("root").agg(F.min("row").alias("first"))
    groups = placed.join(first, "root").select("class", "first", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return read.select("row", "class").join(groups, "class", "left").select(
        "row.doc_id",
        "row.text_key",
        F.coalesce("first.doc_id", "row.doc_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("first").isNull() | F.col("first").eqNullSafe(F.col("row"))).alias("first"),
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of similar texts; all columns stay.

    Exact repetitions of a row count as one document.
    """
    kept = join_similar_texts(docs.select("doc_id", "text"), **options).where("first")
    kept = kept.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").alias("_kept_row")).distinct()
    # Repetitions share their key, so they are dropped where the join has brought them: texts move once.
    return docs.withColumn("_kept_row", row_key(docs)).join(kept, "_kept_row", "left_semi").dropDuplicates(["_kept_row", "text"]).drop("_kept_row")
