"""Language of web pages, from several kinds of evidence joined by Bayes' rule.

* The text: letter trigrams, with likelihoods counted over labelled documents.
* The language that the page declares in its markup: how often pages of each
  language declare it is counted over all pages, so a site template that says
  "en" everywhere proves little.
* The address: the share of each language among a host's other pages, smoothed
  towards its suffix (``.fr``), which is smoothed towards all pages.

Counts are grouped aggregations of what the text alone says about each page.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from baobab.llm.tables import stored

BUCKETS = 1 << 13
#: Trigrams overlap, so a long text is worth no more than this many independent ones.
MOST_EVIDENCE = 50
MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>?", re.S | re.I)


def page_text(page: str | None) -> str:
    return entities.unescape(MARKUP.sub(" ", page or ""))


def trigrams(text: str) -> np.ndarray:
    """Bucket of every letter trigram; anything but letters counts as one blank."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x01000193) ^ codes[1:-1]) * np.uint32(0x01000193) ^ codes[2:]
    return (mixed * np.uint32(2654435761) >> np.uint32(32 - 13)).astype(np.int64)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all labelled documents; labels must be two- or three-letter codes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                totals[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, n in totals.items():
            yield pd.DataFrame({"lang": lang, "bucket": np.flatnonzero(n), "n": n[n > 0]})

    known = docs.where(F.col("lang").rlike("^[a-z]{2,3}$") & F.col("text").isNotNull()).select("lang", "text")
    return known.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def likelihoods(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each bucket in each language.

    At most one row per language code and bucket reaches Spark's driver.
    """
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        rows = found[found["lang"] == lang]
        table[rows["bucket"], i] += rows["n"]
    return languages, np.log(table / table.sum(axis=0))


def text_evidence(table: np.ndarray) -> Column:
    """A column function: log-likelihood of a page's text in each language, shifted to a maximum of 0."""

    def score(pages: pd.Series) -> pd.Series:
        found = []
        for page in pages:
            grams = trigrams(page_text(page))
            values = table[grams].mean(axis=0) * min(len(grams), MOST_EVIDENCE) if len(grams) else np.zeros(table.shape[1])
            found.append(values - values.max())
        return pd.Series(found, dtype=object)

    return F.pandas_udf(score, ArrayType(DoubleType()))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def shares(log_values: Column) -> Column:
    """Probabilities from log values whose maximum is near 0."""
    weights = F.transform(log_values, F.exp)
    return F.transform(weights, lambda w: w / total(weights))


def summed(column: str, n: int) -> Column:
    """Element-wise sum of arrays of length ``n``."""
    return F.array(*(F.sum(F.col(column)[i]) for i in range(n))).alias("counts")


def smoothed(counts: Column, towards: Column, weight: float) -> Column:
    """Shares by ``counts`` plus ``weight`` imaginary pages spread like ``towards``."""
    return F.zip_with(counts, towards, lambda c, p: (F.greatest(c, F.lit(0.0)) + weight * p) / (total(counts) + weight))


def page_languages(pages: DataFrame, docs: DataFrame, weight: float = 5.0) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared_lang, host) for every row of ``pages(page_id, url, html)``.

    ``docs(lang, text)`` are the labelled documents to learn from; ``weight``
    is the number of pages that a prior counts for. A page without text is
    judged by its address and declaration; a null address or declaration is a
    value of its own. Repeated rows and null ids come back as they are. Without
    labelled documents every language is null. Ties go to the first code.
    """
    languages, table = likelihoods(trigram_counts(docs))
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), declared.alias("declared_lang"), host.alias("host"))

    n, codes = len(languages), F.array(*map(F.lit, languages))
    read = pages.select("page_id", host.alias("host"), declared.alias("declared"), text_evidence(table)(html).alias("text"))
    read = stored(read.withColumn("own", shares(F.col("text"))))

    # Counts by host, summed up to suffixes and to all pages.
    hosts = read.groupBy("host").agg(summed("own", n)).withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = hosts.groupBy("suffix").agg(summed("counts", n))
    everywhere = suffixes.agg(summed("counts", n)).select(F.col("counts").alias("all_counts"))
    even = F.array(*[F.lit(1.0 / n)] * n)
    suffixes = suffixes.crossJoin(F.broadcast(everywhere)).select("suffix", smoothed(F.col("counts"), smoothed(F.col("all_counts"), even, weight), weight).alias("prior"))
    hosts = hosts.join(suffixes, "suffix").select("host", "counts", "prior")

    # How often pages of each language declare what this page declares.
    declarations = read.groupBy("declared").agg(summed("own", n)).crossJoin(F.broadcast(everywhere))
    declarations = declarations.select("declared", F.zip_with("counts", "all_counts", lambda c, a: (c + 0.1) / (a + 1)).alias("declares"))

    others = F.zip_with("counts", "own", lambda c, own: c - own)
    joined = read.join(hosts, "host").join(declarations, "declared").withColumn("place", smoothed(others, F.col("prior"), weight))
    evidence = F.zip_with("text", F.zip_with("place", "declares", lambda p, d: F.log(p) + F.log(d)), lambda t, e: t + e)
    judged = joined.withColumn("evidence", evidence).withColumn("evidence", F.transform("evidence", lambda e: e - F.array_max("evidence"))).withColumn("posterior", shares(F.col("evidence")))
    named = lambda values: F.element_at(codes, F.array_position(values, F.array_max(values)).cast("int"))
    return judged.select("page_id", named(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"), named(F.col("own")).alias("text_lang"), F.col("declared").alias("declared_lang"), "host")
