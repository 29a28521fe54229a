"""Licence notices in text, by ordered signature rules and with column functions only.

Texts are reduced to lower-case words. Most of them hold none of the words that
every notice has and are done at once. In the others, each rule whose keyword
occurs is matched with its regular expression. Where findings overlap, the one
with the better priority stays, and at equal priority the one that begins first
and contains the other.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.llm.license_rules import Rule, all_rules

#: Phrases that are always reported, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Every keyword of a rule comes with one of these in the same text.
GATES = ("licen", "gpl", "cc by", "cc0", "creative commons", "bsd", "mit no attribution", "mpl", "apache", "wtfpl", "cecill", "beerware", "psl", "public domain", "all rights reserved", "proprietary", "permission ", "redistribut", "as is without", "source code form", "this software", "the software shall", "copyright", "copy of the mpl",
         "free software", "without any warranty", "this product includes", "openrail", "nasa open source", "released under", "distributed under", "available under", "published under")


def spaced_words(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters after lower-casing A-Z, each with a space on both sides."""
    # Two non-ASCII letters become ASCII ones in lower case; others stay outside ASCII.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    words = F.trim(F.regexp_replace(F.lower(kept), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def word_count(spaced: Column) -> Column:
    """Words in a piece of spaced words."""
    inner = F.trim(spaced)
    return F.when(inner == "", 0).otherwise(F.length(inner) - F.length(F.replace(inner, F.lit(" "))) + 1)


def matches(words: Column, regex: Column) -> Column:
    """(start, end) of every match of ``regex``, in characters of ``words``."""
    texts, gaps = F.regexp_extract_all(words, regex, F.lit(0)), F.split(words, regex, -1)
    lengths = F.zip_with(texts, F.slice(gaps, 1, F.size(texts)), lambda t, g: F.struct(F.length(g).alias("gap"), F.length(t).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = lambda state, l: state["at"] + l["gap"]
    return F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda state, l: F.struct(
            (start(state, l) + l["own"]).alias("at"),
            F.concat(state["found"], F.array(F.struct(start(state, l).alias("start"), (start(state, l) + l["own"]).alias("end")))).alias("found"),
        ),
        lambda state: state["found"],
    )


FINDING = "struct<start:int,rank:int,end:int,priority:int,label:string>"


def findings(words: Column, rules: list[Rule]) -> Column:
    """Matches of all rules whose keyword occurs, in reading order; longer ones first where they start together."""
    by_keyword: dict[str, list[dict]] = {}
    for r in rules:
        by_keyword.setdefault(r.keyword, []).append({"priority": r.priority, "label": r.label, "regex": r.regex})
    # One literal: Spark parses it once while planning. Each keyword is looked for once.
    groups = json.dumps([{"keyword": k, "rules": own} for k, own in by_keyword.items()])
    table = F.from_json(F.lit(groups), "array<struct<keyword:string,rules:array<struct<priority:int,label:string,regex:string>>>>")
    fitting = F.flatten(F.transform(F.filter(table, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))
    found = F.transform(fitting, lambda r: F.transform(matches(words, r["regex"]), lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("rank"), m["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"))))
    return F.array_sort(F.flatten(found))


def without_overlaps(found: Column) -> Column:
    """Findings in reading order, with the weaker of two overlapping ones suppressed."""

    def step(kept: Column, new: Column) -> Column:
        free = (F.size(kept) == 0) | (new["start"] >= F.get(kept, F.size(kept) - 1)["end"])
        better = new["priority"] < F.get(kept, F.size(kept) - 1)["priority"]
        return F.when(free, F.concat(kept, F.array(new))).when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))).otherwise(kept)

    return F.aggregate(found, F.array().cast(f"array<{FINDING}>"), step)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, findings, labels, score) for every row.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the positions of the first and the last of them.
    ``findings`` are the rules' matches after suppression, ``labels`` all
    labels found, and ``score`` tells how telling the best finding is: 1 for a
    machine-readable tag, 0 for none. Null and empty texts have no words.
    Repeated rows and null ids come back as they are, other columns are not
    read, and an empty table gives an empty result.
    """
    rules = all_rules() if rules is None else rules
    words = F.col("words")
    texts = docs.select(F.col(id_column), spaced_words(F.col(text_column)).alias("words"))
    gated = reduce(lambda a, b: a | b, (F.contains(words, F.lit(g)) for g in GATES))

    places = []
    for phrase, label in PHRASES.items():
        gaps = F.split(words, f"(?<= ){phrase}(?= )", -1)
        place = F.struct(
            (F.size(gaps) - 1).alias("n"),
            word_count(F.element_at(gaps, 1)).alias("first"),
            (word_count(words) - word_count(F.element_at(gaps, -1)) - len(phrase.split())).alias("last"),
            F.lit(label).alias("label"),
        )
        places.append(F.when(F.contains(words, F.lit(f" {phrase} ")), place))
    base = F.when(gated, F.filter(F.array(*places), lambda p: p.isNotNull())).otherwise(F.array().cast("array<struct<n:int,first:int,last:int,label:string>>"))
    kept = F.when(gated, without_overlaps(findings(words, rules))).otherwise(F.array().cast(f"array<{FINDING}>"))

    scanned = texts.select(id_column, word_count(words).cast("long").alias("n_words"), base.alias("base"), kept.alias("findings"))
    base_labels = F.array_sort(F.array_distinct(F.col("base.label")))
    best = F.array_min(F.concat(F.col("findings.priority"), F.transform("base", lambda _: F.lit(2))))
    return scanned.select(
        id_column,
        "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.last").cast("long").alias("last_word"),
        base_labels.alias("base_labels"),
        "findings",
        F.array_sort(F.array_union(base_labels, F.array_distinct("findings.label"))).alias("labels"),
        F.coalesce(1 - best / 4, F.lit(0.0)).alias("score"),
    )
