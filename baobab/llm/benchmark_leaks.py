"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts are turned into templates: literal words in lower case, and a typed
placeholder for each run of numbers, quantities and capitalised names. "Tom" and
"Mary Ann" are one placeholder each, so a name of another length shifts nothing,
and two placeholders never stand side by side.

1. Windows of six template words are hashed at every word of both sides and
   joined. Each hit covers six words of an item.
2. Hits at nearby places of a document are added up, as a few words may have been
   put in or left out. What covers too little of its item goes.
3. Slots are checked in the documents that are left: the same value must have been
   replaced in the same way everywhere. "Tom" may have become "Ann", but not "Ann"
   here and "Max" there.

Questions that consist of names and numbers have too few template words for
this. They are searched for as they are written, in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baobab.llm.tables import stored

#: Words in a window. No more than half of them are placeholders.
WINDOW = 6
#: Items of fewer template words are also searched for as written: the context may change their first and last placeholder.
FEW_PARTS = WINDOW + 2
#: Hits are added up if they shift an item by up to half as many words against each other.
NEARBY = 16

#: Placeholders are single characters for private use, which are neither letters nor digits.
NUMBER, QUANTITY, NAME = "\ue000", "\ue001", "\ue002"
#: Units of measurement and money, as they follow a number.
UNITS = """
    ° € £ mm cm km kg mg ml kwh mph euro euros dollar dollars cents pounds
    meter meters metre metres kilometers kilometres miles inches feet yards acres
    gram grams kilograms tons tonnes ounces liter liters litre litres gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    degrees percent celsius fahrenheit volts watts joules newtons
""".split()

#: ASCII characters other than letters and digits.
SIGNS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
LETTER = rf"[^{SIGNS}0-9]"
CAPITAL = "[A-ZÀ-Þ]"
NUMERAL = "[0-9]+(?:[.,][0-9]+)*"
WITH_UNIT = rf"{NUMERAL}\s?(?i:{'|'.join(UNITS)})(?!{LETTER})"
SLOT = f"(?:{WITH_UNIT}|{NUMERAL}|{CAPITAL}(?!{CAPITAL}){LETTER}*)"
#: A run of slots, or a word.
PART = f"{SLOT}(?:[{SIGNS}]*{SLOT})*+|{LETTER}+"
WORD = f"{NUMERAL}|{LETTER}+"


def parts(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def shape(part: Column) -> Column:
    """Placeholder of a run of slots, by its first one, or the word in lower case."""
    # Parts begin with a digit or a letter, and digits sort before ":", capitals before "[".
    number = F.when(part.rlike(f"^{WITH_UNIT}"), QUANTITY).otherwise(NUMBER)
    capital = (part < "[") | part.between("À", "ß")
    return F.when(part < ":", number).when(capital & part.rlike(f"^{CAPITAL}(?!{CAPITAL})"), NAME).otherwise(F.lower(part))


def windows(text: Column, pattern: str) -> Column:
    """Windows of the text's parts, one for each place; as written if ``pattern`` is that of words."""
    found = parts(text, pattern)
    shapes = F.lower(F.array_join(found, " ")) if pattern == WORD else F.array_join(F.transform(found, shape), " ")
    return F.regexp_extract_all(F.concat(shapes, F.lit(" ")), F.lit(f"(?=((?:[^ ]+ ){{{WINDOW}}}))[^ ]+ "), F.lit(1))


def hashed_windows(texts: DataFrame, key: str, pattern: str) -> DataFrame:
    return texts.select(key, F.posexplode(windows(F.col("text"), pattern)).alias("at", "window")).select(F.xxhash64("window").alias("hash"), key, "at")


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_key"))


def enough(n_words: Column, n_item: Column, least_words: int, least_share: float) -> Column:
    return (n_words >= least_words) | (n_words >= 8) & (n_words >= least_share * n_item)


def search(texts: DataFrame, items: DataFrame, pattern: str, least_words: int, least_share: float, broadcast_rows: int) -> DataFrame:
    """(row, item, n_words, share, n_changed) of ``items(item, text)`` found in ``texts(row, text)``."""

    def small(side: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side

    # Whole items and the places of their hits take some kilobytes a row, windows some bytes.
    long_rows = broadcast_rows // 100

    known = hashed_windows(items, "item", pattern).withColumnRenamed("at", "item_at")
    hits = hashed_windows(texts, "row", pattern).join(small(known, broadcast_rows), "hash").select("row", "item", "at", "item_at")
    # Each hit belongs to two overlapping stretches, so any two at nearby offsets share one.
    offset = F.col("at") - F.col("item_at")
    stretch = lambda shift: F.struct(F.floor((offset + shift) / NEARBY).alias("n"), F.lit(shift).alias("shift"))
    near = hits.select("*", F.explode(F.array(stretch(0), stretch(NEARBY // 2))).alias("near")).groupBy("row", "item", "near").agg(F.collect_set(F.struct("item_at", "at")).alias("hits"))

    # What the item says at each place: (shape, text, number of words).
    said = lambda part: F.struct(shape(part).alias("shape"), F.lower(part).alias("value"), F.size(parts(part, WORD)).alias("n"))
    asked = items.select("item", F.transform(parts(F.col("text"), pattern), said).alias("asked"), F.size(parts(F.col("text"), WORD)).alias("n_item"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda i: F.struct((hit["item_at"] + i).alias("item_at"), (hit["at"] + i).alias("at"))))))
    total = lambda places: F.aggregate(places, F.lit(0), lambda n, place: n + place["n"])
    words_at = F.transform(F.array_distinct(F.transform("covered", lambda c: c["item_at"])), lambda at: F.col("asked")[at])
    likely = near.join(small(asked, long_rows), "item").withColumn("covered", covered).where(enough(total(words_at), F.col("n_item"), least_words, least_share))
    first, last = F.array_min("covered.at"), F.array_max("covered.at")
    likely = stored(likely.select("row", "item", "near", "n_item", "asked", "covered", first.alias("first"), last.alias("last")))

    # One row for each place of a document that answers to a place of the item.
    own = F.slice(parts(F.col("text"), pattern), F.col("first") + 1, F.col("last") - F.col("first") + 1)
    # Few texts have anything likely. A short hash of their keys tells them where they are read, so the others never move.
    wanted = small(likely.select(F.xxhash64("row").alias("wanted")).distinct(), broadcast_rows)
    concerned = texts.join(wanted, F.xxhash64("row") == F.col("wanted"), "left_semi")
    stretch = concerned.join(small(likely, long_rows), "row").select("row", "item", "near", "n_item", "asked", "covered", "first", F.posexplode(own).alias("i", "ours"))
    matched = stretch.select("row", "item", "near", "n_item", "asked", "ours", F.explode(F.filter("covered", lambda c: c["at"] == F.col("first") + F.col("i"))).alias("place"))
    matched = matched.select("row", "item", "near", "n_item", F.lower("ours").alias("ours"), F.col("place.item_at").alias("item_at"), F.col("asked")[F.col("place.item_at")].alias("theirs"))
    # A run of slots may go on in the context, so one value may contain the other.
    alike = lambda a, b: a.contains(b) | b.contains(a)
    least, most = F.min("ours"), F.max("ours")
    values = matched.groupBy("row", "item", "near", "n_item", "theirs").agg(F.count_distinct("item_at").alias("places"), alike(least, most).alias("steady"), (~alike(least, F.first("theirs.value"))).alias("changed"))
    places = F.col("places").cast("int")
    judged = values.where("steady").groupBy("row", "item", "near", "n_item").agg(F.sum(places * F.col("theirs.n")).cast("int").alias("n_words"), F.sum(F.when(F.col("changed"), places).otherwise(0)).cast("int").alias("n_changed"))
    scored = judged.where(enough(F.col("n_words"), F.col("n_item"), least_words, least_share))
    return scored.select("row", "item", "n_words", (F.col("n_words") / F.col("n_item")).alias("share"), "n_changed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, least_share: float = 0.5, broadcast_rows: int = 1_000_000) -> DataFrame:
    """(doc_id, text_key, item_id, n_words, share, n_changed) for each item found in a document.

    An item is found if ``least_words`` of its words, or ``least_share`` of
    them and at least eight, stand in the document in runs of six template words.
    ``n_words`` counts them, ``share`` relates them to the item, ``n_changed``
    counts placeholders with another value. Documents without a finding are
    not listed. Items of fewer than eight words, and null or empty texts, match
    nothing. Repeated rows are reported once; rows with a null id are reported
    with it. ``text_key`` is a hash of the text. Windows of items are broadcast
    only up to ``broadcast_rows`` of them, and longer rows up to a hundredth of
    that; beyond, the join is a shuffle.
    """
    item = F.struct("item_id", F.xxhash64("text").alias("text_key")).alias("item")
    items = benchmark.select(item, "text").distinct()
    texts = docs.select(row_key(docs).alias("row"), "text")
    limits = least_words, least_share, broadcast_rows
    found = search(texts, items, PART, *limits)
    short = items.where((F.size(parts(F.col("text"), PART)) < FEW_PARTS) & (F.size(parts(F.col("text"), WORD)) >= 8))
    if not short.isEmpty():
        found = found.unionByName(search(texts, short, WORD, *limits))
    best = found.groupBy("row", "item").agg(F.max(F.struct("n_words", "share", "n_changed")).alias("best"))
    return best.select("row.doc_id", "row.text_key", "item.item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows in which a benchmark item was found; all columns stay."""
    leaked = find_leaks(docs, benchmark, **options).select(F.struct("doc_id", "text_key").alias("leaked_row")).distinct()
    return docs.join(leaked, row_key(docs) == leaked["leaked_row"], "left_anti")
