"""Quality rules on how well a text compresses, beside plain word and line counts.

Prose compresses to a fairly constant share of its size. Repeated phrases
push that share far down; encoded data and random characters push it up.
Short texts compress less than long ones, so each length has limits of its own.
The whole text is judged, and every chunk of fixed size too, because a
repetitive stretch may hide in a long and varied text. The last chunk ends with
the text and may overlap the one before. Texts shorter than a chunk are judged
as a whole only.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

#: (bytes up to, smallest, largest) accepted ratio of compressed to plain size.
WHOLE_TEXT_BANDS = (
    (256, 0.25, 2.00),
    (1_024, 0.22, 0.95),
    (4_096, 0.20, 0.72),
    (16_384, 0.18, 0.68),
    (float("inf"), 0.15, 0.65),
)
CHUNK_BYTES = 4_096
CHUNK_BAND = (0.15, 0.70)
#: A text is rejected when more than this share of its chunks lies outside the band.
MOST_BAD_CHUNKS = 0.25

WORDS = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    window = ids[:n]
    for k in range(1, width):
        window = np.unique(window * len(number) + ids[k : k + n], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS``."""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def ratio(data: bytes) -> float:
    return len(compressor().compress(data)) / len(data)


def compression(text: str) -> tuple[float, float]:
    """(ratio of the whole text, share of its chunks outside the chunk band); an empty text has (1, 0)."""
    data = text.encode()
    if not data:
        return 1.0, 0.0
    starts = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    chunks = [ratio(data[i : i + CHUNK_BYTES]) for i in starts]
    low, high = CHUNK_BAND
    return ratio(data), sum(not low <= r <= high for r in chunks) / max(1, len(chunks))


def within_bands(text: str, whole: float, bad_chunks: float) -> bool:
    size = len(text.encode())
    low, high = next((low, high) for limit, low, high in WHOLE_TEXT_BANDS if size <= limit)
    return low <= whole <= high and bad_chunks <= MOST_BAD_CHUNKS


RULES_TYPE = StructType()
for _name in COUNTS:
    RULES_TYPE = RULES_TYPE.add(_name, LongType())
RULES_TYPE = RULES_TYPE.add("ratio", DoubleType()).add("bad_chunks", DoubleType()).add("in_bands", BooleanType())


@F.pandas_udf(RULES_TYPE)
def measured(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or ""
        whole, bad = compression(text)
        rows.append((*text_counts(text), whole, bad, within_bands(text, whole, bad)))
    return pd.DataFrame(rows, columns=RULES_TYPE.names)


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """(id, counts, ratio, bad_chunks, base_failed, kept) for every row.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with
    more than ``max_repeated_percent`` of them in repeated windows; ``kept``
    also asks for compression within the bands. Null and empty texts have no
    words and fail. Repeated rows and null ids come back as they are, other
    columns are not read, and an empty table gives an empty result.
    """
    rules = docs.select(F.col(id_column), measured(F.col(text_column)).alias("rule"))
    failed = (F.col("rule.n_words") < min_words) | (100 * F.col("rule.n_repeat_words") > max_repeated_percent * F.col("rule.n_words"))
    return rules.select(
        id_column,
        *(F.col(f"rule.{c}") for c in COUNTS),
        failed.alias("base_failed"),
        (~failed & F.col("rule.in_bands")).alias("kept"),
        F.col("rule.ratio"),
        F.col("rule.bad_chunks"),
    )
