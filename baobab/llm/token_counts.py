"""Token counts per text, without keeping the tokens.

Texts are cut where the tokenizer cannot join characters: a byte-level
pre-tokenizer never puts a character and the white space after it, or a
letter and the punctuation after it, into one token. The pieces between such cuts repeat often (words with the space before
them), so each batch encodes every new piece once and only lengths are kept.
Batches are balanced by bytes: encoding starts whenever the waiting pieces
reach a size limit, whether they come from many short texts or one long one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: The characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A Latin word and the space before it, cut off before a comma or full stop; else everything up to the next space.
PIECES = re.compile(rf"[{SPACE}]*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{SPACE},.!?])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, encoding in the calling thread and without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class PieceLengths(dict):
    """Token count of each piece seen; forgets all of them when they exceed ``memory_bytes``."""

    def __init__(self, path: str, batch_bytes: int, memory_bytes: int):
        self.tokenizer, self.batch_bytes, self.memory_bytes, self.held = load_tokenizer(path), batch_bytes, memory_bytes, 0

    def learn(self, pieces: set[str]) -> None:
        """Encode ``pieces`` in batches of about ``batch_bytes`` and keep their lengths."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece.encode())
            if size >= self.batch_bytes:
                self.encode(batch)
                batch, size = [], 0
        self.encode(batch)

    def encode(self, batch: list[str]) -> None:
        self.held += sum(map(len, batch)) + 100 * len(batch)
        self.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))))

    def counts(self, texts: list[str]) -> list[int]:
        if self.held > self.memory_bytes:
            self.clear()
            self.held = 0
        split = [PIECES.findall(text) for text in texts]
        self.learn({piece for pieces in split for piece in pieces if piece not in self})
        return [sum(map(self.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def piece_lengths(path: str, batch_bytes: int, memory_bytes: int) -> PieceLengths:
    """One cache for all the tasks that a Python worker runs."""
    return PieceLengths(path, batch_bytes, memory_bytes)


def byte_batches(texts: Iterable[str], batch_bytes: int) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``batch_bytes``; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > batch_bytes:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def token_counter(tokenizer_path: str, batch_bytes: int = 1 << 20, memory_bytes: int = 128 << 20):
    """A column function giving the number of tokens of a text."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = piece_lengths(tokenizer_path, batch_bytes, memory_bytes)
        for texts in batches:
            yield pd.Series([n for group in byte_batches(texts, batch_bytes) for n in lengths.counts(group)], dtype="int64")

    return F.pandas_udf(count, LongType())


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text, for a byte-level vocabulary file.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows and null ids
    come back as they are, other columns are not read, and an empty table gives
    an empty result. The file is read by every worker, so it must lie where
    executors can open it.
    """
    text: Column = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), token_counter(tokenizer_path)(text).alias("n_tokens"))
