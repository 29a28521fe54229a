"""BPE encoding and decoding through a table of distinct words.

For a vocabulary with word ends, white space separates tokens and then
vanishes, and letters never share a token with the punctuation behind them. So
a text's ids are those of its words and marks in order. Words repeat far
more often than they are new, hence three steps:

1. Texts are split into words and gathered in blocks of bounded size. A block
   lists its distinct words and, for each text, the numbers of its words.
   Blocks are shuffled once, and both steps below read that shuffle.
2. The words of all blocks are grouped: every distinct word is one row of the
   word table and is encoded once. Its ids go back to each block that has it.
3. In each block, ids are joined to word numbers by position, and pieces to
   ids from the vocabulary.

Only distinct words travel between tasks, never single occurrences.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from baobab.llm.token_counts import SPACE, load_tokenizer

#: A Latin word up to white space, a comma or the end of a sentence; else everything up to the next white space.
WORDS = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{SPACE},.!?])|[^{SPACE}]+")
#: Texts that are turned into Arrow arrays at a time.
ROWS_IN_BATCH = 500


class Block:
    """Texts as numbers of distinct words."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.ids, self.sizes, self.places, self.bytes = [], [], [], 0

    def add(self, doc_id, text: str) -> None:
        number = self.number
        words = WORDS.findall(text)
        self.ids.append(doc_id)
        self.sizes.append(len(words))
        self.places.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
        self.bytes += len(text)

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        places = packed(np.concatenate(self.places))
        words = packed(np.frombuffer("\n".join(self.number).encode("utf-8", "surrogatepass"), np.uint8))
        # The name follows from the content, so a task that runs again gives its blocks the same names.
        name = xxhash.xxh3_64_intdigest(repr((self.ids, self.sizes)).encode(), xxhash.xxh3_64_intdigest(places, xxhash.xxh3_64_intdigest(words))) >> 1
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((name, self.ids, self.sizes, places, words), schema)], schema=schema)


def packed(numbers: np.ndarray) -> bytes:
    """Compressed bytes of ``numbers``; those of equal weight lie together, as high ones are mostly 0."""
    return zstandard.ZstdCompressor(level=9).compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def split_words(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block: (block, ids, sizes, places, words) of texts in ``docs(id, text)``."""
    schema = StructType().add("block", LongType()).add("ids", ArrayType(docs.schema["id"].dataType)).add("sizes", ArrayType(IntegerType())).add("places", BinaryType()).add("words", BinaryType())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, arrow = Block(), None
        for batch in batches:
            arrow = arrow or pa.schema([("block", pa.int64()), ("ids", pa.list_(batch.schema.field("id").type)), ("sizes", pa.list_(pa.int32())), ("places", pa.binary()), ("words", pa.binary())])
            for doc_id, text in zip(batch["id"], batch["text"]):
                block.add(doc_id.as_py(), text.as_py() or "")
                if block.bytes >= block_bytes:
                    yield block.row(arrow)
                    block = Block()
        if block.ids:
            yield block.row(arrow)

    return docs.mapInArrow(split, schema)


def list_words(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, block, at) of every distinct word of each block."""
    for batch in blocks:
        for name, data in zip(batch["block"].to_pylist(), batch["words"]):
            words = unpacked(data.as_py(), np.uint8).tobytes().decode("utf-8", "surrogatepass").split("\n")
            if words != [""]:
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.full(len(words), name)), pa.array(np.arange(len(words), dtype=np.int32))], names=["word", "block", "at"])


def encode_words(tokenizer_path: str, held_bytes: int = 64 << 20):
    """Encodes each row of the word table and returns, per block, the ids of the words it has there.

    The rows are (block, ats, sizes, word_ids), packed. A task gives one for each
    block, and more if they would exceed ``held_bytes`` together.
    """

    def packed_rows(found: dict[int, list[tuple[np.ndarray, ...]]]) -> Iterator[pa.RecordBatch]:
        for name, parts in found.items():
            columns = [pa.array([packed(np.concatenate(c))]) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array([name]), *columns], names=["block", "ats", "sizes", "word_ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            encoded = [e.ids for e in tokenizer.encode_batch(batch["word"].to_pylist(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
            flat, starts = np.concatenate([np.zeros(0, np.int32), *(np.asarray(e, np.int32) for e in encoded)]), np.cumsum(sizes) - sizes
            word = np.repeat(np.arange(len(encoded)), batch["places"].value_lengths().to_numpy())
            places = batch["places"].flatten()
            names, ats = places.field("block").to_numpy(), places.field("at").to_numpy()
            order = np.argsort(names, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(names[order])) + 1):
                own = word[group]
                length = sizes[own]
                at = np.repeat(starts[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
                found.setdefault(int(names[group[0]]), []).append((ats[group], length, flat[at]))
                held += 8 * len(group) + 4 * len(at)
            if held >= held_bytes:
                yield from packed_rows(found)
                found, held = {}, 0
        yield from packed_rows(found)

    return encode


@lru_cache(maxsize=2)
def vocabulary(tokenizer_path: str) -> np.ndarray:
    """Piece of every id."""
    pieces = load_tokenizer(tokenizer_path).get_vocab(with_added_tokens=True)
    table = np.full(max(pieces.values()) + 1, "", dtype=object)
    table[list(pieces.values())] = list(pieces)
    return table


def join_by_position(block: pa.Table, words: pa.Table, tokenizer_path: str) -> Iterator[tuple[object, np.ndarray, str]]:
    """(id, token ids, decoded text) of each text in ``block``, from the encoded ``words`` of that block."""
    ats, lengths, flat = (np.concatenate([np.zeros(0, np.int32), *(unpacked(v.as_py(), np.int32) for v in words[c])]) for c in ("ats", "sizes", "word_ids"))
    order = np.unique(ats, return_index=True)[1]
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    pieces = vocabulary(tokenizer_path)
    decoded = [" ".join(pieces[flat[a : a + n]]) for a, n in zip(starts.tolist(), lengths.tolist())]
    # Blocks with equal content have equal names and come together.
    for doc_ids, sizes, places in zip(block["ids"].to_pylist(), block["sizes"].to_pylist(), block["places"]):
        numbers, at = unpacked(places.as_py(), np.int32), 0
        for doc_id, size in zip(doc_ids, sizes):
            own = numbers[at : at + size]
            at += size
            counts = lengths[own]
            ends = np.cumsum(counts)
            ids = flat[np.arange(counts.sum()) + np.repeat(starts[own] - ends + counts, counts)]
            yield doc_id, ids, " ".join(map(decoded.__getitem__, own.tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 28 << 20) -> DataFrame:
    """(id, ids, decoded) of every row's whole text.

    ``tokenizer_path`` is a vocabulary file with word ends and no decoder of
    its own, which every executor can open: decoding puts a space between
    pieces, as the tokenizers library does for such files. Null and empty
    texts have no ids and decode to an empty text. Repeated rows and null ids
    come back as they are, other columns are not read, and an empty table
    gives an empty result.
    """
    blocks = split_words(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), block_bytes).repartition("block")
    # A word has one place per block, so the list of a frequent word stays short.
    words = blocks.mapInArrow(list_words, "word string, block long, at int")
    table = words.groupBy("word").agg(F.collect_list(F.struct("block", "at")).alias("places"))
    encoded = table.mapInArrow(encode_words(tokenizer_path), "block long, ats binary, sizes binary, word_ids binary")

    id_type = docs.schema[id_column].dataType
    schema = StructType().add(id_column, id_type).add("ids", ArrayType(IntegerType())).add("decoded", StringType())

    def assemble(block: pa.Table, own_words: pa.Table) -> pa.Table:
        arrow = pa.schema([(id_column, block["ids"].type.value_type), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        rows, batches = join_by_position(block, own_words, tokenizer_path), []
        while part := list(islice(rows, ROWS_IN_BATCH)):
            batches.append(pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), arrow)], schema=arrow))
        return pa.Table.from_batches(batches, arrow)

    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, schema)
