"""Byte-level BPE encoding and decoding with a rank file.

A rank file lists byte strings by the order in which BPE merges them. It is
turned into a sentencepiece BPE model: each byte is shown as a character
of its own, each piece scores the negative of its rank, and texts are not normalised.
The model then merges the same pairs in the same order, so its ids are the
ranks.

Texts are split by the vocabulary's pattern, and each match is encoded alone. No
match goes on from a character to the white space after it, or from a letter to
a full stop. What stands between such places repeats often, so a worker keeps
the ids of the stretches it has seen, up to a memory bound. Decoding looks up the pieces of the ids and turns characters back
into bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from baobab.llm.token_counts import PIECES

#: English endings, then words, numbers and signs with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A model cannot hold the character 0, so this one stands for byte 0.
ZERO = "\u0100"


def to_characters(data: bytes) -> str:
    """Each byte as the character with its number."""
    return data.decode("latin-1").replace("\0", ZERO)


def to_bytes(characters: str) -> bytes:
    return characters.replace(ZERO, "\0").encode("latin-1")


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks: one base64 string and one number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model with the ids of ``ranks``, which run from 0 without gaps."""
    model = model_format.ModelProto()
    unknown = len(ranks)
    for piece, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=to_characters(piece), score=-rank)
    # The format wants a piece for unknown characters; every byte is known, so it never occurs.
    model.pieces.add(piece="unknown character ▁", type=model_format.ModelProto.SentencePiece.UNKNOWN)
    training = model.trainer_spec
    training.model_type, training.vocab_size = model_format.TrainerSpec.BPE, unknown + 1
    training.unk_id, training.bos_id, training.eos_id, training.pad_id = unknown, -1, -1, -1
    rules = model.normalizer_spec
    rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class ByteEncoder:
    """Encodes and decodes texts; forgets the stretches it has seen when they exceed ``memory_bytes``."""

    def __init__(self, ranks_path: str, memory_bytes: int = 128 << 20):
        ranks = read_ranks(ranks_path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(ranks))
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.memory_bytes, self.held, self.seen = memory_bytes, 0, {}
        # A match that is a piece as a whole has that piece's id, even if no merges lead to it.
        merged = self.model.encode([to_characters(piece) for piece in ranks], num_threads=1)
        self.unmerged = {piece: [rank] for (piece, rank), ids in zip(ranks.items(), merged) if ids != [rank]}

    def learn(self, stretches: set[str]) -> None:
        matches = [[match.encode() for match in self.matches(stretch)] for stretch in stretches]
        data = [match for own in matches for match in own]
        found = zip(data, self.model.encode([to_characters(d) for d in data], num_threads=1))
        for stretch, own in zip(stretches, matches):
            ids = [i for match, ids in islice(found, len(own)) for i in self.unmerged.get(match, ids)]
            self.seen[stretch] = ids
            self.held += 200 + len(stretch) + 8 * len(ids)

    def encode(self, text: str) -> list[int]:
        if self.held > self.memory_bytes:
            self.seen, self.held = {}, 0
        stretches = PIECES.findall(text)
        self.learn({stretch for stretch in stretches if stretch not in self.seen})
        return list(chain.from_iterable(map(self.seen.__getitem__, stretches)))

    def decode(self, ids: list[int]) -> bytes:
        return to_bytes(self.model.decode(ids)) if ids else b""


@lru_cache(maxsize=1)
def load_encoder(ranks_path: str) -> ByteEncoder:
    """One encoder for all the tasks that a Python worker runs."""
    return ByteEncoder(ranks_path)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", batch_bytes: int = 4 << 20) -> DataFrame:
    """(id, ids, decoded) of every row's whole text; ``decoded`` holds bytes.

    ``ranks_path`` is a rank file that every executor can open. Texts that
    contain the name of a special token are encoded like any other. Null and
    empty texts have no ids and decode to no bytes. Repeated rows and null ids
    come back as they are, other columns are not read, and an empty table gives
    an empty result. Results leave a task in batches of about ``batch_bytes``
    of text.
    """
    schema = StructType().add(id_column, docs.schema[id_column].dataType).add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_path)
        for batch in batches:
            first, ids, decoded, size = 0, [], [], 0
            for row, text in enumerate(batch["text"], 1):
                ids.append(encoder.encode(text.as_py() or ""))
                decoded.append(encoder.decode(ids[-1]))
                size += len(decoded[-1])
                if size >= batch_bytes or row == len(batch):
                    columns = [batch["id"][first:row], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    first, ids, decoded, size = row, [], [], 0

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)
