"""Byte-level encoding against the library that reads rank files itself, and exact round trips."""

import random

import pytest
import tiktoken

from baobab.llm import byte_encoding
from tests.llm.conftest import tokenizer_file


def reference(path):
    return tiktoken.Encoding("test", pat_str=byte_encoding.SPLIT_PATTERN, mergeable_ranks=byte_encoding.read_ranks(path), special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library(name):
    path = tokenizer_file(name)
    encoder, library = byte_encoding.ByteEncoder(path, memory_bytes=100_000), reference(path)
    rng = random.Random(7)
    characters = "aaeeiostn  \n\t'.,:12<|>éß世界🙂  \x00\x1ć"
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 80))) for _ in range(3000)] + ["x" * 100_000, " " * 5000, "<|endoftext|>", "I'll say: they've done it"]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_pieces_without_merges_are_found_whole(tmp_path):
    import base64

    ranks = tmp_path / "ranks"
    pieces = [bytes([i]) for i in range(256)] + [b"xyz"]  # Neither "xy" nor "yz" is a piece.
    ranks.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    encoder = byte_encoding.ByteEncoder(str(ranks))
    assert encoder.encode("xyz") == [256] == reference(str(ranks)).encode_ordinary("xyz")
    assert encoder.encode("xyza") == reference(str(ranks)).encode_ordinary("xyza")


def test_odd_documents(odd_docs, docs_of):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    found = byte_encoding.encode_and_decode(odd_docs, path, batch_bytes=1000)
    assert found.columns == ["doc_id", "ids", "decoded"]
    rows = sorted((r.doc_id is not None, r.doc_id or 0, r.decoded.decode()) for r in found.collect())
    assert rows == texts
    assert byte_encoding.encode_and_decode(docs_of([]), path).count() == 0
