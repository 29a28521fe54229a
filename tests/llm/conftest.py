"""Small document tables with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, words string"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "no", "ri", "tu", "ke", "sol", "ém")) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from texts, with further columns whose names clash with those of results."""

    def build(texts, ids=None):
        rows = [(i, t, "en", "src", None, "x", None) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    """Null and empty texts, a null id, an exact repetition, one id with two texts, and a very long text."""
    long_text = prose(9, 60_000)
    return docs_of([None, "", prose(1), prose(2), prose(2), prose(3), " \n ", long_text], [0, 1, None, 3, 3, 3, 6, 7])


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)
