"""A quality classifier on learned vectors of words and character n-grams.

Every word and every run of three to five bytes is hashed to a row of an
embedding table. A document is the average of its rows, and a softmax layer
turns that average into class probabilities. Both are learned together by
stochastic gradient descent.

Averaging and the output layer are linear, so for scoring the table shrinks to
one number per row: the part a feature adds to the difference of the two
logits. Scoring reads whole texts and gives the same result as the full model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructType

BUCKET_BITS = 16
GRAMS = (3, 4, 5)
MULTIPLIER = np.uint32(2654435761)


def hashed_features(text: str) -> np.ndarray:
    """Table rows of all the words and byte n-grams of ``text``, repeats included."""
    codes = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    hashes = []
    gram = codes
    for n in range(2, min(max(GRAMS), len(codes)) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) ^ codes[n - 1 :]
        if n in GRAMS:
            hashes.append(gram + np.uint32(n))
    inside = codes > 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside))[:-1])
    if len(starts):
        places = np.arange(len(codes))
        first = np.zeros(len(codes), np.int64)
        first[starts] = starts
        weights = (places - np.maximum.accumulate(first)).astype(np.uint32) * MULTIPLIER | np.uint32(1)
        hashes.append(np.add.reduceat(codes * weights * inside, starts, dtype=np.uint32))
    shift = np.uint32(32 - BUCKET_BITS)
    return np.concatenate([np.zeros(0, np.int64), *((h * MULTIPLIER >> shift).astype(np.int64) for h in hashes)])


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each table row adds to the log-odds of label 1; ``bias``: the log-odds without text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1; 0 for a text without any content."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-self.bias - self.weights[hashed_features(text)].mean())))


@F.pandas_udf(StructType().add("rows", BinaryType()).add("shares", BinaryType()))
def features_of(texts: pd.Series) -> pd.DataFrame:
    """Distinct table rows of each text, and the share of its features that each one has, as packed numbers."""
    found = []
    for text in texts:
        rows, counts = np.unique(hashed_features(text or ""), return_counts=True)
        found.append((rows.astype(np.uint16).tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
    return pd.DataFrame(found, columns=["rows", "shares"])


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 4, rate: float = 60.0, seed: int = 1) -> QualityModel:
    """Learn embeddings and softmax layer from (rows, shares, label) by stochastic gradient descent."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    output = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            rows, shares, label = examples[i]
            if not len(rows):
                continue
            step = rate * (1 - done / steps)
            done += 1
            hidden = shares @ table[rows]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= 0.01 * step * np.outer(hidden, error)
            bias -= 0.001 * step * error
            table[rows] -= step * shares[:, None] * back
    contrast = output[:, 1] - output[:, 0]
    return QualityModel(table @ contrast, float(bias[1] - bias[0]))


def train_quality_model(labelled: DataFrame, text_column: str = "text", label_column: str = "quality", max_examples: int = 3000, **options) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled texts, chosen by a hash of the text.

    One task learns from the features of the chosen texts, of which each has at
    most 65,536, and only the model comes back. Rows without a label or text
    are left out. Without any examples every text scores one half.
    """
    text, label = F.col(text_column), F.col(label_column)
    chosen = labelled.where(text.isNotNull() & label.isNotNull()).select(text.alias("text"), label.cast("int").alias("label")).orderBy(F.xxhash64("text"), "text", "label").limit(max_examples)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(rows.as_py(), np.uint16), np.frombuffer(shares.as_py(), np.float32), label.as_py())
            for batch in batches for rows, shares, label in zip(batch["rows"], batch["shares"], batch["label"])
        ]
        if examples:
            model = fit(examples, **options)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    found = chosen.select(features_of("text").alias("f"), "label").select("f.rows", "f.shares", "label").mapInArrow(learn, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(found.weights, np.float32), found.bias) if found else fit([], **options)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that ``text`` is of good quality."""
    return F.pandas_udf(lambda texts: texts.map(model.score).astype("float64"), DoubleType())(F.coalesce(text, F.lit("")))


def learnable(doc_id: Column, folds: int = 5) -> Column:
    """Whether labels of this document may be learned; one fold, and rows without an id, are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds != 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_examples: int = 3000) -> QualityModel:
    """A model of ``labels.quality``, learned outside the held-out fold.

    At most ``max_examples`` labels are used, chosen by a hash of the id, so
    they can be broadcast and the texts are not shuffled. Repeated label rows
    count once.
    """
    known = labels.where(learnable(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)
    return train_quality_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_examples=max_examples)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Null, empty and blank texts score 0. Repeated rows and null ids come back
    as they are; other columns are not read; an empty table gives an empty result.
    """
    scored = docs.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
