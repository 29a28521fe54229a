"""Finding and repairing structural faults in chat transcripts.

A turn is at fault if it is blank, repeats an earlier turn of its conversation
or breaks off without a closing mark. Beside these, gaps in the numbering and
roles in a wrong order are counted. The cheapest edits that make the
conversation well-formed are then applied (see ``edit_paths``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from baobab.llm.edit_paths import Turn, apply_edits, cheapest_edits

WHITE_SPACE = " \t\n\v\f\r"
CLOSING_MARKS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
TURN = StructType([StructField("role", StringType()), StructField("text", StringType())])
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def fault_of(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first fault of a turn, given the turns before it."""
    content = text.rstrip(WHITE_SPACE)
    if not content:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if content[-1] in CLOSING_MARKS else "truncated"


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple[dict[str, int], str, list[tuple[str, str]]]:
    """Counts of faults, edits and repaired turns of one conversation."""
    faults, seen = [], set()
    for role, text in turns:
        faults.append(fault_of(role, text, seen))
        seen.add((role, text))
    known = {n for n in numbers if n is not None}
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits([Turn(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)])
    counts = {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")}
    counts |= {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, "cost": cost}
    counts["illegal"] = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))
    return counts, edits, apply_edits(edits, turns)


def conversations_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[int | None], list[tuple[str, str]]]]:
    """Consecutive rows with one id, as (id, turn numbers, turns)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        _, numbers, roles, texts = zip(*own)
        yield conv_id, list(numbers), list(zip(roles, texts))


def repair_conversations(turns: DataFrame, batch_bytes: int = 4 << 20) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    ``gaps`` counts numbers missing between the first and the last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other;
    ``cost`` and ``audit`` describe the edits, and ``repaired`` lists the
    resulting turns as (role, text).

    Turns without a number come first; those that share one are ordered by role
    and text. A null role or text counts as empty. Rows with a null ``conv_id``
    form one conversation. Other columns are not read, and an empty table gives
    an empty result. A task holds one conversation at a time.
    """
    schema = StructType([turns.schema["conv_id"], *(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType()), StructField("repaired", ArrayType(TURN))])

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, counts, edits, repaired = zip(*rows)
            ends = [0]
            for own in repaired:
                ends.append(ends[-1] + len(own))
            columns = [pa.array([turn[i] for own in repaired for turn in own], pa.string()) for i in (0, 1)]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["role", "text"]))
            numbers = [pa.array([c[name] for c in counts], pa.int64()) for name in COUNTS]
            return pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(schema["conv_id"].dataType)), *numbers, pa.array(edits, pa.string()), listed], names=schema.names)

        rows, size = [], 0
        for conv_id, numbers, own in conversations_in(batches):
            rows.append((conv_id, *repair(numbers, own)))
            size += sum(len(text) for _, text in own)
            if size >= batch_bytes:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(repair_all, schema)
