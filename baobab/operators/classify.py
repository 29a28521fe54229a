"""Rule-based labelling: the first rule that matches wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """A label column from ordered (label, condition) rules.

    A condition that is NULL (a comparison with a missing attribute) fails,
    exactly like a rule whose attribute is absent from the entity.
    """
    expr = None
    for label, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
