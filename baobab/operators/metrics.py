"""Governed metrics defined once, as aggregate expressions.

A metric is a named aggregate ``Column``; any set of them over any grouping is
one ``groupBy().agg()``, so every report slices the same definitions. Ratio
metrics are computed after summing, never as sums of ratios.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum0(c: Column | str) -> Column:
    """A sum that ignores NULLs and is 0 over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def sum_where(cond: Column, c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return sum0(F.when(cond, c))


def count_distinct_where(cond: Column, c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.when(cond, c)).cast("long")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct_half_up(num: str, den: str, digits: int = 1) -> Column:
    """100 * num / den rounded half away from zero, exactly, in integer arithmetic.

    NULL when either side is NULL or the denominator is 0.
    """
    scale = 10**digits
    n = f"(CAST(`{num}` AS DECIMAL(38, 0)) * {100 * scale})"
    d = f"CAST(`{den}` AS DECIMAL(38, 0))"
    q = F.expr(f"CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) div (2 * abs({d}))) END")
    return (q / F.lit(float(scale))).cast("double")


class SalesMetrics:
    """The sales metrics of the semantic layer over a sales fact.

    ``official`` is the governed filter (cancelled and returned orders do not
    count); amount, margin and order columns are parameters.
    """

    def __init__(self, official: Column, amount="montant_ligne", margin="marge_ligne", order="id_commande", quantity="quantite"):
        self.official = official
        self.amount, self.margin, self.order, self.quantity = amount, margin, order, quantity

    def measures(self) -> dict[str, Callable[[], Column]]:
        ok = self.official
        return {
            "ca_brut": lambda: sum0(self.amount),
            "ca_officiel": lambda: sum_where(ok, self.amount),
            "marge": lambda: sum_where(ok, self.margin),
            "quantite": lambda: sum0(self.quantity),
            "nb_lignes": lambda: F.count(F.lit(1)).cast("long"),
            "nb_commandes_officiel": lambda: count_distinct_where(ok, self.order),
        }

    # Derived metrics: (name, numerator, denominator).
    RATIOS = {"taux_marge": ("marge", "ca_officiel"), "panier_moyen": ("ca_officiel", "nb_commandes_officiel")}

    def query(self, sales: DataFrame, metrics: Sequence[str], by: Sequence[Column | str] = (), where: Column | None = None) -> DataFrame:
        """Metrics by any grouping: one partial+final aggregate, then the ratios."""
        base = self.measures()
        needed: list[str] = []
        for m in metrics:
            for part in (self.RATIOS[m][:2] if m in self.RATIOS else (m,)):
                if part not in needed:
                    needed.append(part)
        df = sales if where is None else sales.where(where)
        agg = df.groupBy(*by).agg(*[base[m]().alias(m) for m in needed]) if by else df.agg(*[base[m]().alias(m) for m in needed])
        keys = [k if isinstance(k, str) else k for k in by]
        cols = []
        for m in metrics:
            if m in self.RATIOS:
                n, d = self.RATIOS[m]
                cols.append(safe_ratio(n, d).alias(m))
            else:
                cols.append(F.col(m))
        key_names = [c for c in agg.columns if c not in needed]
        return agg.select(*key_names, *cols)
