"""A semi-Markov conditional random field over short runs of tokens.

A labelling cuts the tokens into segments: typed entities of at most
``MAX_TOKENS`` tokens, and single tokens outside any entity. An entity is
scored as a whole by features of its span, plus a weight for the type of the
entity before it. Dynamic programming over (position, last type) gives the sum
over all labellings for training and the best labelling for prediction; its
cost grows linearly with the text because entities are bounded.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Callable, Iterable

MAX_TOKENS = 16
#: (first token, behind the last token, type)
Segment = tuple[int, int, str]
#: For each candidate (first, behind last): the features of that span.
Lattice = dict[tuple[int, int], list[str]]


class SpanModel:
    def __init__(self, types: tuple[str, ...], weights: dict[tuple[str, str], float] | None = None):
        self.types = types
        self.weights = defaultdict(float, weights or {})

    def scores(self, lattice: Lattice) -> dict[int, list[tuple[int, str, float]]]:
        """Candidate entities by the position behind them: (first, type, score)."""
        w, by_end = self.weights, defaultdict(list)
        for (i, j), features in lattice.items():
            for kind in self.types:
                by_end[j].append((i, kind, sum(w.get((kind, f), 0.0) for f in features)))
        return by_end

    def step(self, before: str, kind: str) -> float:
        return self.weights.get((kind, f"after {before}"), 0.0)

    def best(self, length: int, lattice: Lattice) -> list[Segment]:
        """Entities of the best labelling."""
        by_end = self.scores(lattice)
        table: list[dict[str, tuple[float, tuple]]] = [{"": (0.0, ())}]
        for j in range(1, length + 1):
            here = dict(table[j - 1])
            for i, kind, score in by_end.get(j, ()):
                for before, (total, chain) in table[i].items():
                    value = total + score + self.step(before, kind)
                    if value > here.get(kind, (-math.inf,))[0]:
                        here[kind] = value, ((i, j, kind), chain)
            table.append(here)
        _, chain = max(table[-1].values(), key=lambda entry: entry[0])
        found = []
        while chain:
            segment, chain = chain
            found.append(segment)
        return found[::-1]

    def expected(self, length: int, lattice: Lattice) -> Iterable[tuple[Segment, str, float]]:
        """(entity, type of the one before, probability) under the current weights."""
        by_end = self.scores(lattice)
        states = ("", *self.types)
        ahead = [dict.fromkeys(states, -math.inf) for _ in range(length + 1)]
        ahead[0][""] = 0.0
        edges = []
        for j in range(1, length + 1):
            ahead[j] = dict(ahead[j - 1])
            for i, kind, score in by_end.get(j, ()):
                for before in states:
                    if ahead[i][before] > -math.inf:
                        value = score + self.step(before, kind)
                        edges.append((i, j, kind, before, value))
                        ahead[j][kind] = add_logs(ahead[j][kind], ahead[i][before] + value)
        total = -math.inf
        for value in ahead[-1].values():
            total = add_logs(total, value)
        back = [dict.fromkeys(states, -math.inf) for _ in range(length)] + [dict.fromkeys(states, 0.0)]
        by_start = defaultdict(list)
        for edge in edges:
            by_start[edge[0]].append(edge)
        for i in range(length - 1, -1, -1):
            back[i] = dict(back[i + 1])
            for _, j, kind, before, value in by_start[i]:
                back[i][before] = add_logs(back[i][before], value + back[j][kind])
        for i, j, kind, before, value in edges:
            yield (i, j, kind), before, math.exp(ahead[i][before] + value + back[j][kind] - total)


def add_logs(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def train(types: tuple[str, ...], examples: list[tuple[int, Lattice, list[Segment]]], epochs: int = 5, rate: float = 0.5, decay: float = 1e-3, seed: int = 1, shuffle: Callable | None = None) -> SpanModel:
    """Maximise the likelihood of the given entities by stochastic gradient ascent."""
    model = SpanModel(types)
    order = list(range(len(examples)))
    mix = shuffle or random.Random(seed).shuffle
    for epoch in range(epochs):
        mix(order)
        for k in order:
            length, lattice, entities = examples[k]
            change: dict[tuple[str, str], float] = defaultdict(float)
            before = ""
            for i, j, kind in entities:
                for f in (*lattice[i, j], f"after {before}"):
                    change[kind, f] += 1.0
                before = kind
            for (i, j, kind), before, p in model.expected(length, lattice):
                if p > 1e-4:
                    for f in (*lattice[i, j], f"after {before}"):
                        change[kind, f] -= p
            for key, value in change.items():
                model.weights[key] += rate / (1 + epoch) * (value - decay * model.weights[key])
    return model
