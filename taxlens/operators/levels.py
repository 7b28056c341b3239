"""Lasting changes of level in short series, found by an exact search.

A series is cut so that the squared deviations from each level's mean, plus a
penalty for each cut, are smallest. Running sums give the deviation of any
stretch at once, and the best way to cut the rest of a series is worked out from
its end backwards, for all series of one length together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

# Fewest values in a level, and how many times the noise a cut has to save.
SHORTEST = 4
PENALTY = 3
SCHEMA = "tin string, at int, before double, after double"


def level_starts(x: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[list[int]]:
    """For each row of `x`, where a new level starts, in order.

    A cut costs penalty * d * ln(n) for n values, where d is half the mean
    squared difference of neighbours. Of equally good ways to cut, the one
    with the fewest cuts wins, then the one with the earliest.
    """
    rows, n = x.shape
    if n < 2 * shortest:
        return [[] for _ in range(rows)]
    x = x - x.mean(1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(v, 1), ((0, 0), (1, 0))) for v in (x, x * x))
    cost = penalty * (np.diff(x, axis=1) ** 2).mean(1) / 2 * np.log(n)
    # Sums of the same numbers in another order may differ this much.
    equal = 1e-11 * (1 + squares[:, -1])
    best, cuts, following = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), int), np.full((rows, n + 1), n)
    for start in range(n - shortest, -1, -1):
        # The level from `start` on ends where the next one starts, or with the series.
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        total = squares[:, ends] - squares[:, [start]] - (sums[:, ends] - sums[:, [start]]) ** 2 / (ends - start) + best[:, ends]
        total[:, :-1] += cost[:, None]
        number = cuts[:, ends] + (ends < n)
        good = total <= total.min(1, keepdims=True) + equal[:, None]
        chosen = np.where(good, number * (n + 1) + ends, np.iinfo(int).max).argmin(1)
        at = np.arange(rows), chosen
        best[:, start], cuts[:, start], following[:, start] = total[at], number[at], ends[chosen]
    found: list[list[int]] = []
    for row in following:
        own, start = [], row[0]
        while start < n:
            own.append(int(start))
            start = row[start]
        found.append(own)
    return found


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_length: dict[int, list[tuple[str, list[float]]]] = {}
        for tin, values in zip(batch.column("tin").to_pylist(), batch.column("values").to_pylist()):
            by_length.setdefault(len(values), []).append((tin, values))
        out = []
        for n, own in by_length.items():
            values = np.array([v for _, v in own]).reshape(len(own), n)
            for (tin, _), v, starts in zip(own, values, level_starts(np.log1p(values))):
                edges = [0, *starts, n]
                means = [float(v[a:b].mean()) for a, b in zip(edges, edges[1:])]
                out += zip([tin] * len(starts), starts, means, means[1:])
        columns = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.float64()))], names=["tin", "at", "before", "after"])


def level_shifts(series: DataFrame) -> DataFrame:
    """Where the levels of each series (tin, values) change: tin, at (from 0), and the mean values before and after.

    Levels are told apart by the logarithms of the values, which must not be
    negative.
    """
    return series.select("tin", "values").mapInArrow(_shifts, SCHEMA)
