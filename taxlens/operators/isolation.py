"""Isolation forests: rows that random cuts tell apart from the others sooner are more unusual.

A forest is fitted on a bounded sample of each group and applied to all rows.
Each tree sees TREE_ROWS rows of the sample at most. A row that lies outside
everything a tree has seen of the cut column is told apart at once, so that
rows outside the sample are judged like those in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.operators.ranking import top_k_per_group

TREES, TREE_ROWS = 200, 256
# Rows of a group that its forest is fitted on.
SAMPLE_ROWS = 8192

# Columns of a tree's table of nodes: the cut column (-1 at a leaf), its value, the least and largest value seen, the node below the cut, and the depth.
COLUMN, CUT, LEAST, LARGEST, BELOW, DEPTH = range(6)


def expected_depth(n: int) -> float:
    """Mean depth at which random cuts single out one of `n` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_tree(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The nodes of one tree over the rows of `x`. The node above a cut follows the one below it."""
    nodes, todo = [[-1, 0, 0, 0, 0, 0]], [(0, np.arange(len(x)), 0)]
    deepest = int(np.ceil(np.log2(max(len(x), 2))))
    while todo:
        node, rows, depth = todo.pop()
        least, largest = x[rows].min(0), x[rows].max(0)
        uneven = np.flatnonzero(largest > least)
        if depth == deepest or not len(uneven):
            nodes[node] = [-1, 0, 0, 0, 0, depth + expected_depth(len(rows))]
            continue
        column = rng.choice(uneven)
        cut = rng.uniform(least[column], largest[column])
        below = x[rows, column] <= cut
        nodes[node] = [column, cut, least[column], largest[column], len(nodes), depth]
        todo += [(len(nodes), rows[below], depth + 1), (len(nodes) + 1, rows[~below], depth + 1)]
        nodes += [[-1, 0, 0, 0, 0, 0], [-1, 0, 0, 0, 0, 0]]
    return np.array(nodes, float)


def grow_forest(x: np.ndarray, seed: int = 1) -> tuple[list[np.ndarray], float]:
    """Trees over parts of `x`, at most half of its rows each, and the depth that is usual in them."""
    rng = np.random.default_rng(seed)
    size = min(TREE_ROWS, (len(x) + 1) // 2)
    return [grow_tree(x[rng.choice(len(x), size, replace=False)], rng) for _ in range(TREES)], max(expected_depth(size), 1.0)


def unusualness(x: np.ndarray, forest: tuple[list[np.ndarray], float]) -> np.ndarray:
    """A score from 0 to 1 for each row of `x`."""
    trees, usual = forest
    total = np.zeros(len(x))
    for tree in trees:
        node, active = np.zeros(len(x), int), np.arange(len(x))
        while len(active):
            at = tree[node[active]]
            value = x[active, at[:, COLUMN].astype(int)]
            outside = (at[:, COLUMN] >= 0) & ((value < at[:, LEAST]) | (value > at[:, LARGEST]))
            done = outside | (at[:, COLUMN] < 0)
            total[active[done]] += at[done, DEPTH] + outside[done]
            active, at, value = active[~done], at[~done], value[~done]
            node[active] = at[:, BELOW].astype(int) + (value > at[:, CUT])
    return 2 ** (-total / len(trees) / usual)


def with_unusualness(rows: DataFrame, group: str, key: str, features: Sequence[str]) -> DataFrame:
    """`rows` (group, key, features) with `score`, from 0 to 1: how easily a row is told apart from the others of its group.

    The sample holds the rows whose hashed keys are smallest, so reruns agree.
    A missing feature counts as 0, and rows alike in all features score alike.
    """
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
    ready = rows.select(group, key, numbers.alias("x")).checkpoint()
    hashed = ready.withColumn("place", F.xxhash64(key))
    sample = top_k_per_group(hashed, [group], [F.col("place"), F.col(key)], SAMPLE_ROWS, name="at", salt_key=key).select(group, "at", "x").toPandas()
    forests = {name: grow_forest(np.stack(own.sort_values("at")["x"].to_list())) for name, own in sample.groupby(group)}
    held = rows.sparkSession.sparkContext.broadcast(forests)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby(group):
                yield own[[group, key]].assign(score=unusualness(np.stack(own["x"].to_list()), held.value[name]))

    return ready.mapInPandas(score, f"`{group}` string, `{key}` string, score double")
