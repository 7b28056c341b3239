"""Unusual taxpayers: planted outliers come first, equal years score alike, and reruns agree. All taxpayers are made up."""

import numpy as np
import pytest

from taxlens.operators import isolation
from taxlens.plans.unusual import FEATURES, rank_unusual

SCHEMA = "tin string, TIME_FLAG string, " + ", ".join(f"{c} double" for c in FEATURES)


def years(sizes: dict[str, int]) -> list[tuple]:
    """Ordinary taxpayers, and in each year one, numbered 0, with ten times the largest value of every feature."""
    rng = np.random.default_rng(8)
    out = []
    for year, n in sizes.items():
        x = rng.lognormal(3, 1.5, (n, len(FEATURES)))
        x[rng.random(x.shape) < 0.1] = 0
        x[0] = 10 * x[1:].max(0)
        out += [(f"{i:08d}", year, *map(float, row)) for i, row in enumerate(x)]
    return out


def test_outliers_come_first_in_years_of_any_size(spark, monkeypatch):
    # A sample smaller than the largest year, so that most rows are scored without having been seen.
    monkeypatch.setattr(isolation, "SAMPLE_ROWS", 300)
    rows = years({"2020": 3, "2021": 6, "2022": 15, "2023": 200, "2024": 3000})
    alike = [("a", "2023", *[None] * 6), ("b", "2023", *[0.0] * 6)]
    data = spark.createDataFrame(rows + alike, SCHEMA)
    got = {(r.TIME_FLAG, r.tin): r for r in rank_unusual(data).collect()}
    assert len(got) == len(rows) + 2 and all(0 <= r.score <= 1 for r in got.values())
    for year, most in (("2020", 1), ("2021", 1), ("2022", 1), ("2023", 10), ("2024", 150)):
        assert got[year, "00000000"].rank <= most
        own = sorted((r for r in got.values() if r.TIME_FLAG == year), key=lambda r: (-r.score, r.tin))
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
    assert got["2023", "a"].score == got["2023", "b"].score
    again = {(r.TIME_FLAG, r.tin): r for r in rank_unusual(data.repartition(5)).collect()}
    assert again == got


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([("1", "2023", *[5.0] * 6), ("1", "2024", *[5.0] * 6), ("2", "2024", *[5.0] * 6)], SCHEMA)
    assert sorted((r.TIME_FLAG, r.tin, r.rank) for r in rank_unusual(one).collect()) == [("2023", "1", 1), ("2024", "1", 1), ("2024", "2", 2)]
    assert rank_unusual(one.limit(0)).count() == 0


def test_trees_match_a_walk_row_by_row():
    rng = np.random.default_rng(2)
    x = rng.lognormal(0, 1, (400, 3)).round(1)
    trees, usual = isolation.grow_forest(x[:100])

    def depth(tree, row):
        node = tree[0]
        while node[0] >= 0:
            value = row[int(node[0])]
            if not node[2] <= value <= node[3]:
                return node[5] + 1
            node = tree[int(node[4]) + int(value > node[1])]
        return node[5]

    want = [2 ** (-np.mean([depth(t, row) for t in trees]) / usual) for row in x]
    assert isolation.unusualness(x, (trees, usual)) == pytest.approx(want)
