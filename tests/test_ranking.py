"""Distributed ranking helpers against brute-force Python on small tables.

The tables are built here and include a hot group holding most rows, long
runs of equal values, a single-row group and NULL values.
"""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from taxlens.operators.ranking import (exact_medians, global_row_number, positions_in_group, running_sum_before,
                                       top_k_per_group)


def _rows():
    rows = []
    # Hot group: 300 rows, most of them sharing a handful of values.
    for i in range(300):
        rows.append(("hot", f"t{i:04d}", float(i % 4) if i < 240 else float(i)))
    for i in range(7):
        rows.append(("small", f"s{i}", float(7 - i)))
    rows.append(("single", "one", 5.0))
    rows.append(("small", "snull", None))
    return rows


def _df(spark):
    return spark.createDataFrame(_rows(), "g string, k string, v double")


def _brute_positions(rows):
    out = {}
    by = {}
    for g, k, v in rows:
        if v is not None:
            by.setdefault(g, []).append((v, k))
    for g, vals in by.items():
        ordered = sorted(v for v, _ in vals)
        for v, k in vals:
            out[k] = (ordered.index(v) + 1, len(vals))
    return out


def test_positions_in_group_tie_positions_match_brute_force(spark):
    df = _df(spark).where(F.col("v").isNotNull())
    got = {r["k"]: (r["_tie_pos"], r["_n"]) for r in positions_in_group(df, ["g"], "v", partitions=8).collect()}
    assert got == _brute_positions(_rows())


def test_positions_are_a_permutation_within_each_group(spark):
    df = _df(spark).where(F.col("v").isNotNull())
    rows = positions_in_group(df, ["g"], "v", partitions=8).collect()
    by = {}
    for r in rows:
        by.setdefault(r["g"], []).append(r["_pos"])
    for g, pos in by.items():
        assert sorted(pos) == list(range(1, len(pos) + 1)), g


def test_exact_medians_match_statistics_median(spark):
    got = {r["g"]: r["median"] for r in exact_medians(_df(spark), ["g"], "v", partitions=8).collect()}
    want = {}
    for g in {r[0] for r in _rows()}:
        want[g] = statistics.median([v for gg, _, v in _rows() if gg == g and v is not None])
    assert got == want


def test_global_row_number_and_running_sum(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(200)], "id int, w int")
    ranked = {r["id"]: r["rank"] for r in global_row_number(df, [F.col("w").desc(), F.col("id")], "rank", 8).collect()}
    brute = sorted(range(200), key=lambda i: (-((i * 37) % 11), i))
    assert ranked == {i: n + 1 for n, i in enumerate(brute)}
    run = {r["id"]: r["before"] for r in running_sum_before(df, [F.col("id")], "w", "before", 8).collect()}
    acc = 0
    for i in range(200):
        assert run[i] == acc
        acc += (i * 37) % 11


def test_top_k_per_group_with_salting_matches_sorting(spark):
    df = _df(spark).where(F.col("v").isNotNull())
    got = {(r["g"], r["rank"]): r["k"]
           for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 3, salt_key="k").collect()}
    want = {}
    for g in {r[0] for r in _rows()}:
        vals = sorted([(-v, k) for gg, k, v in _rows() if gg == g and v is not None])[:3]
        for n, (_, k) in enumerate(vals):
            want[(g, n + 1)] = k
    assert got == want


def test_overall_top_k_matches_sorting(spark):
    df = _df(spark).where(F.col("v").isNotNull())
    got = [(r["rank"], r["k"]) for r in
           top_k_per_group(df, [], [F.col("v").desc(), F.col("k")], 5).orderBy("rank").collect()]
    want = sorted([(-v, k) for _, k, v in _rows() if v is not None])[:5]
    assert got == [(n + 1, k) for n, (_, k) in enumerate(want)]
