"""Fraud exposure against a dense solution, and level shifts against an exhaustive search. All taxpayers are made up."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from taxlens.operators.levels import level_starts
from taxlens.plans import exposure, levels


def test_exposure_matches_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    n = 30
    w = np.triu(rng.poisson(0.15, (n, n)) * rng.integers(1, 9, (n, n)), 1)
    w[0, 1:] += 1
    w = w + w.T
    links = spark.createDataFrame([(f"{a:08d}", f"{b:08d}", int(w[a, b])) for a in range(n) for b in range(n) if w[a, b]], "tin string, partner string, n long")
    seeds = [3, 4, 11]
    got = {int(r.tin): r for r in exposure.spread_from_seeds(links, spark.createDataFrame([(f"{i:08d}",) for i in [*seeds, 3, 99]], "tin string")).collect()}
    s = np.isin(np.arange(n), seeds) / len(seeds)
    x = np.linalg.solve(np.eye(n) - 0.85 * w / w.sum(0), 0.15 * s)
    assert np.allclose([got[i].exposure for i in range(n)], x, rtol=1e-6, atol=1e-10) and sum(r.exposure for r in got.values()) == pytest.approx(1)
    assert [got[i].is_seed for i in range(n)] == list(s > 0) and [got[i].n_partners for i in range(n)] == list((w > 0).sum(1))


def test_two_partners_share_exposure_and_later_invoices_change_nothing(spark):
    day = dt.datetime(2024, 5, 1)
    rows = [("7", " 8", day, "issued", "invoice"), ("8", "7", day, "issued", "advance"), ("7", "9", day, "cancelled", "invoice"), ("7", "9", day, "issued", "credit_note"),
            ("7", "7", day, "issued", "invoice"), ("7", "9", dt.datetime(2025, 1, 1), "issued", "invoice"), ("7", None, day, "issued", "invoice")]
    invoices = spark.createDataFrame(rows, "buyer_tin string, supplier_tin string, issued_at timestamp_ntz, status string, doc_type string")
    links = exposure.trading_links(invoices, dt.date(2025, 1, 1))
    got = {r.tin: (round(r.exposure, 4), r.n_partners, r.n_invoices) for r in exposure.spread_from_seeds(links, spark.createDataFrame([("00000007",)], "tin string")).collect()}
    assert got == {"00000007": (0.5405, 1, 2), "00000008": (0.4595, 1, 2)}
    nobody = exposure.spread_from_seeds(links, spark.createDataFrame([], "tin string"))
    assert {r.exposure for r in nobody.collect()} == {0.0} and exposure.spread_from_seeds(links.limit(0), nobody.select("tin")).count() == 0


def test_a_step_shuffles_shares_and_sums_but_no_links(spark):
    links = spark.createDataFrame([("00000007", "00000008", 2), ("00000008", "00000007", 2)], "tin string, partner string, n long")
    state = spark.createDataFrame([("00000007", 2, 0.5)], "tin string, n_invoices long, now double")
    received = exposure.handed_on(spark.table(exposure.deal_by_partner(links)), state)
    steps = received._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Exchange hashpartitioning(partner") == 1 and steps.count("Exchange hashpartitioning(tin") == 1 and "Sort" not in steps
    assert [tuple(r) for r in received.collect()] == [("00000008", 0.5)]


def best_cuts(x: np.ndarray) -> list[int]:
    n = len(x)
    p = 3 * (np.diff(x) ** 2).mean() / 2 * np.log(n)
    ways = []
    for k in range(n // 4):
        for cuts in combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                ways.append((round(sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + p * k, 9), k, list(cuts)))
    return min(ways)[2]


@pytest.mark.parametrize("n", [1, 7, 8, 13, 19])
def test_levels_match_an_exhaustive_search(n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(40, n)) * 0.2 + np.repeat(rng.integers(0, 3, (40, 5)), 4, axis=1)[:, :n]
    x[0], x[1], x[2] = 5.0, 0.0, np.arange(n) % 2
    assert level_starts(x) == ([best_cuts(row) for row in x] if n > 1 else [[]] * 40)


def test_shift_of_weekly_sales(spark):
    monday = dt.date(2023, 1, 2)
    rows = [("00000001", dt.datetime.combine(monday + dt.timedelta(7 * i + i % 6), dt.time(9)), 100.0 if i < 10 else 500.0) for i in range(20)]
    rows += [("00000002", dt.datetime(2023, 5, 16), 10.0), ("00000003", dt.datetime(2023, 1, 3), -5.0), ("00000003", dt.datetime(2023, 1, 3), None)]
    series = levels.weekly_values(spark.createDataFrame(rows, "tin string, receipt_time timestamp_ntz, amount double"))
    got = {r.tin: (r.first, r["values"]) for r in series.collect()}
    assert got == {"00000001": (monday, [100.0] * 10 + [500.0] * 10), "00000002": (dt.date(2023, 5, 15), [10.0]), "00000003": (monday, [0.0] * 20)}
    assert [tuple(r) for r in levels.level_shifts(series).collect()] == [("00000001", 10, 100.0, 500.0)]


def test_jobs_over_the_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        shares = exposure.fraud_exposure(spark, folder).agg({"exposure": "sum"}).first()[0]
        assert shares == pytest.approx(1) or shares in (0, None)
        assert levels.sales_level_shifts(spark, folder).columns == ["tin", "week", "before", "after"]
        levels.sales_level_shifts(spark, folder).collect()
