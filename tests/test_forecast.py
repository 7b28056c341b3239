"""Revenue forecasts: lines and repeated years are continued, and later reports change nothing. All reports are made up."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from taxlens.operators.forecast import LEVEL, SEASON, TREND, smoothed_forecast
from taxlens.plans.forecast import forecast_revenue, revenue_forecast
from taxlens.sources.tables import TAX_REPORTS

T = np.arange(36.0)


def plain_forecast(x: list[float]) -> list[float]:
    """The same method for one series, month by month."""
    known = [i for i in range(24) if not math.isnan(x[i])]
    both = [m for m in range(12) if m in known and m + 12 in known]
    changes = [x[m + 12] - x[m] for m in both]
    mean = sum(changes) / len(changes) if changes else 0
    noise = sum((c - mean) ** 2 for c in changes) / (len(changes) * max(len(changes) - 1, 1)) if changes else 0
    trend = mean / 12 * max(mean ** 2 - 2 * noise, 0) / mean ** 2 * len(both) / 12 if mean else 0
    level = sum(x[i] - trend * (i - 11.5) for i in known) / len(known)
    rest = {i: x[i] - trend * (i - 11.5) - level for i in known}
    power = sum(rest[m] ** 2 + rest[m + 12] ** 2 for m in both)
    alike = max(2 * sum(rest[m] * rest[m + 12] for m in both) / power, 0) if power else 0
    season = []
    for m in range(12):
        own = [rest[i] for i in (m, m + 12) if i in rest]
        season.append(alike * sum(own) / len(own) if own else 0)
    level -= 12.5 * trend
    for i in range(24):
        level += trend
        if i in known:
            surprise = x[i] - level - season[i % 12]
            level += LEVEL * surprise
            trend += TREND * surprise * len(both) / 12
            season[i % 12] += SEASON * alike * surprise
    return [level + trend * (i + 1) + season[i] for i in range(12)]


def test_matches_a_plain_loop():
    rng = np.random.default_rng(3)
    x = rng.lognormal(9, 1, (200, 24))
    x[rng.random(x.shape) < rng.random((200, 1)) * 0.6] = np.nan
    x = x[~np.isnan(x).all(1)]
    assert np.allclose(smoothed_forecast(x), [plain_forecast(list(row)) for row in x])


def test_lines_and_repeated_years_are_continued():
    year = np.random.default_rng(4).lognormal(9, 1, 12)
    both = np.stack([500 + 30 * T, np.tile(year, 3), np.full(36, 7.0), np.zeros(36)])
    assert np.allclose(smoothed_forecast(both[:, :24]), both[:, 24:])


def test_beats_the_mean_where_there_is_a_trend_and_hardly_loses_where_there_is_none():
    rng = np.random.default_rng(5)
    noise = rng.normal(0, 10, (500, 36))
    for true, most in ((100 + 3 * T, 0.5), (100 + 40 * np.sin(T * np.pi / 6), 0.6), (np.full(36, 100.0), 1.1)):
        x = true + noise
        error, flat = (np.abs(x[:, 24:] - f).mean() for f in (smoothed_forecast(x[:, :24]), x[:, :24].mean(1, keepdims=True)))
        assert error < most * flat


def test_rows_for_each_taxpayer_with_a_history(spark):
    rows, n = [], 0
    for tin, months, scale in (("1", range(36), 1), (" 2", range(24), 10), ("3", range(11), 1), ("4", range(24, 36), 1), ("x", range(24), 1)):
        for i in months:
            n += 1
            rows.append((n, tin, dt.date(2022 + i // 12, i % 12 + 1, 1), 0, dt.datetime(2025, 1, 1), None, scale * (1000 + 10 * i)))
            # An earlier revision and a month without revenue must not count.
            rows.append((n + 1000, tin, rows[-1][2], -1, dt.datetime(2025, 1, 1), None, 5))
    rows[0] = (*rows[0][:6], None)
    columns = "report_id long, tin string, period_month date, revision int, submitted_at timestamp_ntz, n_employees long, revenue decimal(18,2)"
    reports = spark.createDataFrame([(*r[:6], None if r[6] is None else Decimal(r[6])) for r in rows], columns)
    got = {(r.tin, r.month.month): r for r in revenue_forecast(reports, 2024).collect()}
    assert len(got) == 36 and {k[0] for k in got} == {"00000001", "00000002", "00000003"}
    assert [got[tin, 1].n_history for tin in ("00000001", "00000002", "00000003")] == [23, 24, 11]
    assert got["00000002", 12].expected == pytest.approx(13500) and got["00000002", 12].actual is None
    assert got["00000001", 12].actual == 1350 and got["00000003", 1].expected is None
    assert revenue_forecast(spark.createDataFrame([], TAX_REPORTS), 2024).count() == 0


def test_reports_of_the_forecast_year_change_nothing(spark, sf0001):
    reports = spark.read.schema(TAX_REPORTS).parquet(f"{sf0001}/tax_reports.parquet")
    before = {(r.tin, r.month): r.expected for r in revenue_forecast(reports.where("period_month < '2024-01-01'"), 2024).collect()}
    assert before and before == {(r.tin, r.month): r.expected for r in forecast_revenue(spark, sf0001).collect()}
