"""Time-series jobs against brute-force dense-calendar SQL, plus small exact cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxlens.operators import timeseries as ts
from taxlens.plans import timeseries as plans
from taxlens.sources.tables import RECEIPT_LINES
from tests.conftest import check_against_sql

CASES = [
    ("fill_gaps", ["tin", "product_group", "day", "QANTITY_sum"]),
    ("seasonal_baseline", ["tin", "product_group", "hour", "n", "mean", "std"]),
    ("score_anomalies", ["tin", "product_group", "RECEIPT_TIME_HOUR", "actual", "expected", "z", "is_anomaly"]),
    ("temporal_summary", ["product_group", "day", "actual_sum", "expected_sum", "n_anomalies"]),
    ("entity_summary", ["tin", "actual_sum", "expected_sum", "n_anomalies", "max_abs_z"]),
    ("run_time_series", ["tin", "product_group", "day", "actual", "expected", "std", "z", "is_anomaly"]),
]


@pytest.mark.parametrize("name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, data_dir)
    rows = check_against_sql(spark, data_dir, df, getattr(plans, name.upper() + "_SQL"), columns)
    if which == "sf001":
        assert rows


def test_request_chooses_the_series_columns_and_both_windows(spark, tmp_path):
    def line(rid, day, group, quantity, amount):
        t = dt.datetime.fromisoformat(day)
        return (rid, 1, "7", "K", "O", t, t, "2710.0", group, Decimal(quantity), Decimal(1), Decimal(amount), "cash")
    rows = [line(1, "2023-01-02", "FUEL", 2, 30), line(2, "2023-06-05", "GAP", 5, 50), line(3, "2023-12-04", "FUEL", 3, 70)]
    spark.createDataFrame(rows, RECEIPT_LINES).write.parquet(str(tmp_path / "receipt_lines.parquet"))
    request = {"start_date": "2023-01-01", "end_date": "2023-01-31", "time_range": ["2023-12-04", "2023-12-04"], "ADG_code": ["2710"]}

    def run(name, **extra):
        return [(r.product_group, r.actual) for r in plans.run_time_series(spark, str(tmp_path), request | extra, out=str(tmp_path / name)).collect()]
    # GAP was only sold between the two windows
    assert run("a") == [("FUEL", 3)]
    assert run("b", target_col="amount", product_id_col="adg_code") == [("2710.0", 70)]
    with pytest.raises(ValueError, match="time_col"):
        run("c", time_col="no such column")


def _series(spark, rows):
    df = spark.createDataFrame(rows, "tin string, product string, bucket timestamp_ntz, value decimal(24,3)")
    return df


def test_fill_gaps_adds_zero_hours_and_keeps_totals(spark):
    h = lambda x: dt.datetime(2024, 1, 1, x)
    s = _series(spark, [("1", "A", h(0), Decimal(5)), ("1", "A", h(3), Decimal(7))])
    got = ts.fill_gaps(s, "2024-01-01", "2024-01-01", "hour").where(F.col("bucket") <= h(3)).orderBy("bucket")
    assert [float(r["value"]) for r in got.collect()] == [5.0, 0.0, 0.0, 7.0]
    full = ts.fill_gaps(s, "2024-01-01", "2024-01-01", "hour")
    assert full.count() == 24 and float(full.agg(F.sum("value")).first()[0]) == 12.0


def test_baseline_and_scores_small_case(spark):
    # one slot (flat daily baseline) with baseline values 8, 10, 12; evaluation 17, 11, nothing
    d = lambda m, x: dt.datetime(2023, m, x)
    base = _series(spark, [("1", "A", d(1, 1), Decimal(8)), ("1", "A", d(1, 2), Decimal(10)),
                           ("1", "A", d(1, 3), Decimal(12)),
                           ("1", "A", d(2, 1), Decimal(17)), ("1", "A", d(2, 2), Decimal(11))])
    stats = ts.seasonal_baseline(base, "2023-01-01", "2023-01-03", grain="day", slot="none").first()
    assert stats["n"] == 3 and stats["mean"] == pytest.approx(10.0) and stats["std"] == pytest.approx(2.0)
    scored = ts.score_anomalies(base, ts.seasonal_baseline(base, "2023-01-01", "2023-01-03", "day", "none"),
                                "2023-02-01", "2023-02-03", grain="day", slot="none").orderBy("bucket").collect()
    assert [r["z"] for r in scored] == pytest.approx([3.5, 0.5, -5.0])
    assert [r["is_anomaly"] for r in scored] == [True, False, True]


def test_slot_counts_cover_every_day():
    c = ts.slot_counts("2023-01-01", "2023-12-30", "hour", "hour")
    assert set(c) == set(range(24)) and all(v == 364 for v in c.values())
    w = ts.slot_counts("2023-01-01", "2023-12-30", "day", "weekday")
    assert sum(w.values()) == 364 and all(v == 52 for v in w.values())


def test_empty_buckets_are_filled_in_after_the_last_shuffle_and_aggregation(spark):
    days = ("2023-01-01", "2023-01-31")
    series = _series(spark, [("1", "A", dt.datetime(2023, 1, 1), Decimal(8))])
    base = ts.seasonal_baseline(series, *days)
    for filled in (base, ts.fill_gaps(series, *days), ts.score_anomalies(series, base, *days)):
        steps = filled._jdf.queryExecution().optimizedPlan().toString()
        assert "Generate explode" in steps and "Aggregate" not in steps[:steps.index("Generate explode")]


def test_entity_summary_adds_up_each_day_where_it_is_made(spark, sf001):
    steps = plans.entity_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # The totals per taxpayer are the only aggregation of the filled window.
    assert steps[:steps.index("Generate explode")].count("Aggregate") == 1


def test_scores_kept_for_the_charts_are_written_as_they_are_made(spark, sf001):
    steps = plans.daily_scores(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in steps[:steps.index("Generate explode")] and "Join" not in steps[:steps.index("Generate explode")]


@pytest.mark.parametrize("job", [plans.temporal_summary, plans.entity_summary])
def test_daily_scores_read_the_lines_once(spark, sf001, job):
    steps = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count("Relation [") == 1


@pytest.mark.parametrize("slot", ["none", "weekday"])
def test_scores_in_one_pass_equal_those_in_steps(spark, slot):
    days = [("a", "x", dt.datetime(2023, 1, d), Decimal(d * d % 7)) for d in range(1, 29)]
    days += [("b", "x", dt.datetime(2023, 2, 3), Decimal(5)), ("c", "x", dt.datetime(2023, 1, 3), Decimal(-2)), ("a", "x", dt.datetime(2023, 2, 2), Decimal(90))]
    series = spark.createDataFrame(days, "tin string, product string, bucket timestamp_ntz, value decimal(24,3)")
    baseline, window = ("2023-01-01", "2023-01-20"), ("2023-01-15", "2023-02-04")
    stats = ts.seasonal_baseline(series, *baseline, grain="day", slot=slot)
    steps = ts.score_anomalies(series, stats, *window, grain="day", slot=slot)
    once = ts.score_against_baseline(series, baseline, window, slot=slot)
    assert once.count() == 3 * 21 and sorted(map(str, once.collect())) == sorted(map(str, steps.withColumn("actual", F.col("actual").cast("decimal(24,3)")).collect()))
