"""Changes in revenue around an audit, against plain SQL and worked by hand. The hand-worked reports are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from taxlens.plans.effects import AUDIT_EFFECT_SQL, audit_effect, revenue_change
from tests.conftest import check_against_sql

COLUMNS = ["audit_id", "tin", "opened_on", "sector", "before", "after", "change", "n_peers", "peer_change", "effect"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert check_against_sql(spark, data, audit_effect(spark, data), AUDIT_EFFECT_SQL, COLUMNS)


def test_months_on_either_side_count_and_the_month_itself_does_not(spark):
    revenue = {-7: 999, -6: 10, -3: None, -1: 30, 0: 999, 1: 50, 6: 10, 7: 999}
    rows = [(i, "1", dt.date(2023 + (6 + k) // 12, (6 + k) % 12 + 1, 1), 0, dt.datetime(2025, 1, 1), None if v is None else Decimal(v)) for i, (k, v) in enumerate(revenue.items())]
    reports = spark.createDataFrame(rows, "report_id long, tin string, period_month date, revision int, submitted_at timestamp_ntz, revenue decimal(18,2)")
    cases = spark.createDataFrame([("00000001", dt.date(2023, 7, 1)), ("00000001", dt.date(2024, 8, 1)), ("00000002", dt.date(2023, 7, 1))], "tin string, month date")
    got = {(r.tin, r.month.year): (r.before, r.after, r.change) for r in revenue_change(cases, reports).collect()}
    assert got == {("00000001", 2023): (20, 30, 0.5), ("00000001", 2024): (999, None, None), ("00000002", 2023): (None, None, None)}
