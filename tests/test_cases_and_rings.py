"""Trade rings and audit snapshots: small cases worked out by hand, and whole tables against SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from taxlens.plans import cases, rings
from taxlens.sources.tables import TAX_REPORTS
from tests.conftest import check_against_sql


def test_each_ring_is_found_once_in_its_direction(spark):
    q = "2023-Q1"
    sales = [(q, "2", "3", 5), (q, "3", "1", 6), (q, "1", "2", 7), (q, "3", "2", 8), (q, "2", "1", 9), ("2023-Q2", "1", "3", 1),
             *[(q, "9", str(i), 1) for i in range(20, 40)], *[(q, str(i), "9", 1) for i in range(20, 40)]]
    got = rings.rings_of_three(spark.createDataFrame(sales, "TIME_FLAG string, seller string, buyer string, net long")).collect()
    assert [tuple(r) for r in got] == [(q, "1", "2", "3", 7, 5, 6)]
    both = [*sales, (q, "1", "3", 4)]
    got = rings.rings_of_three(spark.createDataFrame(both, "TIME_FLAG string, seller string, buyer string, net long")).collect()
    assert sorted(tuple(r) for r in got) == [(q, "1", "2", "3", 7, 5, 6), (q, "1", "3", "2", 4, 8, 9)]


def test_reports_sent_after_the_audit_opened_only_count_as_late(spark):
    def report(i, month, revision, sent, revenue):
        return i, "7", dt.date(2022, month, 1), revision, sent, 1, Decimal(revenue), None, None, None, None

    opened = dt.date(2023, 3, 1)
    found = spark.createDataFrame([("00000007", "2022", opened)], "tin string, time_flag string, opened_on date")
    rows = [report(1, 1, 1, dt.datetime(2022, 2, 3), 10), report(2, 1, 2, dt.datetime(2023, 2, 28, 23, 59), 20),
            report(3, 1, 3, dt.datetime(2023, 3, 1), 99), report(4, 2, 1, dt.datetime(2023, 5, 1), 99)]
    got = cases.known_reports(found, spark.createDataFrame(rows, TAX_REPORTS)).first()
    assert (got.A41, got.cost, got.n_months, got.n_later_reports) == (20, None, 1, 2)


@pytest.mark.parametrize("job, sql", [(rings.circular_trades, rings.CIRCULAR_TRADES_SQL), (cases.audit_case_snapshot, cases.AUDIT_CASE_SNAPSHOT_SQL)])
def test_whole_tables_match_sql(spark, sf001, odd, job, sql):
    assert check_against_sql(spark, sf001, job(spark, sf001), sql)
    check_against_sql(spark, odd, job(spark, odd), sql)
