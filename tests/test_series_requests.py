"""Time-series requests answered together: against SQL, and answered again."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from taxlens.plans.series_requests import SCORE_SERIES_REQUESTS_SQL, answer_series_requests, covered_lines, score_series_requests
from taxlens.sources.tables import RECEIPT_LINES, Tables
from tests.conftest import check_against_sql
from tests.test_plans import plan_of

PERIODS = "request_id long, tin string, start_date date, end_date date, range_start date, range_end date"


def test_answers_match_sql_and_a_repeat_replaces_its_own_rows(spark, sf001, tmp_path):
    dest = str(tmp_path / "answers")
    rows = check_against_sql(spark, sf001, score_series_requests(spark, sf001, dest), SCORE_SERIES_REQUESTS_SQL)
    assert any(r[2] for r in rows) and any(not r[2] for r in rows)
    t, chosen = Tables(spark, sf001), rows[0][0]
    once_more = t.run_requests.where(F.col("request_id") == chosen).withColumn("added_by_user", F.lit("someone"))
    table = answer_series_requests(once_more, t.receipt_lines, dest).collect()
    assert len(table) == len(rows)
    assert all((r.added_by_user == "someone") == (r.request_id == chosen) for r in table)


def test_odd_rows(spark, odd):
    check_against_sql(spark, odd, score_series_requests(spark, odd), SCORE_SERIES_REQUESTS_SQL)


def _cases(spark):
    day = lambda month, n: dt.date(2024, month, n)
    return spark.createDataFrame([(1, "00000007", day(1, 10), day(1, 20), day(2, 1), day(2, 5)), (2, "00000007", None, day(1, 12), day(3, 1), day(3, 2)),
                                  (3, "00000008", None, None, None, None)], PERIODS)


def _line(receipt, no, tin, time, code="56.10", amount=1):
    return (receipt, no, tin, "R1", "O1", time, dt.datetime(2024, 4, 1), code, None, Decimal(1), Decimal(1), Decimal(amount), "cash")


def test_only_exact_copies_and_lines_outside_the_periods_are_left_out(spark):
    noon = dt.datetime(2024, 1, 10, 12)
    rows = [_line(1, 1, "7", noon), _line(1, 1, "7", noon), _line(1, 1, "00000007", noon), _line(1, 1, "7", noon, amount=2),
            _line(2, None, "7", noon, None), _line(2, None, "7", noon, "n/a"), _line(3, 1, " 7 ", dt.datetime(2024, 3, 2, 23, 59)),
            _line(4, 1, "7", dt.datetime(2024, 1, 9, 23, 59)), _line(5, 1, "7", dt.datetime(2024, 3, 3)), _line(6, 1, "7", None),
            _line(7, 1, None, noon), _line(8, 1, "seven", noon), _line(9, 1, "8", noon), _line(10, 1, "9", noon)]
    found = covered_lines(_cases(spark), spark.createDataFrame(rows, RECEIPT_LINES)).collect()
    assert {r.tin for r in found} == {"00000007"}
    assert sorted((r.receipt_id, str(r.adg_code), int(r.amount)) for r in found) == [
        (1, "56.1", 1), (1, "56.1", 1), (1, "56.1", 2), (2, "None", 1), (2, "None", 1), (3, "56.1", 1)]


def test_lines_are_shuffled_once_to_drop_copies_and_sum_days(spark, sf0001):
    lines = covered_lines(_cases(spark), Tables(spark, sf0001).receipt_lines)
    plan = plan_of(lines.groupBy("tin", "day_group", "adg_code", F.to_date("receipt_time")).agg(F.sum("amount")))
    # One shuffle of the lines, and two of the taxpayers' periods.
    assert plan.count("Arguments: hashpartitioning(") == 3
