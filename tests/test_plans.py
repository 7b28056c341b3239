"""Physical plans: filters reach the scan, unused columns are not read, nothing runs in Python."""

import contextlib
import io

import pytest

from taxlens.plans import clustering, features, reports, sales, timeseries


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [sales.hourly_sales_slice, sales.category_share, sales.weekly_series, sales.sales_by_region_month,
        sales.top_codes_per_region, features.revenue_features, features.build_feature_table,
        timeseries.seasonal_baseline, timeseries.run_time_series, reports.unregistered_supplier_share,
        clustering.peer_deviation]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_range_reaches_the_scan(spark, sf0001):
    plan = plan_of(sales.hourly_sales_slice(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(receipt_time" in p and "LessThan(receipt_time" in p for p in pushed)


def test_feature_table_of_one_year_reads_that_year(spark, sf0001):
    plan = plan_of(features.feature_table(spark, sf0001, year="2023"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    for column in ("receipt_time", "period_month", "invoice_date"):
        assert any(f"GreaterThanOrEqual({column}" in p and f"LessThan({column}" in p for p in pushed), column


def test_feature_table_of_one_year_equals_that_year_of_all(spark, sf0001):
    columns = ["tin", "A41", "EMPLOYEE_CHANGE", "OIN_COUNT", "supplier_COUNT_mean"]
    one, every = (features.feature_table(spark, sf0001, metrics=True, year=y).where("TIME_FLAG = '2023'").select(columns).collect()
                  for y in ("2023", None))
    assert one and sorted(map(str, one)) == sorted(map(str, every))


def test_only_needed_columns_are_read(spark, sf0001):
    plan = plan_of(sales.weekly_series(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("payment_type" not in s and "unit_price" not in s and "crn" not in s for s in schemas)


def test_line_dedup_is_a_hash_aggregate(spark, sf0001):
    plan = plan_of(sales.weekly_series(spark, sf0001))
    assert "SortAggregate" not in plan
