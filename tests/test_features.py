"""Feature jobs compared with their reference SQL, plus the small cases of their definitions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxlens.operators import features as feat
from taxlens.plans import features
from tests.conftest import check_against_sql

CASES = [
    ("revenue_features", ["tin", "TIME_FLAG", "A41", "cost", "n_months"]),
    ("employee_features", ["tin", "TIME_FLAG", "AVG_N_EMPLOYEES", "EMPLOYEE_CHANGE"]),
    ("metric_features", ["tin", "TIME_FLAG", "var1", "var1_std", "var2", "var2_std", "var3", "var3_std"]),
    ("invoice_supplier_features", ["tin", "TIME_FLAG", "supplier_COUNT_mean", "supplier_COUNT_std", "n_months"]),
    ("count_features", ["tin", "TIME_FLAG", "OIN_COUNT", "CRN_COUNT", "n_receipts"]),
    ("entity_attributes", ["tin", "sector", "level1", "TURNOVERTAXREPORT_ACTIVITY_CODE", "REGION_CODE", "CITY_CODE"]),
    ("productivity_profitability", ["tin", "TIME_FLAG", "productivity", "profitability"]),
    ("build_feature_table", features.FEATURE_TABLE_COLUMNS),
]


@pytest.mark.parametrize("name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(features, name)(spark, data_dir)
    rows = check_against_sql(spark, data_dir, df, getattr(features, name.upper() + "_SQL"), columns)
    if which == "sf001":
        assert rows


def test_employee_change_needs_adjacent_year(spark):
    rows = [("00000001", "2021-01-01", 2), ("00000001", "2021-02-01", 4), ("00000001", "2022-01-01", 6),
            ("00000001", "2024-01-01", 9)]
    df = spark.createDataFrame(rows, "tin string, period_month string, n_employees long").withColumn(
        "period_month", F.to_date("period_month"))
    got = {r["TIME_FLAG"]: (r["AVG_N_EMPLOYEES"], r["EMPLOYEE_CHANGE"])
           for r in feat.employee_features(df).collect()}
    assert got == {"2021": (3.0, None), "2022": (6.0, 3.0), "2024": (9.0, None)}


def test_supplier_counts_mean_and_std(spark):
    rows = [("1", "a", "2023-01-05"), ("1", "a", "2023-01-06"), ("1", "b", "2023-01-07"),
            ("1", "a", "2023-02-01"), ("1", "b", "2023-02-02"), ("1", "c", "2023-02-03"), ("1", "d", "2023-02-04")]
    df = spark.createDataFrame(rows, "buyer_tin string, supplier_tin string, invoice_date string").withColumn(
        "invoice_date", F.to_date("invoice_date"))
    r = feat.invoice_supplier_features(df).collect()[0]
    assert r["supplier_COUNT_mean"] == 3.0 and abs(r["supplier_COUNT_std"] - 1.414214) < 1e-6


def test_unknown_group_switch_raises(spark, sf001):
    df = spark.createDataFrame([("1", "2023", 1.0)], "tin string, TIME_FLAG string, A41 double")
    with pytest.raises(ValueError):
        feat.select_feature_groups(df, {"no_such_group": True})


def test_select_feature_groups_quotes_dotted_codes(spark, sf001):
    df = features.select_feature_groups(spark, sf001, {"employee_columns": False})
    assert "2402.0" in df.columns and "AVG_N_EMPLOYEES" not in df.columns
    assert df.where(F.col("`2402.0`") > 0).count() > 0


def test_product_shares_are_zero_without_receipts(spark):
    shares = spark.createDataFrame([("00000001", "2023", 0.25)], ["tin", "TIME_FLAG", "56.1"])
    reports = spark.createDataFrame([(t, dt.date(2023, 1, 1), Decimal("10.00"), Decimal("4.00"), 2) for t in ("00000001", "00000002")],
                                    "tin string, period_month date, revenue decimal(18,2), cost decimal(18,2), n_employees long")
    table = feat.build_features(reports, None, None, None, product_shares=shares)
    assert {r["tin"]: r["56.1"] for r in table.collect()} == {"00000001": 0.25, "00000002": 0.0}
