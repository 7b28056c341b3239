"""Receipt-line reports compared with their reference SQL on the shared and the odd tables."""

import pytest

from taxlens.plans import sales
from tests.conftest import check_against_sql

CASES = [
    ("hourly_sales_slice", ["tin", "PRODUCT_GROUP", "RECEIPT_TIME_HOUR", "QANTITY_sum"]),
    ("category_share", ["tin", "adg_code", "amount", "share"]),
    ("filter_category_score", ["receipt_id", "line_no", "tin", "adg_code", "share"]),
    ("tag_windows", ["receipt_id", "line_no", "receipt_time", "in_baseline", "in_evaluation"]),
    ("weekly_series", ["tin", "product_group", "week_start", "QANTITY_sum", "amount_sum", "n_lines"]),
    ("sales_by_time_flag", ["tin", "grain", "TIME_FLAG", "amount_sum", "n_lines"]),
    ("entities_trading", ["tin", "TIME_FLAG", "n_lines", "amount_sum"]),
    ("sector_year_sales", ["tin", "sector", "amount_sum", "n_lines"]),
    ("sales_by_region_month", ["region", "month", "amount_sum", "n_sellers", "n_receipts"]),
    ("top_codes_per_region", ["region", "rank", "adg_code", "amount_sum"]),
    ("hour_of_day_profile", ["sector", "hour", "amount_sum", "share"]),
    ("arrival_lag_profile", ["sale_month", "bucket", "n_lines", "max_lag_hours"]),
    ("receipt_amount_checks", ["tin", "TIME_FLAG", "n_lines", "n_returns", "n_zero", "n_mismatch", "n_missing"]),
    ("payment_mix", ["tin", "TIME_FLAG", "cash_amount", "card_amount", "mixed_amount", "voucher_amount",
                     "other_amount", "total_amount", "n_receipts", "cash_share"]),
    ("cash_share_outliers", ["tin", "sector", "cash_share", "z", "pct_rank", "is_outlier"]),
    ("duplicate_deliveries", ["receipt_id", "line_no", "tin", "n_copies", "identical"]),
]


@pytest.mark.parametrize("name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(sales, name)(spark, data_dir)
    sql = getattr(sales, name.upper() + "_SQL")
    rows = check_against_sql(spark, data_dir, df, sql, columns)
    if which == "sf001":
        assert rows, "expected a non-empty result"


def test_approx_distinct_within_five_percent(spark, sf001):
    from tests.conftest import duck
    got = {(r["tin"], r["TIME_FLAG"]): r for r in sales.approx_distinct_operators(spark, sf001).collect()}
    want = duck(sf001).execute(f"SELECT * FROM ({sales.APPROX_DISTINCT_OPERATORS_SQL}) q").fetchall()
    assert len(got) == len(want)
    ok = 0
    for tin, tf, oins, receipts, n in want:
        g = got[(tin, tf)]
        assert g["n_lines"] == n
        assert (g["approx_oins"] >= 1) == (oins >= 1) and (g["approx_receipts"] >= 1) == (receipts >= 1)
        ok += abs(g["approx_oins"] - oins) <= 0.05 * oins and abs(g["approx_receipts"] - receipts) <= 0.05 * receipts
    assert ok >= 0.95 * len(want)


def test_approx_quantiles_are_amounts_within_rank_tolerance(spark, sf001):
    from tests.conftest import duck
    con = duck(sf001)
    for r in sales.approx_amount_quantiles(spark, sf001).collect():
        amounts = sorted(float(a) for (a,) in con.execute(
            "SELECT amount FROM (SELECT DISTINCT * FROM receipt_lines) WHERE product_group = ? AND amount IS NOT NULL",
            [r["product_group"]]).fetchall())
        n = len(amounts)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            v = float(v)
            assert v in amounts
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            assert lo - tol <= p * n <= hi + tol


def test_payment_mix_small_table(spark, tmp_path):
    """Hand-built lines: odd payment spellings, a NULL type, a repeated line, a return and a NULL amount."""
    import datetime as dt
    import decimal

    from taxlens.sources.tables import RECEIPT_LINES

    t = dt.datetime(2023, 5, 1, 10, 0)
    d = decimal.Decimal
    base = dict(crn="KKM1", oin="OP1", receipt_time=t, received_at=t, adg_code="2710.0", product_group="FUEL",
                quantity=d("1.000"), unit_price=d("1.00"))
    rows = [
        dict(receipt_id=1, line_no=1, tin="7", amount=d("10.00"), payment_type="cash"),
        dict(receipt_id=1, line_no=1, tin="7", amount=d("10.00"), payment_type="cash"),  # repeated delivery
        dict(receipt_id=1, line_no=2, tin=" 00000007", amount=d("5.00"), payment_type=" CASH "),
        dict(receipt_id=2, line_no=1, tin="00000007", amount=d("20.00"), payment_type="card"),
        dict(receipt_id=3, line_no=1, tin="00000007", amount=d("-5.00"), payment_type="card"),
        dict(receipt_id=4, line_no=1, tin="00000007", amount=d("3.00"), payment_type=None),
        dict(receipt_id=5, line_no=1, tin="00000007", amount=d("2.00"), payment_type="crypto"),
        dict(receipt_id=6, line_no=1, tin="00000007", amount=None, payment_type="cash"),
        dict(receipt_id=7, line_no=1, tin="00000002", amount=d("4.00"), payment_type="voucher"),
        dict(receipt_id=8, line_no=1, tin="00000002", amount=d("-4.00"), payment_type="mixed"),
        dict(receipt_id=9, line_no=1, tin="bad", amount=d("1.00"), payment_type="cash"),
    ]
    full = [{**base, **r} for r in rows]
    spark.createDataFrame(full, RECEIPT_LINES).write.parquet(str(tmp_path / "receipt_lines.parquet"))
    got = {r["tin"]: r for r in sales.payment_mix(spark, str(tmp_path)).collect()}
    assert set(got) == {"00000007", "00000002"}
    a = got["00000007"]
    assert (a["cash_amount"], a["card_amount"], a["other_amount"], a["total_amount"]) == (15, 15, 5, 35)
    assert a["n_receipts"] == 5
    assert abs(a["cash_share"] - 15 / 35) < 1e-12
    b = got["00000002"]
    assert (b["voucher_amount"], b["mixed_amount"], b["total_amount"]) == (4, -4, 0)
    assert b["cash_share"] is None


def test_payment_mix_keeps_narrow_sums_for_each_receipt(spark, sf001):
    steps = sales.payment_mix(spark, sf001)._jdf.queryExecution().optimizedPlan()
    sums = [line for line in steps.toString().splitlines() if "Aggregate [" in line and "sum(CASE WHEN" in line]
    assert len(sums) == 1 and sums[0].count("as bigint)") == sums[0].count("sum(CASE WHEN") == 5
