"""Report and data-quality jobs compared with their reference SQL."""

import pytest

from taxlens.plans import quality, reports
from tests.conftest import check_against_sql

CASES = [
    (reports, "filing_delays", ["tin", "TIME_FLAG", "n_months", "mean_delay", "max_delay"]),
    (reports, "monthly_purchases", ["tin", "month", "net_sum", "vat_sum", "n_invoices", "n_suppliers"]),
    (reports, "unregistered_supplier_share",
     ["tin", "TIME_FLAG", "total_net", "unregistered_net", "share", "n_unregistered"]),
    (reports, "reported_vs_receipt_revenue", ["tin", "month", "reported", "receipts_amount", "gap", "ratio"]),
    (reports, "audit_rate_by_sector", ["sector", "time_flag", "n_audits", "n_fraud", "n_pending", "fraud_rate"]),
    (reports, "invoice_chain_gaps",
     ["tin", "month", "declared_purchases", "n_buyers", "reported_revenue", "gap", "over_declared"]),
    (reports, "amended_report_rate", ["tin", "TIME_FLAG", "n_months", "n_amended", "amended_share", "revenue_change"]),
    (reports, "missing_reports", ["tin", "month", "n_lines", "receipts_amount", "last_filed_month"]),
    (quality, "normalize_tin_values", ["raw_tin", "tin", "n_rows"]),
    (quality, "normalize_product_codes", ["raw_code", "adg_code", "in_catalog", "n_rows"]),
    (quality, "validation_summary", ["table_name", "check", "n_failed", "n_rows"]),
]


@pytest.mark.parametrize("mod,name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, mod, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(mod, name)(spark, data_dir)
    rows = check_against_sql(spark, data_dir, df, getattr(mod, name.upper() + "_SQL"), columns)
    if which == "sf001":
        assert rows


def test_missing_reports_small_tables(spark, tmp_path):
    """Hand-built sales and reports: unpadded ids, an amended month, a taxpayer that never filed."""
    import datetime as dt
    import decimal

    from taxlens.sources.tables import RECEIPT_LINES, TAX_REPORTS

    d = decimal.Decimal

    def line(rid, tin, day, amount):
        t = dt.datetime.fromisoformat(day)
        return (rid, 1, tin, "KKM1", "OP1", t, t, "2710.0", "FUEL", d("1.000"), d("1.00"), amount, "cash")

    lines = [line(1, "7", "2023-01-05 10:00", d("10.00")), line(2, "00000007", "2023-02-10 11:00", d("4.00")),
             line(3, "00000007", "2023-02-11 11:00", None), line(4, " 7", "2023-03-01 09:00", d("1.00")),
             line(5, "00000007", "2023-04-30 23:59", d("2.50")), line(6, "00000002", "2023-05-02 08:00", d("3.00")),
             line(7, "x7", "2023-06-02 08:00", d("3.00"))]
    t0 = dt.datetime(2023, 6, 1)
    filed = [(1, "7", dt.date(2023, 1, 1), 1, t0, 3, d("10.00"), d("5.00"), None, None, None),
               (2, "00000007", dt.date(2023, 3, 1), 1, t0, 3, d("1.00"), d("1.00"), None, None, None),
               (3, "00000007", dt.date(2023, 3, 1), 2, t0, 3, d("2.00"), d("1.00"), None, None, None),
               (4, "00000009", dt.date(2023, 2, 1), 1, t0, 1, d("0.00"), d("0.00"), None, None, None)]
    spark.createDataFrame(lines, RECEIPT_LINES).write.parquet(str(tmp_path / "receipt_lines.parquet"))
    spark.createDataFrame(filed, TAX_REPORTS).write.parquet(str(tmp_path / "tax_reports.parquet"))
    got = sorted((r["tin"], str(r["month"]), r["n_lines"], r["receipts_amount"], str(r["last_filed_month"]))
                 for r in reports.missing_reports(spark, str(tmp_path)).collect())
    assert got == [("00000002", "2023-05-01", 1, d("3.00"), "None"),
                   ("00000007", "2023-02-01", 2, d("4.00"), "2023-01-01"),
                   ("00000007", "2023-04-01", 1, d("2.50"), "2023-03-01")]
