"""Supplier reporting from two streams that are stopped and restarted. All invoices and reports are made up."""

import datetime as dt

from taxlens.sources.tables import PURCHASE_INVOICES, TAX_REPORTS
from taxlens.streaming.supplier_reports import reporting_statuses, supplier_reporting, take_invoices, take_reports


def day(month: int, d: int) -> dt.datetime:
    return dt.datetime(2023, month, d)


def invoices(spark, rows):
    """Rows of id, supplier, invoice date and status."""
    return spark.createDataFrame([(i, "1", s, at.date(), at, "invoice", status, None, None, None) for i, s, at, status in rows], PURCHASE_INVOICES)


def reports(spark, rows):
    """Rows of taxpayer, reported month and time of submission."""
    return spark.createDataFrame([(i, tin, day(m, 1).date(), 0, at, *[None] * 6) for i, (tin, m, at) in enumerate(rows)], TAX_REPORTS)


PARTS = [
    (invoices, [(1, "7", day(1, 5), "issued"), (2, "8", day(1, 9), "issued"), (3, " 9", day(1, 31), None), (4, "8", day(1, 9), "cancelled"), (5, "x", day(1, 9), "issued")]),
    (reports, [("7", 1, day(2, 20) + dt.timedelta(hours=23)), ("9", 2, day(2, 20))]),
    (reports, [("8", 1, day(2, 21)), ("7", 1, day(3, 1))]),
    (invoices, [(6, "9", day(3, 21), "cancelled"), (7, "9", day(3, 1), "issued")]),
]


def test_statuses_follow_both_streams(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("invoices", "reports", "table", "checkpoint")]
    seen = []
    for make, rows in PARTS:
        for kind, empty in ((invoices, folders[0]), (reports, folders[1])):
            kind(spark, rows if kind is make else []).coalesce(1).write.mode("append").parquet(empty)
        seen.append({r.invoice_id: r.report_status for r in supplier_reporting(spark, *folders).collect()})
    assert seen == [{1: "open", 2: "open", 3: "open"}, {1: "in_time", 2: "open", 3: "open"},
                    {1: "in_time", 2: "late", 3: "missing"}, {1: "in_time", 2: "late", 3: "missing", 7: "open"}]
    last = {r.invoice_id: r for r in reporting_statuses(spark, folders[2]).collect()}
    assert last[1].reported_at == day(2, 20) + dt.timedelta(hours=23) and last[3].supplier_tin == "00000009" and last[3].reported_at is None
    # A report for a month that was called missing makes it late.
    reports(spark, [("9", 1, day(4, 2))]).write.mode("append").parquet(folders[1])
    final = {r.invoice_id: r.report_status for r in supplier_reporting(spark, *folders).collect()}
    assert final == {1: "in_time", 2: "late", 3: "late", 7: "open"}
    # The other stream first, file by file, gives the same.
    other = str(tmp_path / "other"), str(tmp_path / "other_checkpoint")
    take_reports(spark, folders[1], *other, files_per_batch=1)
    take_invoices(spark, folders[0], *other, files_per_batch=2)
    assert {r.invoice_id: r.report_status for r in reporting_statuses(spark, other[0]).collect()} == final
