"""Ingest jobs: SQL agreement, rerun idempotence and order-independent report merging."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import normalize_product_code, normalize_tin
from taxlens.plans import ingest
from taxlens.sources.snapshots import read_latest
from taxlens.sources.tables import RECEIPT_LINES, Tables
from tests.conftest import check_against_sql, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["ingest_receipt_lines", "ingest_purchase_invoices", "load_latest_tax_reports"])
def test_matches_sql(spark, request, which, name, tmp_path):
    data_dir = request.getfixturevalue(which)
    df = getattr(ingest, name)(spark, data_dir, str(tmp_path / "t"))
    rows = check_against_sql(spark, data_dir, df, getattr(ingest, name.upper() + "_SQL"))
    if which == "sf001":
        assert rows


def test_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "r")
    first = ingest.ingest_receipt_lines(spark, sf001, out).count()
    second = ingest.ingest_receipt_lines(spark, sf001, out).count()
    assert first == second
    clean = read_latest(spark, f"{out}/clean", T.StructType.fromDDL("is_valid boolean"))
    assert clean.where(~F.col("is_valid")).count() == 0


def test_invoice_rerun_replaces(spark, sf0001, tmp_path):
    first, second = (ingest.ingest_purchase_invoices(spark, sf0001, str(tmp_path / "i")).count() for _ in range(2))
    assert first == second > 0


def test_corrected_line_leaves_the_quarantine(spark, tmp_path):
    t = dt.datetime(2024, 1, 1, 10)
    for i, tin in enumerate(["not a tin", "7"]):
        line = (1, 1, tin, "K", "O", t, t, "2710.0", "FUEL", Decimal(1), Decimal(1), Decimal(1), "cash")
        spark.createDataFrame([line], RECEIPT_LINES).write.parquet(str(tmp_path / f"{i}" / "receipt_lines.parquet"))
        got = ingest.ingest_receipt_lines(spark, str(tmp_path / f"{i}"), str(tmp_path / "out")).collect()
        assert [(r.tin, r.is_valid) for r in got] == [("00000007", True) if i else (None, False)]


def test_report_batches_in_any_order(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).tax_reports
    a, b, c = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    ingest.merge_report_batch(spark, str(tmp_path / "x"), c)
    ingest.merge_report_batch(spark, str(tmp_path / "x"), a)
    ingest.merge_report_batch(spark, str(tmp_path / "x"), a)  # a repeated batch
    got = ingest.merge_report_batch(spark, str(tmp_path / "x"), b)
    once = ingest.merge_report_batch(spark, str(tmp_path / "y"), raw)
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(once), key=str)
    held, bad = (read_latest(spark, str(tmp_path / d / "quarantine"), raw.schema) for d in "xy")
    assert held.count() == bad.count() == raw.where(normalize_tin("tin").isNull()).distinct().count()


def test_a_months_batch_writes_that_month_only(spark, sf0001, tmp_path):
    raw, root = Tables(spark, sf0001).tax_reports, str(tmp_path / "t")
    before = ingest.merge_report_batch(spark, root, raw).count()
    month = raw.where("period_month = DATE'2023-05-01'")
    after = ingest.merge_report_batch(spark, root, month.withColumn("report_id", F.col("report_id") + 10**9).withColumn("revision", F.lit(9)))
    assert after.count() == before
    assert {r.period_month for r in after.where("revision = 9").collect()} == {dt.date(2023, 5, 1)}
    for table in ("history", "latest"):
        assert [p.name for p in (tmp_path / "t" / table / "v=1").glob("*=*")] == ["period_month=2023-05-01"]


def test_numbers_and_codes_take_one_pattern_each(spark):
    texts = spark.createDataFrame([(" 2710",), ("056.100 ",), ("-.50",), ("+7.",), ("-0.0",), ("27 10",), ("1.2.3",), ("",), (None,)], "t string")
    clean = texts.select(normalize_product_code("t").alias("code"), normalize_tin("t").alias("tin"))
    assert [r["code"] for r in clean.collect()] == ["2710.0", "56.1", "-0.5", "7.0", "0.0", None, None, None, None]
    steps = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in steps and steps.count("RLIKE") == 2
