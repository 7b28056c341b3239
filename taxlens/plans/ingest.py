"""Ingest jobs: raw files into clean, deduplicated, partitioned tables with a quarantine.

Each job reads with an explicit schema, writes its clean table and its
quarantine, and returns what it wrote, read back. Reruns over the same
input replace the partitions they write (dynamic partition overwrite), so a
line is never stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import normalize_product_code, normalize_tin
from taxlens.operators.cleaning import latest_reports
from taxlens.plans.reports import registered_tins
from taxlens.plans.sqlparts import LATEST_REPORTS_CTE, code_sql, tin_sql
from taxlens.session import run_dir
from taxlens.sources.snapshots import partition_values, read_latest, read_partitions, write_next
from taxlens.sources.tables import TAX_REPORTS, Tables

RECEIPT_COLUMNS = ["receipt_id", "line_no", "tin", "crn", "oin", "receipt_time", "received_at", "sale_day",
                   "adg_code", "product_group", "quantity", "unit_price", "amount", "payment_type", "is_valid"]


def _write_partitioned(df: DataFrame, path: str, column: str, order: list[str]) -> str:
    """Write ``df`` as the next snapshot under ``path``, partitioned by ``column``, and return its folder.

    Range partitioning on (partition column, key) gives each task a narrow
    slice of partition values, so files stay few and large, and a very busy
    day is split across tasks instead of landing in one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_next(df.repartitionByRange(n, column, *order), path, [column], [column, *order])


def clean_receipt_lines(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated receipt lines with canonical tin and code, ``sale_day`` and ``is_valid``.

    Repeated deliveries of a line are exact copies, so a distinct over all
    columns keeps one row per ``(receipt_id, line_no)``. Because every
    column is a grouping column, filters on the derived columns (such as
    ``is_valid``) are pushed below the deduplication by the optimizer.
    """
    lines = raw.distinct()
    out = lines.withColumns({
        "tin": normalize_tin("tin"),
        "adg_code": normalize_product_code("adg_code"),
        "sale_day": F.to_date("receipt_time"),
    })
    valid = (F.col("tin").isNotNull() & F.col("adg_code").isNotNull() & F.col("quantity").isNotNull()
             & F.col("amount").isNotNull())
    return out.withColumn("is_valid", valid).select(*RECEIPT_COLUMNS)


def ingest_receipt_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load receipt lines into ``<out>/clean`` (valid rows, by ``sale_day``) and ``<out>/quarantine`` (by month).

    Each output is its own plan: the validity filter runs before the
    deduplication shuffle, so the clean table shuffles only valid lines and
    the quarantine only the few invalid ones, with no intermediate copy of
    the whole table. Both folders hold numbered snapshots, the latest of which
    counts. Returns both written tables, read back.
    """
    out = out or run_dir(spark, "receipt_lines")
    clean = clean_receipt_lines(Tables(spark, data_dir).receipt_lines)
    good_path = _write_partitioned(clean.where("is_valid"), f"{out}/clean", "sale_day", ["receipt_id", "line_no"])
    # Quarantined lines are a small share of all lines: monthly partitions
    # keep their files few while still letting readers prune by period.
    bad = clean.where("NOT is_valid").withColumn("sale_month", F.trunc("sale_day", "month"))
    bad_path = _write_partitioned(bad, f"{out}/quarantine", "sale_month", ["sale_day", "receipt_id", "line_no"])
    good_back = spark.read.schema(clean.schema).parquet(good_path)
    bad_back = spark.read.schema(bad.schema).parquet(bad_path)
    return good_back.select(*RECEIPT_COLUMNS).unionByName(bad_back.select(*RECEIPT_COLUMNS))


INGEST_RECEIPT_LINES_SQL = f"""
SELECT receipt_id, line_no, {tin_sql('tin')} AS tin, crn, oin, receipt_time, received_at,
       CAST(receipt_time AS DATE) AS sale_day, {code_sql('adg_code')} AS adg_code, product_group, quantity,
       unit_price, amount, payment_type,
       {tin_sql('tin')} IS NOT NULL AND {code_sql('adg_code')} IS NOT NULL AND quantity IS NOT NULL
         AND amount IS NOT NULL AS is_valid
FROM (SELECT DISTINCT * FROM receipt_lines)
"""

INVOICE_COLUMNS = ["invoice_id", "buyer_tin", "supplier_tin", "invoice_date", "issued_at", "doc_type", "status",
                   "net_amount", "vat_amount", "currency", "supplier_registered"]


def ingest_purchase_invoices(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load invoices with canonical buyer and supplier numbers and a supplier registration flag.

    The table is written partitioned by invoice month. The registry lookup
    is a left join on the supplier number against distinct registry tins;
    AQE broadcasts that side when its measured size allows.
    """
    out = out or run_dir(spark, "purchase_invoices")
    t = Tables(spark, data_dir)
    inv = t.purchase_invoices.withColumns({"buyer_tin": normalize_tin("buyer_tin"),
                                           "supplier_tin": normalize_tin("supplier_tin")})
    reg = registered_tins(spark, data_dir).select(F.col("tin").alias("supplier_tin"), F.lit(True).alias("_reg"))
    flagged = (inv.join(reg, "supplier_tin", "left")
               .withColumn("supplier_registered",
                           F.when(F.col("supplier_tin").isNotNull(), F.coalesce(F.col("_reg"), F.lit(False))))
               .withColumn("invoice_month", F.trunc("invoice_date", "month"))
               .select(*INVOICE_COLUMNS, "invoice_month"))
    path = _write_partitioned(flagged, out, "invoice_month", ["invoice_id"])
    return spark.read.schema(flagged.schema).parquet(path).select(*INVOICE_COLUMNS)


INGEST_PURCHASE_INVOICES_SQL = f"""
WITH reg AS (SELECT DISTINCT {tin_sql('tin')} AS tin FROM taxpayer_registry WHERE {tin_sql('tin')} IS NOT NULL)
SELECT invoice_id, {tin_sql('buyer_tin')} AS buyer_tin, {tin_sql('supplier_tin')} AS supplier_tin, invoice_date,
       issued_at, doc_type, status, net_amount, vat_amount, currency,
       CASE WHEN {tin_sql('supplier_tin')} IS NOT NULL THEN reg.tin IS NOT NULL END AS supplier_registered
FROM purchase_invoices LEFT JOIN reg ON reg.tin = {tin_sql('supplier_tin')}
"""

LATEST_COLUMNS = ["tin", "period_month", "report_id", "revision", "submitted_at", "n_employees", "revenue", "cost",
                  "var1", "var2", "var3", "n_revisions"]
REPORT_STORE_SCHEMA = T.StructType([f if f.name != "tin" else T.StructField("tin", T.StringType())
                                    for f in TAX_REPORTS.fields])


def merge_report_batch(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw reports into the keyed table under ``root`` and return the latest table.

    ``<root>/history`` keeps every valid report ever merged (one row per
    ``report_id``, tins canonical); ``<root>/latest`` is derived from it, one
    row per ``(tin, period_month)``, and ``<root>/quarantine`` collects each
    distinct row with an invalid tin once. Because the latest table is a function of the set
    of reports seen, batch order and repeated batches do not change it. Both
    tables are kept by month, and only the batch's months are read and written.
    """
    norm = batch.withColumn("tin", normalize_tin("tin"))
    bad = batch.where(normalize_tin("tin").isNull())
    held = read_latest(spark, f"{root}/quarantine", batch.schema)
    write_next((bad if held is None else held.unionByName(bad)).distinct(), f"{root}/quarantine")
    seen = norm.where(F.col("tin").isNotNull())
    months = partition_values(seen, "period_month")
    old = read_partitions(spark, f"{root}/history", REPORT_STORE_SCHEMA, "period_month", months)
    merged = old.unionByName(seen).dropDuplicates(["report_id", "period_month"])
    _write_partitioned(merged, f"{root}/history", "period_month", ["tin"])
    history = read_partitions(spark, f"{root}/history", REPORT_STORE_SCHEMA, "period_month", months)
    latest = latest_reports(history, with_revision_count=True).select(*LATEST_COLUMNS)
    _write_partitioned(latest, f"{root}/latest", "period_month", ["tin"])
    return read_partitions(spark, f"{root}/latest", latest.schema, "period_month")


def load_latest_tax_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the monthly reports so each taxpayer and month keeps only its latest revision."""
    root = root or run_dir(spark, "tax_reports")
    return merge_report_batch(spark, root, Tables(spark, data_dir).tax_reports)


LOAD_LATEST_TAX_REPORTS_SQL = f"""
WITH {LATEST_REPORTS_CTE},
nr AS (SELECT {tin_sql('tin')} AS tin, period_month, count(DISTINCT revision) AS n FROM tax_reports
       WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL)
SELECT latest.tin, latest.period_month, report_id, revision, submitted_at, n_employees, revenue, cost, var1, var2, var3,
       CAST(nr.n AS INTEGER) AS n_revisions
FROM latest JOIN nr USING (tin, period_month)
"""
