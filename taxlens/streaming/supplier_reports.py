"""Whether each invoice's supplier reported the month in time, as invoices and reports stream in.

Two streams feed two keyed tables: the invoices, and for each supplier and month
the time of its first report. A status depends on both and on how far time has
come, so it is worked out when the tables are read. Whichever stream is ahead,
and wherever they were stopped, the same rows give the same statuses, and a late
report corrects those of all its invoices at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import normalize_tin
from taxlens.sources.tables import PURCHASE_INVOICES, TAX_REPORTS
from taxlens.streaming.changelog import change_writer, read_latest_rows, use_rocksdb_state

# Reports are due before this day of the following month.
DUE_DAY = 21

INVOICE_KEY, REPORT_KEY = ["invoice_id"], ["supplier_tin", "month"]
INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("supplier_tin", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("net_amount", T.DecimalType(16, 2)), T.StructField("status", T.StringType()), T.StructField("seen_at", T.TimestampNTZType()),
])
REPORTS = T.StructType([
    T.StructField("supplier_tin", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("reported_at", T.TimestampNTZType()), T.StructField("seen_at", T.TimestampNTZType()),
])


def _stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)


def _run(rows: DataFrame, table_dir: str, key: list[str], schema: T.StructType, checkpoint_dir: str) -> None:
    (rows.writeStream.outputMode("update").foreachBatch(change_writer(table_dir, key, schema))
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())


def take_invoices(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Add every invoice file available now. Cancelled invoices stay in the table, as they too tell the time."""
    rows = _stream(spark, source_dir, PURCHASE_INVOICES, files_per_batch).select(
        "invoice_id", normalize_tin("supplier_tin").alias("supplier_tin"), F.trunc("invoice_date", "month").alias("month"), "net_amount", "status",
        F.col("issued_at").alias("seen_at"))
    _run(rows, f"{table_dir}/invoices", INVOICE_KEY, INVOICES, f"{checkpoint_dir}/invoices")


def take_reports(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Add every report file available now. The state holds two times for each taxpayer and month."""
    use_rocksdb_state(spark)
    rows = (_stream(spark, source_dir, TAX_REPORTS, files_per_batch)
            .groupBy(normalize_tin("tin").alias("supplier_tin"), F.trunc("period_month", "month").alias("month"))
            .agg(F.min("submitted_at").alias("reported_at"), F.max("submitted_at").alias("seen_at")))
    _run(rows, f"{table_dir}/reports", REPORT_KEY, REPORTS, f"{checkpoint_dir}/reports")


def reporting_statuses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each valid invoice with its supplier's first report of the month and one of in_time, late, missing and open.

    Without a report a month is `open` until any invoice or report reaches the
    day on which reports are due, and `missing` from then on.
    """
    invoices = read_latest_rows(spark, f"{table_dir}/invoices", INVOICE_KEY, INVOICES)
    reports = read_latest_rows(spark, f"{table_dir}/reports", REPORT_KEY, REPORTS)
    now = invoices.select("seen_at").unionByName(reports.select("seen_at")).agg(F.max("seen_at")).first()[0]
    due = F.date_add(F.add_months("month", 1), DUE_DAY - 1).cast("timestamp_ntz")
    status = (F.when(F.col("reported_at") < due, "in_time").when(F.col("reported_at").isNotNull(), "late")
              .when(F.lit(now).cast("timestamp_ntz") >= due, "missing").otherwise("open"))
    kept = invoices.where("supplier_tin IS NOT NULL AND status IS DISTINCT FROM 'cancelled'")
    return (kept.join(reports.select(*REPORT_KEY, "reported_at"), REPORT_KEY, "left")
            .select("invoice_id", "supplier_tin", "month", "net_amount", "reported_at", status.alias("report_status")))


def supplier_reporting(spark: SparkSession, invoice_dir: str, report_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every invoice and report file available now and return the status of all invoices so far."""
    take_invoices(spark, invoice_dir, table_dir, checkpoint_dir, files_per_batch)
    take_reports(spark, report_dir, table_dir, checkpoint_dir, files_per_batch)
    return reporting_statuses(spark, table_dir)
