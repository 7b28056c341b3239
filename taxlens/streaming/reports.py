"""Streaming upsert of monthly tax reports: the latest revision per taxpayer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import normalize_tin
from taxlens.sources.tables import TAX_REPORTS
from taxlens.streaming.changelog import change_writer, read_latest_rows, use_rocksdb_state

KEY = ["tin", "period_month"]
PAYLOAD = ["report_id", "revision", "submitted_at", "revenue", "cost", "n_employees"]
LATEST_SCHEMA = T.StructType([
    T.StructField("tin", T.StringType()), T.StructField("period_month", T.DateType()),
    T.StructField("report_id", T.LongType()), T.StructField("revision", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)), T.StructField("n_employees", T.LongType()),
])


def latest_by_key(reports: DataFrame) -> DataFrame:
    """Per (tin, month): the report with the highest revision, then latest submission, then smallest id.

    A maximum is order-independent and idempotent, so late arrivals of lower
    revisions and replays of seen reports never change the winner.
    """
    r = reports.withColumn("tin", normalize_tin("tin")).where(F.col("tin").isNotNull())
    order = F.struct(F.col("revision"), F.col("submitted_at"), (-F.col("report_id")).alias("neg_id"))
    return (r.groupBy(*KEY).agg(F.max_by(F.struct(*PAYLOAD), order).alias("r"))
            .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in PAYLOAD]))


def latest_reports_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Upsert every report file available now into the keyed table and return the table."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(TAX_REPORTS)
    src = (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)
    q = (latest_by_key(src).writeStream.outputMode("update").foreachBatch(change_writer(table_dir, KEY, LATEST_SCHEMA))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_latest_rows(spark, table_dir, KEY, LATEST_SCHEMA)
