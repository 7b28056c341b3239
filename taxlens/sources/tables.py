"""Explicit schemas of the raw tables and a typed reader.

Every reader passes its schema, so Spark never infers types or scans files to
guess them, and a file whose columns drifted fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("tin", T.StringType()),
    T.StructField("crn", T.StringType()),
    T.StructField("oin", T.StringType()),
    T.StructField("receipt_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("adg_code", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("quantity", T.DecimalType(14, 3)),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("payment_type", T.StringType()),
])

PURCHASE_INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("buyer_tin", T.StringType()),
    T.StructField("supplier_tin", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("net_amount", T.DecimalType(16, 2)),
    T.StructField("vat_amount", T.DecimalType(16, 2)),
    T.StructField("currency", T.StringType()),
])

TAX_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("tin", T.StringType()),
    T.StructField("period_month", T.DateType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("n_employees", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("var1", T.DoubleType()),
    T.StructField("var2", T.DoubleType()),
    T.StructField("var3", T.DoubleType()),
])

TAXPAYER_REGISTRY = T.StructType([
    T.StructField("tin", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("legal_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("activity_code", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

AUDIT_OUTCOMES = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("tin", T.StringType()),
    T.StructField("time_flag", T.StringType()),
    T.StructField("audit_type", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("is_fraud", T.ByteType()),
    T.StructField("assessed_amount", T.DecimalType(18, 2)),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("models_name", T.StringType()),
    T.StructField("target", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("input_json", T.StringType()),
    T.StructField("added_by_user", T.StringType()),
    T.StructField("usergroup_id", T.StringType()),
])

PRODUCT_CODES = T.StructType([
    T.StructField("adg_code", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("vat_rate", T.DoubleType()),
    T.StructField("excise", T.BooleanType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "purchase_invoices": PURCHASE_INVOICES,
    "tax_reports": TAX_REPORTS,
    "taxpayer_registry": TAXPAYER_REGISTRY,
    "audit_outcomes": AUDIT_OUTCOMES,
    "run_requests": RUN_REQUESTS,
    "product_codes": PRODUCT_CODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its explicit schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    ``Tables(spark, path).receipt_lines`` returns a fresh, unevaluated
    DataFrame each time, so Catalyst prunes and pushes down per query.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
