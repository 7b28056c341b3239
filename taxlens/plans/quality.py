"""Data-quality jobs: spelling maps for ids and codes, and per-table ingest check counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import is_number_text, is_valid_tin, normalize_product_code, normalize_tin
from taxlens.plans.sqlparts import code_sql, tin_sql
from taxlens.sources.tables import Tables

# Every raw column holding a taxpayer number, as (table, column).
TIN_COLUMNS = [("receipt_lines", "tin"), ("purchase_invoices", "buyer_tin"), ("purchase_invoices", "supplier_tin"),
               ("tax_reports", "tin"), ("taxpayer_registry", "tin"), ("audit_outcomes", "tin")]


def normalize_tin_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw taxpayer-number spelling, its canonical form and how many rows hold it.

    Each column is counted per spelling before the union, so the final
    aggregation sees at most one row per spelling per column.
    """
    t = Tables(spark, data_dir)
    parts = [getattr(t, table).where(F.col(col).isNotNull())
             .groupBy(F.col(col).alias("raw_tin")).agg(F.count("*").alias("n"))
             for table, col in TIN_COLUMNS]
    allv = reduce(DataFrame.unionByName, parts)
    return (allv.groupBy("raw_tin").agg(F.sum("n").alias("n_rows"))
            .select("raw_tin", normalize_tin("raw_tin").alias("tin"), "n_rows"))


NORMALIZE_TIN_VALUES_SQL = f"""
WITH v AS (
  SELECT tin AS raw_tin FROM receipt_lines UNION ALL SELECT buyer_tin FROM purchase_invoices
  UNION ALL SELECT supplier_tin FROM purchase_invoices UNION ALL SELECT tin FROM tax_reports
  UNION ALL SELECT tin FROM taxpayer_registry UNION ALL SELECT tin FROM audit_outcomes)
SELECT raw_tin, {tin_sql('raw_tin')} AS tin, count(*) AS n_rows FROM v WHERE raw_tin IS NOT NULL GROUP BY ALL
"""


def normalize_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw product-code spelling, its canonical text and whether the catalogue lists it.

    Codes are compared as numbers: the catalogue may write ``0702.0`` for ``702.0``.

    The catalogue is a short list; the planner broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles both sides otherwise, so a larger catalogue still joins.
    """
    t = Tables(spark, data_dir)
    raw = (t.receipt_lines.where(F.col("adg_code").isNotNull())
           .groupBy(F.col("adg_code").alias("raw_code")).agg(F.count("*").alias("n_rows"))
           .withColumn("adg_code", normalize_product_code("raw_code")))
    cat = t.product_codes.select(normalize_product_code("adg_code").alias("adg_code"), F.lit(True).alias("listed")).distinct()
    return (raw.join(cat, "adg_code", "left")
            .select("raw_code", "adg_code", F.coalesce(F.col("listed"), F.lit(False)).alias("in_catalog"), "n_rows"))


NORMALIZE_PRODUCT_CODES_SQL = f"""
WITH r AS (SELECT adg_code AS raw_code, {code_sql('adg_code')} AS code, count(*) AS n_rows
           FROM receipt_lines WHERE adg_code IS NOT NULL GROUP BY ALL)
SELECT raw_code, code AS adg_code, code IS NOT NULL AND code IN (SELECT {code_sql('adg_code')} FROM product_codes) AS in_catalog, n_rows
FROM r
"""


def _dup_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (NULLs compare equal), and all rows.

    The per-row-content counts sum to the table's row count, so one grouped
    pass gives both numbers.
    """
    return (df.groupBy(*df.columns).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"),
                 F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows")))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each ingest check per raw table, with the table's row count."""
    t = Tables(spark, data_dir)

    def checks(table: str, df: DataFrame, exprs: dict) -> DataFrame:
        agg = df.agg(F.count("*").alias("n_rows"), *[F.count_if(e).alias(k) for k, e in exprs.items()])
        return agg.select(F.lit(table).alias("table_name"), "n_rows",
                          F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("n_failed"))
                                              for k in exprs])).alias("c"))

    bad_tin = lambda c: ~F.coalesce(is_valid_tin(c), F.lit(False))
    parts = [
        checks("receipt_lines", t.receipt_lines, {
            "bad_tin": bad_tin("tin"),
            "bad_code": ~F.coalesce(is_number_text("adg_code"), F.lit(False)),
            "null_quantity": F.col("quantity").isNull(), "null_amount": F.col("amount").isNull()}),
        checks("purchase_invoices", t.purchase_invoices, {
            "bad_tin": bad_tin("buyer_tin"),
            "bad_supplier_tin": F.col("supplier_tin").isNotNull() & bad_tin("supplier_tin")}),
        checks("tax_reports", t.tax_reports, {"bad_tin": bad_tin("tin")}),
        checks("taxpayer_registry", t.taxpayer_registry, {"bad_tin": bad_tin("tin")}),
        checks("audit_outcomes", t.audit_outcomes, {"bad_tin": bad_tin("tin")}),
    ]
    rows = reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("c.check").alias("check"), F.col("c.n_failed").alias("n_failed"), "n_rows")
    dups = []
    for table in ("receipt_lines", "taxpayer_registry"):
        dups.append(_dup_rows(getattr(t, table)).select(
            F.lit(table).alias("table_name"), F.lit("duplicate_row").alias("check"), F.col("n").alias("n_failed"),
            "n_rows"))
    return reduce(DataFrame.unionByName, [rows, *dups])


VALIDATION_SUMMARY_SQL = f"""
SELECT 'receipt_lines' AS table_name, 'bad_tin' AS "check", count(*) FILTER (WHERE {tin_sql('tin')} IS NULL) AS n_failed, count(*) AS n_rows FROM receipt_lines
UNION ALL SELECT 'receipt_lines', 'bad_code', count(*) FILTER (WHERE {code_sql('adg_code')} IS NULL), count(*) FROM receipt_lines
UNION ALL SELECT 'receipt_lines', 'null_quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FROM receipt_lines
UNION ALL SELECT 'receipt_lines', 'null_amount', count(*) FILTER (WHERE amount IS NULL), count(*) FROM receipt_lines
UNION ALL SELECT 'receipt_lines', 'duplicate_row', (SELECT count(*) FROM receipt_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_lines)), count(*) FROM receipt_lines
UNION ALL SELECT 'purchase_invoices', 'bad_tin', count(*) FILTER (WHERE {tin_sql('buyer_tin')} IS NULL), count(*) FROM purchase_invoices
UNION ALL SELECT 'purchase_invoices', 'bad_supplier_tin', count(*) FILTER (WHERE supplier_tin IS NOT NULL AND {tin_sql('supplier_tin')} IS NULL), count(*) FROM purchase_invoices
UNION ALL SELECT 'tax_reports', 'bad_tin', count(*) FILTER (WHERE {tin_sql('tin')} IS NULL), count(*) FROM tax_reports
UNION ALL SELECT 'taxpayer_registry', 'bad_tin', count(*) FILTER (WHERE {tin_sql('tin')} IS NULL), count(*) FROM taxpayer_registry
UNION ALL SELECT 'taxpayer_registry', 'duplicate_row', (SELECT count(*) FROM taxpayer_registry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxpayer_registry)), count(*) FROM taxpayer_registry
UNION ALL SELECT 'audit_outcomes', 'bad_tin', count(*) FILTER (WHERE {tin_sql('tin')} IS NULL), count(*) FROM audit_outcomes
"""
