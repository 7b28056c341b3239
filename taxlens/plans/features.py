"""Feature jobs: the per-taxpayer, per-year columns used for peer grouping and risk scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code, normalize_tin, productivity, profitability, year_flag
from taxlens.operators import features as feat
from taxlens.operators.cleaning import distinct_lines, latest_reports, with_tin
from taxlens.operators.filters import canonical_codes, filter_year, year_bounds
from taxlens.plans.sqlparts import LATEST_REPORTS_CTE, LINES_CTE, CURRENT_REGISTRY_CTE, cap_sql, tin_sql
from taxlens.session import run_dir
from taxlens.sources.tables import Tables


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision of each monthly report, tins normalised."""
    return latest_reports(Tables(spark, data_dir).tax_reports)


def invoices_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices with canonical buyer and supplier numbers; rows without a valid buyer dropped."""
    inv = Tables(spark, data_dir).purchase_invoices
    return (inv.withColumns({"buyer_tin": normalize_tin("buyer_tin"), "supplier_tin": normalize_tin("supplier_tin")})
            .where(F.col("buyer_tin").isNotNull()))


def receipt_lines_clean(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return with_tin(distinct_lines(Tables(spark, data_dir).receipt_lines, ["tin", *columns]))


def revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly reported revenue (A41), cost and months reported per taxpayer."""
    return feat.revenue_features(latest(spark, data_dir))


REVENUE_FEATURES_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG, sum(revenue) AS A41, sum(cost) AS cost, count(*) AS n_months
FROM latest GROUP BY ALL
"""


def employee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly headcount per taxpayer-year and its change from the year before."""
    return feat.employee_features(latest(spark, data_dir))


EMPLOYEE_FEATURES_SQL = f"""
WITH {LATEST_REPORTS_CTE},
y AS (SELECT tin, year(period_month) AS y, avg(n_employees) AS a FROM latest GROUP BY ALL)
SELECT y.tin, CAST(y.y AS VARCHAR) AS TIME_FLAG, y.a AS AVG_N_EMPLOYEES, y.a - p.a AS EMPLOYEE_CHANGE
FROM y LEFT JOIN y p ON p.tin = y.tin AND p.y = y.y - 1
"""


def metric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of var1, var2 and var3 per taxpayer-year."""
    return feat.metric_features(latest(spark, data_dir))


METRIC_FEATURES_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG,
       avg(var1) AS var1, stddev_samp(var1) AS var1_std, avg(var2) AS var2, stddev_samp(var2) AS var2_std,
       avg(var3) AS var3, stddev_samp(var3) AS var3_std
FROM latest GROUP BY ALL
"""


def invoice_supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct suppliers per active month of each buyer: yearly mean, deviation and month count."""
    return feat.invoice_supplier_features(invoices_normalised(spark, data_dir))


INVOICE_SUPPLIER_FEATURES_SQL = f"""
WITH m AS (
  SELECT {tin_sql('buyer_tin')} AS tin, date_trunc('month', invoice_date) AS m,
         count(DISTINCT {tin_sql('supplier_tin')}) AS n
  FROM purchase_invoices WHERE {tin_sql('buyer_tin')} IS NOT NULL GROUP BY ALL)
SELECT tin, strftime(m, '%Y') AS TIME_FLAG, avg(n) AS supplier_COUNT_mean, stddev_samp(n) AS supplier_COUNT_std,
       count(*) AS n_months
FROM m GROUP BY ALL
"""


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct operators, cash registers and receipts per taxpayer-year."""
    return feat.count_features(receipt_lines_clean(spark, data_dir, ["receipt_time", "oin", "crn"]))


COUNT_FEATURES_SQL = f"""
SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG,
       count(DISTINCT oin) AS OIN_COUNT, count(DISTINCT crn) AS CRN_COUNT, count(DISTINCT receipt_id) AS n_receipts
FROM receipt_lines WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL
"""


def entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per taxpayer from the most frequent value of each registry attribute."""
    return feat.entity_attributes(Tables(spark, data_dir).taxpayer_registry)


def _mode_sql(expr: str, alias: str) -> str:
    return f"""(SELECT v FROM (SELECT {expr} AS v, count(*) AS n FROM reg r2 WHERE r2.tin = t.tin AND {expr} IS NOT NULL
               GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1) AS {alias}"""


ENTITY_ATTRIBUTES_SQL = f"""
WITH reg AS (
  SELECT DISTINCT {tin_sql('tin')} AS tin, valid_from, recorded_at, {cap_sql('sector')} AS sector, level1,
         activity_code, region_code, city_code
  FROM taxpayer_registry WHERE {tin_sql('tin')} IS NOT NULL),
t AS (SELECT DISTINCT tin FROM reg)
SELECT t.tin,
       {_mode_sql('r2.sector', 'sector')},
       {_mode_sql('r2.level1', 'level1')},
       {_mode_sql('r2.activity_code', 'TURNOVERTAXREPORT_ACTIVITY_CODE')},
       {_mode_sql('r2.region_code', 'REGION_CODE')},
       {_mode_sql('r2.city_code', 'CITY_CODE')}
FROM t
"""


def productivity_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per employee and profit margin per taxpayer-year."""
    y = (latest(spark, data_dir).groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
         .agg(F.sum("revenue").alias("A41"), F.sum("cost").alias("cost"),
              F.avg("n_employees").alias("AVG_N_EMPLOYEES")))
    return y.select("tin", "TIME_FLAG", productivity("A41", "AVG_N_EMPLOYEES").alias("productivity"),
                    profitability("A41", "cost").alias("profitability"))


PRODUCTIVITY_PROFITABILITY_SQL = f"""
WITH {LATEST_REPORTS_CTE},
y AS (SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG, sum(revenue) AS A41, sum(cost) AS cost,
             avg(n_employees) AS e FROM latest GROUP BY ALL)
SELECT tin, TIME_FLAG,
       CASE WHEN e <> 0 THEN CAST(A41 AS DOUBLE) / e END AS productivity,
       CASE WHEN A41 <> 0 THEN CAST(A41 - cost AS DOUBLE) / CAST(A41 AS DOUBLE) END AS profitability
FROM y
"""

FEATURE_TABLE_COLUMNS = ["tin", "TIME_FLAG", "A41", "cost", "AVG_N_EMPLOYEES", "EMPLOYEE_CHANGE", "OIN_COUNT",
                         "CRN_COUNT", "supplier_COUNT_mean", "supplier_COUNT_std", "productivity",
                         "profitability", "sector"]


def feature_table(spark: SparkSession, data_dir: str, metrics: bool = False, attributes: bool = False,
                  product_codes=None, year: str | int | None = None) -> DataFrame:
    """The entity-year feature table as a lazy plan (not written).

    With a ``year``, only that year's facts are read, and the reports of the
    year before for the change in headcount.
    """
    t = Tables(spark, data_dir)
    reports, invoices = t.tax_reports, invoices_normalised(spark, data_dir)
    if year is not None:
        first, (lo, hi) = year_bounds(int(year) - 1)[0], year_bounds(year)
        reports = reports.where((F.col("period_month") >= F.to_date(first)) & (F.col("period_month") < F.to_date(hi)))
        invoices = invoices.where((F.col("invoice_date") >= F.to_date(lo)) & (F.col("invoice_date") < F.to_date(hi)))
    lines_cols = ["receipt_time", "oin", "crn"]
    if product_codes:
        lines_cols += ["adg_code", "amount"]
    lines = with_tin(distinct_lines(filter_year(t.receipt_lines, "receipt_time", year), ["tin", *lines_cols]))
    shares = None
    if product_codes:
        codes = canonical_codes(product_codes)
        shares = feat.product_share_columns(lines.withColumn("adg_code", normalize_product_code("adg_code")), codes)
    table = feat.build_features(latest_reports(reports), lines, invoices, t.taxpayer_registry,
                                product_shares=shares, metrics=metrics, attributes=attributes)
    return table if year is None else table.where(F.col("TIME_FLAG") == str(year))


def write_keyed(df: DataFrame, path: str, partition_col: str = "TIME_FLAG", sort_cols=("tin",)) -> None:
    """Write a table partitioned by period and sorted by key within each file."""
    (df.sortWithinPartitions(partition_col, *sort_cols)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def build_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build, write (partitioned by TIME_FLAG, sorted by tin) and read back the feature table.

    The written table is what clustering and risk scoring read, so their
    plans start from files rather than re-running the aggregations.
    """
    out = out or run_dir(spark, "feature_table")
    table = feature_table(spark, data_dir).select(*FEATURE_TABLE_COLUMNS)
    write_keyed(table, out)
    return read_keyed(spark, out, table.schema)


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table back with its schema, so partition values keep their types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


BUILD_FEATURE_TABLE_SQL = f"""
WITH {LATEST_REPORTS_CTE}, {CURRENT_REGISTRY_CTE},
lines AS (SELECT DISTINCT receipt_id, line_no, {tin_sql('tin')} AS tin, receipt_time, oin, crn FROM receipt_lines),
rep AS (SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG, sum(revenue) AS A41, sum(cost) AS cost,
               avg(n_employees) AS AVG_N_EMPLOYEES, year(period_month) AS y FROM latest GROUP BY ALL),
rep2 AS (SELECT r.*, r.AVG_N_EMPLOYEES - p.AVG_N_EMPLOYEES AS EMPLOYEE_CHANGE
         FROM rep r LEFT JOIN rep p ON p.tin = r.tin AND p.y = r.y - 1),
cnt AS (SELECT tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG, count(DISTINCT oin) AS OIN_COUNT,
               count(DISTINCT crn) AS CRN_COUNT FROM lines WHERE tin IS NOT NULL GROUP BY ALL),
im AS (SELECT {tin_sql('buyer_tin')} AS tin, date_trunc('month', invoice_date) AS m,
              count(DISTINCT {tin_sql('supplier_tin')}) AS n
       FROM purchase_invoices WHERE {tin_sql('buyer_tin')} IS NOT NULL GROUP BY ALL),
inv AS (SELECT tin, strftime(m, '%Y') AS TIME_FLAG, avg(n) AS supplier_COUNT_mean,
               stddev_samp(n) AS supplier_COUNT_std FROM im GROUP BY ALL),
k AS (SELECT tin, TIME_FLAG FROM rep UNION SELECT tin, TIME_FLAG FROM cnt UNION SELECT tin, TIME_FLAG FROM inv)
SELECT k.tin, k.TIME_FLAG, rep2.A41, rep2.cost, rep2.AVG_N_EMPLOYEES, rep2.EMPLOYEE_CHANGE,
       coalesce(cnt.OIN_COUNT, 0) AS OIN_COUNT, coalesce(cnt.CRN_COUNT, 0) AS CRN_COUNT,
       inv.supplier_COUNT_mean, inv.supplier_COUNT_std,
       CASE WHEN rep2.AVG_N_EMPLOYEES <> 0 THEN CAST(rep2.A41 AS DOUBLE) / rep2.AVG_N_EMPLOYEES END AS productivity,
       CASE WHEN rep2.A41 <> 0 THEN CAST(rep2.A41 - rep2.cost AS DOUBLE) / CAST(rep2.A41 AS DOUBLE) END AS profitability,
       cur.sector
FROM k LEFT JOIN rep2 USING (tin, TIME_FLAG) LEFT JOIN cnt USING (tin, TIME_FLAG)
LEFT JOIN inv USING (tin, TIME_FLAG) LEFT JOIN cur ON cur.tin = k.tin
"""


def select_feature_groups(spark: SparkSession, data_dir: str, columns_level1=None,
                          product_codes=("2402.0", "2710.0")) -> DataFrame:
    """Project the full feature table to keys, targets and the groups a request switches on.

    With no switches every group is on. Product columns hold each listed
    code's share of the taxpayer-year's sales.
    """
    codes = canonical_codes(product_codes)
    full = feature_table(spark, data_dir, metrics=True, attributes=True, product_codes=codes)
    return feat.select_feature_groups(full, columns_level1, groups={"product_columns": codes})
