"""Sales reports over receipt lines: slices, shares, profiles and dashboard tables.

Every job reads the raw tables of a data folder and returns a lazy DataFrame.
Filters on stored columns come first so they reach the Parquet scan; lines
are then counted once per ``(receipt_id, line_no)``; facts are aggregated to
taxpayer grain before any join with the registry.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code, normalize_tin, time_bucket, time_flag, year_flag
from taxlens.operators.cleaning import attach_attribute, current_registry, distinct_lines, with_tin
from taxlens.operators.clustering import peer_deviation
from taxlens.operators.filters import (
    canonical_codes,
    filter_date_range,
    filter_entities,
    filter_product_codes,
    filter_year,
    in_range,
    tag_windows as tag_windows_op,
)
from taxlens.plans.sqlparts import CURRENT_REGISTRY_CTE, LINES_CTE, code_sql, tin_sql
from taxlens.sources.tables import Tables


def _lines(spark: SparkSession, data_dir: str, columns: list[str], where=None) -> DataFrame:
    """Receipt lines with a valid canonical tin, filtered, then deduplicated on the line key."""
    raw = Tables(spark, data_dir).receipt_lines
    if where is not None:
        raw = where(raw)
    return with_tin(distinct_lines(raw, ["tin", *columns]))


# ---------------------------------------------------------------------------
# The time-series input of one request.

def hourly_sales_slice(spark: SparkSession, data_dir: str,
                       tins=("00000001", "00000006", "00000007"), codes=("2402.0", "2710.0"),
                       start_date: str = "2023-01-01", end_date: str = "2023-12-30") -> DataFrame:
    """Hourly quantity sold by chosen taxpayers per product group under chosen codes in a date range."""
    def where(df):
        df = filter_date_range(df, "receipt_time", start_date, end_date)
        df = filter_product_codes(df, codes)
        return df.where(F.col("product_group").isNotNull() & F.col("quantity").isNotNull())
    lines = filter_entities(_lines(spark, data_dir, ["receipt_time", "adg_code", "product_group", "quantity"],
                                   where), tins)
    return (lines.groupBy("tin", F.col("product_group").alias("PRODUCT_GROUP"),
                          time_bucket("receipt_time", "hour").alias("RECEIPT_TIME_HOUR"))
            .agg(F.sum("quantity").alias("QANTITY_sum")))


HOURLY_SALES_SLICE_SQL = f"""
WITH {LINES_CTE}
SELECT {tin_sql('tin')} AS tin, product_group AS PRODUCT_GROUP,
       date_trunc('hour', receipt_time) AS RECEIPT_TIME_HOUR, sum(quantity) AS QANTITY_sum
FROM lines
WHERE {tin_sql('tin')} IN ('00000001', '00000006', '00000007')
  AND {code_sql('adg_code')} IN ('2402.0', '2710.0')
  AND receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31'
  AND product_group IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Category shares: the default category score of a time-series request.

def category_share_of(lines: DataFrame) -> DataFrame:
    """Each code's share of its taxpayer's summed amount; NULL when the taxpayer's total is 0.

    ``lines`` holds ``tin``, a canonical ``adg_code`` (NULL for unparsable
    codes, which form one group) and ``amount``. The per-taxpayer total is a
    window over already aggregated ``(tin, code)`` rows, so a window
    partition holds one row per code of a taxpayer, never its raw lines.
    """
    per_code = (lines.where(F.col("amount").isNotNull())
                .groupBy("tin", "adg_code").agg(F.sum("amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("tin"))
    return per_code.withColumn("share", F.when(total != 0, F.col("amount").cast("double") / total.cast("double")))


def category_share(spark: SparkSession, data_dir: str,
                   start_date: str = "2023-01-01", end_date: str = "2023-12-30") -> DataFrame:
    """Each product code's share of a taxpayer's sales amount in a period."""
    def where(df):
        return filter_date_range(df, "receipt_time", start_date, end_date).where(F.col("amount").isNotNull())
    lines = _lines(spark, data_dir, ["receipt_time", "adg_code", "amount"], where)
    return category_share_of(lines.withColumn("adg_code", normalize_product_code("adg_code")))


CATEGORY_SHARE_SQL = f"""
WITH {LINES_CTE},
per AS (
  SELECT {tin_sql('tin')} AS tin, {code_sql('adg_code')} AS adg_code, sum(amount) AS amount
  FROM lines
  WHERE receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31'
    AND amount IS NOT NULL AND {tin_sql('tin')} IS NOT NULL
  GROUP BY ALL)
SELECT tin, adg_code, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY tin) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY tin) AS DOUBLE) END AS share
FROM per
"""


def filter_category_score(spark: SparkSession, data_dir: str, category_score: float = 0.5,
                          start_date: str = "2023-01-01", end_date: str = "2023-12-30") -> DataFrame:
    """Every line (any date) whose (tin, code) reaches a minimum share scored over the baseline."""
    shares = (category_share(spark, data_dir, start_date, end_date)
              .where(F.col("adg_code").isNotNull() & (F.col("share") >= F.lit(float(category_score))))
              .select("tin", "adg_code", "share"))
    lines = (_lines(spark, data_dir, ["adg_code"])
             .withColumn("adg_code", normalize_product_code("adg_code"))
             .where(F.col("adg_code").isNotNull()))
    # The qualifying pairs are a small fraction of all (tin, code) pairs; AQE
    # broadcasts them when their measured size allows, else sort-merge.
    return lines.join(shares, ["tin", "adg_code"], "inner").select("receipt_id", "line_no", "tin", "adg_code", "share")


FILTER_CATEGORY_SCORE_SQL = f"""
WITH {LINES_CTE},
per AS (
  SELECT {tin_sql('tin')} AS tin, {code_sql('adg_code')} AS adg_code, sum(amount) AS amount
  FROM lines
  WHERE receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31'
    AND amount IS NOT NULL AND {tin_sql('tin')} IS NOT NULL
  GROUP BY ALL),
sh AS (
  SELECT tin, adg_code,
         CASE WHEN sum(amount) OVER (PARTITION BY tin) <> 0
              THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY tin) AS DOUBLE) END AS share
  FROM per)
SELECT l.receipt_id, l.line_no, sh.tin, sh.adg_code, sh.share
FROM lines l JOIN sh ON {tin_sql('l.tin')} = sh.tin AND {code_sql('l.adg_code')} = sh.adg_code
WHERE sh.adg_code IS NOT NULL AND sh.share >= 0.5
"""


def tag_windows(spark: SparkSession, data_dir: str, start_date: str = "2023-01-01",
                end_date: str = "2023-12-30", time_range=("2023-12-01", "2024-03-01")) -> DataFrame:
    """Mark each line as in the baseline, the evaluation window or both; drop lines in neither."""
    raw = Tables(spark, data_dir).receipt_lines
    lo = min(start_date, time_range[0])
    hi = max(end_date, time_range[1])
    # The envelope of both windows is pushed to the scan; the flags are exact.
    raw = filter_date_range(raw, "receipt_time", lo, hi)
    lines = distinct_lines(raw, ["receipt_time"])
    return tag_windows_op(lines, "receipt_time", start_date, end_date, time_range)


TAG_WINDOWS_SQL = f"""
WITH {LINES_CTE},
t AS (
  SELECT receipt_id, line_no, receipt_time,
         receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31' AS in_baseline,
         receipt_time >= TIMESTAMP '2023-12-01' AND receipt_time < TIMESTAMP '2024-03-02' AS in_evaluation
  FROM lines)
SELECT * FROM t WHERE in_baseline OR in_evaluation
"""


# ---------------------------------------------------------------------------
# Coarse series and period flags.

def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quantity and amount per taxpayer and product group over all lines."""
    lines = _lines(spark, data_dir, ["receipt_time", "product_group", "quantity", "amount"],
                   lambda df: df.where(F.col("product_group").isNotNull()))
    return (lines.groupBy("tin", "product_group",
                          F.to_date(time_bucket("receipt_time", "week")).alias("week_start"))
            .agg(F.sum("quantity").alias("QANTITY_sum"), F.sum("amount").alias("amount_sum"),
                 F.count("*").alias("n_lines")))


WEEKLY_SERIES_SQL = f"""
WITH {LINES_CTE}
SELECT {tin_sql('tin')} AS tin, product_group, CAST(date_trunc('week', receipt_time) AS DATE) AS week_start,
       sum(quantity) AS QANTITY_sum, sum(amount) AS amount_sum, count(*) AS n_lines
FROM lines WHERE product_group IS NOT NULL AND {tin_sql('tin')} IS NOT NULL
GROUP BY ALL
"""


def sales_by_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per taxpayer at year, quarter and month periods, labelled 2023, 2023-Q1, 2023-01.

    The three grains come from one aggregation at month grain, rolled up:
    months are grouped once, and the quarter and year rows add up months.
    """
    lines = _lines(spark, data_dir, ["receipt_time", "amount"])
    monthly = (lines.groupBy("tin", F.trunc(F.to_date("receipt_time"), "month").alias("m"))
               .agg(F.sum("amount").alias("amount_sum"), F.count("*").alias("n_lines")))
    labelled = monthly.select(
        "tin", "amount_sum", "n_lines",
        F.explode(F.array(
            F.struct(F.lit("year").alias("grain"), time_flag("m", "year").alias("TIME_FLAG")),
            F.struct(F.lit("quarter").alias("grain"), time_flag("m", "quarter").alias("TIME_FLAG")),
            F.struct(F.lit("month").alias("grain"), time_flag("m", "month").alias("TIME_FLAG")),
        )).alias("p"))
    return (labelled.groupBy("tin", F.col("p.grain").alias("grain"), F.col("p.TIME_FLAG").alias("TIME_FLAG"))
            .agg(F.sum("amount_sum").cast("decimal(24,2)").alias("amount_sum"),
                 F.sum("n_lines").alias("n_lines")))


SALES_BY_TIME_FLAG_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT {tin_sql('tin')} AS tin, receipt_time, amount FROM lines WHERE {tin_sql('tin')} IS NOT NULL)
SELECT tin, 'year' AS grain, strftime(receipt_time, '%Y') AS TIME_FLAG, sum(amount) AS amount_sum, count(*) AS n_lines
FROM l GROUP BY ALL
UNION ALL
SELECT tin, 'quarter', strftime(receipt_time, '%Y') || '-Q' || CAST(quarter(receipt_time) AS VARCHAR), sum(amount), count(*)
FROM l GROUP BY ALL
UNION ALL
SELECT tin, 'month', strftime(receipt_time, '%Y-%m'), sum(amount), count(*)
FROM l GROUP BY ALL
"""


def entities_trading(spark: SparkSession, data_dir: str, codes=("2402.0", "2710.0"),
                     year: str | None = None) -> DataFrame:
    """Taxpayer-years with at least one sale under any chosen code, of all years or one."""
    lines = _lines(spark, data_dir, ["receipt_time", "adg_code", "amount"],
                   lambda df: filter_product_codes(filter_year(df, "receipt_time", year), codes))
    return (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
            .agg(F.count("*").alias("n_lines"), F.sum("amount").alias("amount_sum")))


ENTITIES_TRADING_SQL = f"""
WITH {LINES_CTE}
SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG,
       count(*) AS n_lines, sum(amount) AS amount_sum
FROM lines WHERE {tin_sql('tin')} IS NOT NULL AND {code_sql('adg_code')} IN ('2402.0', '2710.0')
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Dashboards joined with the registry.

def sector_year_sales(spark: SparkSession, data_dir: str, year: str = "2023",
                      sectors=("Retail", "Finance"), tins=None) -> DataFrame:
    """Sales of one year by taxpayers of chosen sectors (case-insensitive), optionally of listed taxpayers."""
    t = Tables(spark, data_dir)
    lines = _lines(spark, data_dir, ["receipt_time", "amount"],
                   lambda df: filter_year(df, "receipt_time", year))
    lines = filter_entities(lines, tins)
    per_tin = lines.groupBy("tin").agg(F.sum("amount").alias("amount_sum"), F.count("*").alias("n_lines"))
    wanted = {s.strip().lower(): s.strip().capitalize() for s in sectors}
    reg = current_registry(t.taxpayer_registry).select("tin", F.lower(F.col("sector")).alias("s"))
    reg = reg.where(F.col("s").isin(list(wanted)))
    label = F.create_map(*[x for k, v in wanted.items() for x in (F.lit(k), F.lit(v))])
    return (per_tin.join(reg, "tin", "inner")
            .select("tin", F.element_at(label, F.col("s")).alias("sector"), "amount_sum", "n_lines"))


SECTOR_YEAR_SALES_SQL = f"""
WITH {LINES_CTE}, {CURRENT_REGISTRY_CTE}
SELECT {tin_sql('l.tin')} AS tin, cur.sector, sum(amount) AS amount_sum, count(*) AS n_lines
FROM lines l JOIN cur ON {tin_sql('l.tin')} = cur.tin
WHERE receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2024-01-01'
  AND lower(cur.sector) IN ('retail', 'finance')
GROUP BY ALL
"""


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales amount, active sellers and receipts per region.

    Lines are first reduced to one row per (tin, month, receipt); only that
    reduced table meets the registry, and the region totals add it up.
    """
    t = Tables(spark, data_dir)
    lines = _lines(spark, data_dir, ["receipt_time", "amount"])
    per_receipt = (lines.groupBy("tin", F.trunc(F.to_date("receipt_time"), "month").alias("month"), "receipt_id")
                   .agg(F.sum("amount").alias("amount")))
    tagged = attach_attribute(per_receipt, t.taxpayer_registry, "region_code", "region")
    return (tagged.groupBy("region", "month")
            .agg(F.sum("amount").cast("decimal(24,2)").alias("amount_sum"),
                 F.count_distinct("tin").alias("n_sellers"),
                 F.count_distinct("receipt_id").alias("n_receipts")))


SALES_BY_REGION_MONTH_SQL = f"""
WITH {LINES_CTE}, {CURRENT_REGISTRY_CTE}
SELECT coalesce(cur.region_code, 'UNKNOWN') AS region, CAST(date_trunc('month', receipt_time) AS DATE) AS month,
       sum(amount) AS amount_sum, count(DISTINCT {tin_sql('l.tin')}) AS n_sellers,
       count(DISTINCT receipt_id) AS n_receipts
FROM lines l LEFT JOIN cur ON {tin_sql('l.tin')} = cur.tin
WHERE {tin_sql('l.tin')} IS NOT NULL
GROUP BY ALL
"""


def top_codes_per_region(spark: SparkSession, data_dir: str, year: str = "2023", k: int = 3) -> DataFrame:
    """The k product codes with the largest sales amount in each region in one year."""
    t = Tables(spark, data_dir)
    lines = _lines(spark, data_dir, ["receipt_time", "adg_code", "amount"],
                   lambda df: filter_year(df, "receipt_time", year))
    per = (lines.withColumn("adg_code", normalize_product_code("adg_code"))
           .where(F.col("adg_code").isNotNull())
           .groupBy("tin", "adg_code").agg(F.sum("amount").alias("amount")))
    tagged = attach_attribute(per, t.taxpayer_registry, "region_code", "region")
    per_region = tagged.groupBy("region", "adg_code").agg(F.sum("amount").cast("decimal(24,2)").alias("amount_sum"))
    # Ranking runs over (region, code) totals: a region partition holds at most one row per code.
    w = Window.partitionBy("region").orderBy(F.col("amount_sum").desc_nulls_last(), F.col("adg_code"))
    return (per_region.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int").alias("rank"), "adg_code", "amount_sum"))


TOP_CODES_PER_REGION_SQL = f"""
WITH {LINES_CTE}, {CURRENT_REGISTRY_CTE},
per AS (
  SELECT coalesce(cur.region_code, 'UNKNOWN') AS region, {code_sql('l.adg_code')} AS adg_code, sum(amount) AS amount_sum
  FROM lines l LEFT JOIN cur ON {tin_sql('l.tin')} = cur.tin
  WHERE {tin_sql('l.tin')} IS NOT NULL AND {code_sql('l.adg_code')} IS NOT NULL
    AND receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2024-01-01'
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY amount_sum DESC NULLS LAST, adg_code) AS rank FROM per)
SELECT region, CAST(rank AS INTEGER) AS rank, adg_code, amount_sum FROM r WHERE rank <= 3
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sector's sales amount by hour of day."""
    t = Tables(spark, data_dir)
    lines = _lines(spark, data_dir, ["receipt_time", "amount"], lambda df: df.where(F.col("amount").isNotNull()))
    per = lines.groupBy("tin", F.hour("receipt_time").alias("hour")).agg(F.sum("amount").alias("amount"))
    tagged = attach_attribute(per, t.taxpayer_registry, "sector", "sector")
    prof = tagged.groupBy("sector", "hour").agg(F.sum("amount").cast("decimal(24,2)").alias("amount_sum"))
    total = F.sum("amount_sum").over(Window.partitionBy("sector"))
    return prof.select("sector", F.col("hour").cast("int").alias("hour"), "amount_sum",
                       F.when(total != 0, F.col("amount_sum").cast("double") / total.cast("double")).alias("share"))


HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {LINES_CTE}, {CURRENT_REGISTRY_CTE},
p AS (
  SELECT coalesce(cur.sector, 'UNKNOWN') AS sector, CAST(hour(receipt_time) AS INTEGER) AS hour, sum(amount) AS amount_sum
  FROM lines l LEFT JOIN cur ON {tin_sql('l.tin')} = cur.tin
  WHERE {tin_sql('l.tin')} IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL)
SELECT sector, hour, amount_sum,
       CASE WHEN sum(amount_sum) OVER (PARTITION BY sector) <> 0
            THEN CAST(amount_sum AS DOUBLE) / CAST(sum(amount_sum) OVER (PARTITION BY sector) AS DOUBLE) END AS share
FROM p
"""


# ---------------------------------------------------------------------------
# Approximate dashboards.

def approx_distinct_operators(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimates of distinct operators and receipts per taxpayer and year.

    Sketches are merged map-side, so a taxpayer holding a third of all lines
    costs one sketch per task, not a shuffle of its ids. A sketch has at most
    ``2 ** lg_k`` slots and stays small for a taxpayer with few ids. The exact
    line count needs the line key distinct.
    """
    lines = _lines(spark, data_dir, ["receipt_time", "oin"])
    est = (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("oin", lg_k)).alias("approx_oins"),
                F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", lg_k)).alias("approx_receipts"),
                F.count("*").alias("n_lines")))
    return est


APPROX_DISTINCT_OPERATORS_SQL = f"""
WITH {LINES_CTE}
SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG,
       count(DISTINCT oin) AS approx_oins, count(DISTINCT receipt_id) AS approx_receipts, count(*) AS n_lines
FROM lines WHERE {tin_sql('tin')} IS NOT NULL
GROUP BY ALL
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per product group.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges summaries across tasks; each returned value is an amount
    that occurs in the group, with rank error at most ``1/accuracy`` of n.
    """
    raw = Tables(spark, data_dir).receipt_lines.where(
        F.col("amount").isNotNull() & F.col("product_group").isNotNull())
    lines = distinct_lines(raw, ["product_group", "amount"])
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (lines.groupBy("product_group").agg(F.count("*").alias("n"), q.alias("q"))
            .select("product_group", "n",
                    *[F.col("q")[i].cast("decimal(14,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


APPROX_AMOUNT_QUANTILES_SQL = f"""
WITH {LINES_CTE}
SELECT product_group, count(*) AS n,
       quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90, quantile_disc(amount, 0.99) AS p99
FROM lines WHERE amount IS NOT NULL AND product_group IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Data-quality profiles of receipt lines.

def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines arrive after the sale, per sale month and lag bucket."""
    lines = distinct_lines(Tables(spark, data_dir).receipt_lines, ["receipt_time", "received_at"])
    lag_s = F.timestamp_diff("MICROSECOND", F.col("receipt_time"), F.col("received_at"))
    hour = 3600 * 1_000_000
    bucket = (F.when(lag_s < hour, "under_1h").when(lag_s < 24 * hour, "1h_1d")
              .when(lag_s < 30 * 24 * hour, "1d_30d").otherwise("over_30d"))
    return (lines.select(F.trunc(F.to_date("receipt_time"), "month").alias("sale_month"),
                         bucket.alias("bucket"), (lag_s / F.lit(float(hour))).alias("lag_h"))
            .groupBy("sale_month", "bucket")
            .agg(F.count("*").alias("n_lines"), F.max("lag_h").alias("max_lag_hours")))


ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT CAST(date_trunc('month', receipt_time) AS DATE) AS sale_month,
             epoch_us(received_at) - epoch_us(receipt_time) AS lag FROM lines)
SELECT sale_month,
       CASE WHEN lag < 3600000000 THEN 'under_1h' WHEN lag < 86400000000 THEN '1h_1d'
            WHEN lag < 2592000000000 THEN '1d_30d' ELSE 'over_30d' END AS bucket,
       count(*) AS n_lines, max(lag / 3600000000.0) AS max_lag_hours
FROM l GROUP BY ALL
"""


def receipt_amount_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious lines per taxpayer and year: returns, zero quantities, mismatched totals, missing values."""
    lines = _lines(spark, data_dir, ["receipt_time", "quantity", "unit_price", "amount"])
    q, a, p = F.col("quantity"), F.col("amount"), F.col("unit_price")
    expected = q * p
    mismatch = q.isNotNull() & a.isNotNull() & (F.abs(a - expected) > F.lit(Decimal("0.01")) + F.lit(Decimal("0.15")) * F.abs(expected))
    return (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
            .agg(F.count("*").alias("n_lines"), F.count_if(q < 0).alias("n_returns"),
                 F.count_if(q == 0).alias("n_zero"), F.count_if(mismatch).alias("n_mismatch"),
                 F.count_if(q.isNull() | a.isNull()).alias("n_missing")))


RECEIPT_AMOUNT_CHECKS_SQL = f"""
WITH {LINES_CTE}
SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG, count(*) AS n_lines,
       count(*) FILTER (WHERE quantity < 0) AS n_returns, count(*) FILTER (WHERE quantity = 0) AS n_zero,
       count(*) FILTER (WHERE quantity IS NOT NULL AND amount IS NOT NULL
                        AND abs(amount - quantity * unit_price) > 0.01 + 0.15 * abs(quantity * unit_price)) AS n_mismatch,
       count(*) FILTER (WHERE quantity IS NULL OR amount IS NULL) AS n_missing
FROM lines WHERE {tin_sql('tin')} IS NOT NULL
GROUP BY ALL
"""


# Payment types a cash register records; anything else (or NULL) counts as other.
PAYMENT_TYPES = ["cash", "card", "mixed", "voucher"]


def payment_mix(spark: SparkSession, data_dir: str, year: str | None = None) -> DataFrame:
    """Receipt amount per taxpayer and year (or one ``year``) split by payment type, with the cash share.

    A seller taking far more cash than its peers is a classic sign of sales
    kept off the books. Returns count with their negative amounts, so the
    sums are net sales. Lines without an amount are skipped. Each split is a
    conditional sum in one aggregation, so the plan has one shuffle on
    ``(tin, TIME_FLAG)`` after map-side combining, however many lines a
    single seller has.
    """
    lines = _lines(spark, data_dir, ["receipt_time", "amount", "payment_type"],
                   lambda df: filter_year(df, "receipt_time", year).where(F.col("amount").isNotNull()))
    pay = F.lower(F.trim(F.col("payment_type")))
    a = F.col("amount")
    names = [*PAYMENT_TYPES, "other"]
    conds = [pay == t for t in PAYMENT_TYPES] + [pay.isNull() | ~pay.isin(PAYMENT_TYPES)]
    # Sum per receipt first, then per taxpayer-year: the receipt count is a
    # plain row count of the first level, so no distinct-count expansion is
    # needed, and the first shuffle (keyed by receipt) spreads a very large
    # seller over many tasks. A receipt's sums are whole hundredths, which
    # take less memory than wide decimals; there is room for 92,000 lines of
    # the largest amount.
    per_receipt = (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"), "receipt_id")
                   .agg(*[F.sum(F.when(c, (a * 100).cast("long"))).alias(n) for n, c in zip(names, conds)]))
    hundredth = F.lit(Decimal("0.01"))
    per = (per_receipt.groupBy("tin", "TIME_FLAG")
           .agg(*[(F.coalesce(F.sum(F.col(n).cast("decimal(20,0)")), F.lit(0)) * hundredth).cast("decimal(24,2)").alias(f"{n}_amount") for n in names],
                F.count("*").alias("n_receipts")))
    total = sum((F.col(f"{n}_amount") for n in names[1:]), F.col(f"{names[0]}_amount")).cast("decimal(24,2)")
    return per.select("tin", "TIME_FLAG", *[f"{n}_amount" for n in names], total.alias("total_amount"),
                      "n_receipts",
                      F.when(total != 0, F.col("cash_amount").cast("double") / total.cast("double")).alias("cash_share"))


PAYMENT_MIX_SQL = f"""
WITH {LINES_CTE},
p AS (SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG,
             coalesce(sum(amount) FILTER (WHERE lower(trim(payment_type)) = 'cash'), 0) AS cash_amount,
             coalesce(sum(amount) FILTER (WHERE lower(trim(payment_type)) = 'card'), 0) AS card_amount,
             coalesce(sum(amount) FILTER (WHERE lower(trim(payment_type)) = 'mixed'), 0) AS mixed_amount,
             coalesce(sum(amount) FILTER (WHERE lower(trim(payment_type)) = 'voucher'), 0) AS voucher_amount,
             coalesce(sum(amount) FILTER (WHERE payment_type IS NULL OR lower(trim(payment_type))
                                          NOT IN ('cash', 'card', 'mixed', 'voucher')), 0) AS other_amount,
             sum(amount) AS total_amount, count(DISTINCT receipt_id) AS n_receipts
      FROM lines WHERE {tin_sql('tin')} IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN total_amount <> 0 THEN CAST(cash_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END AS cash_share
FROM p
"""


def cash_share_outliers(spark: SparkSession, data_dir: str, year: str = "2023",
                        threshold: float = 3.0) -> DataFrame:
    """Taxpayers whose cash share of receipt sales in a year stands out within their sector.

    One row per taxpayer with receipt sales in ``year``: its cash share (as
    in ``payment_mix``), the sector of its current registry version
    (``UNKNOWN`` when missing), the z-score and percent rank of the share
    within the sector, and ``is_outlier`` when z exceeds ``threshold``.
    Peer statistics are per-sector aggregates and ranks come from a
    distributed ordering, so a sector holding most taxpayers is never
    ranked in one task.
    """
    mix = payment_mix(spark, data_dir, year).select("tin", "cash_share")
    tagged = attach_attribute(mix, Tables(spark, data_dir).taxpayer_registry, "sector", "sector")
    # Peer statistics and ranks read the shares several times; cut the
    # lineage once (one row per taxpayer) so the lines are aggregated once.
    tagged = tagged.checkpoint(eager=True)
    d = peer_deviation(tagged, "cash_share", cluster_col="sector")
    return d.select("tin", "sector", "cash_share", "z", "pct_rank",
                    F.coalesce(F.col("z") > F.lit(float(threshold)), F.lit(False)).alias("is_outlier"))


CASH_SHARE_OUTLIERS_SQL = f"""
WITH pm AS ({PAYMENT_MIX_SQL}), {CURRENT_REGISTRY_CTE},
t AS (SELECT pm.tin, coalesce(cur.sector, 'UNKNOWN') AS sector, pm.cash_share
      FROM pm LEFT JOIN cur ON cur.tin = pm.tin WHERE pm.TIME_FLAG = '2023'),
s AS (SELECT sector, avg(cash_share) AS m, stddev_samp(cash_share) AS sd FROM t GROUP BY ALL),
r AS (SELECT tin, CASE WHEN cash_share IS NOT NULL THEN
             CASE WHEN count(cash_share) OVER (PARTITION BY sector) = 1 THEN 0.0
                  ELSE (rank() OVER (PARTITION BY sector, cash_share IS NULL ORDER BY cash_share) - 1)
                       / (count(cash_share) OVER (PARTITION BY sector) - 1) END END AS pct_rank FROM t)
SELECT t.tin, t.sector, t.cash_share, CASE WHEN s.sd > 0 THEN (t.cash_share - s.m) / s.sd END AS z, r.pct_rank,
       coalesce(CASE WHEN s.sd > 0 THEN (t.cash_share - s.m) / s.sd END > 3, false) AS is_outlier
FROM t JOIN s USING (sector) JOIN r USING (tin)
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line keys delivered more than once, with their copy count and whether the copies agree."""
    raw = Tables(spark, data_dir).receipt_lines
    cols = [c for c in raw.columns if c not in ("receipt_id", "line_no")]
    # Repeated keys first, with a hash count over the key alone; only their
    # rows are then compared, so the full table is never sorted.
    repeated = (raw.groupBy("receipt_id", "line_no").agg(F.count("*").alias("n_copies"))
                .where(F.col("n_copies") > 1))
    rows = raw.join(repeated.select("receipt_id", "line_no"), ["receipt_id", "line_no"], "left_semi")
    row = F.struct(*[F.col(c) for c in cols])
    # Copies agree when the smallest and the largest row of the key are equal, NULL fields comparing equal.
    cmp = (rows.groupBy("receipt_id", "line_no")
           .agg(F.min(row).alias("lo"), F.max(row).alias("hi"),
                F.min_by(F.col("tin"), F.col("received_at")).alias("first_tin")))
    return (repeated.join(cmp, ["receipt_id", "line_no"])
            .select("receipt_id", "line_no", normalize_tin("first_tin").alias("tin"), "n_copies",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


DUPLICATE_DELIVERIES_SQL = f"""
SELECT receipt_id, line_no, {tin_sql('arg_min(tin, received_at)')} AS tin, count(*) AS n_copies,
       count(DISTINCT (tin, crn, oin, receipt_time, received_at, adg_code, product_group, quantity,
                       unit_price, amount, payment_type)) <= 1 AS identical
FROM receipt_lines GROUP BY receipt_id, line_no HAVING count(*) > 1
"""
