"""Time-series jobs: gap filling, seasonal baselines, anomaly scores and the chart tables behind them.

The reference SQL of each job fills the full dense calendar by brute force;
the Spark jobs never build the dense baseline grid (see
``taxlens.operators.timeseries``), only the evaluation window.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators import timeseries as ts
from taxlens.operators.cleaning import distinct_lines, with_tin
from taxlens.operators.filters import (
    canonical_codes,
    filter_date_range,
    filter_entities,
    filter_product_codes,
    in_range,
)
from taxlens.plans.sales import category_share_of
from taxlens.plans.sqlparts import LINES_CTE, code_sql, tin_sql
from taxlens.functions import normalize_product_code
from taxlens.session import run_dir
from taxlens.sources.tables import Tables

SERIES_COLS = ["tin", "product_group"]


def _series_lines(spark: SparkSession, data_dir: str, start_date: str, end_date: str,
                  extra: list[str] | None = None) -> DataFrame:
    """Distinct lines in ``[start_date, end_date]`` with a valid tin, a product group and a quantity."""
    raw = filter_date_range(Tables(spark, data_dir).receipt_lines, "receipt_time", start_date, end_date)
    raw = raw.where(F.col("product_group").isNotNull() & F.col("quantity").isNotNull())
    return with_tin(distinct_lines(raw, ["tin", "receipt_time", "product_group", "quantity", *(extra or [])]))


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("product", "product_group")


def fill_gaps(spark: SparkSession, data_dir: str, start_date: str = "2024-01-01",
              end_date: str = "2024-01-31") -> DataFrame:
    """Daily quantity per series over a window, with a zero row for each day without sales."""
    lines = _series_lines(spark, data_dir, start_date, end_date)
    daily = ts.aggregate_series(lines, grain="day")
    filled = ts.fill_gaps(daily, start_date, end_date, "day")
    return filled.select("tin", F.col("product").alias("product_group"), F.to_date("bucket").alias("day"),
                         F.col("value").cast("decimal(24,3)").alias("QANTITY_sum"))


FILL_GAPS_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT {tin_sql('tin')} AS tin, product_group, CAST(receipt_time AS DATE) AS day, quantity FROM lines
      WHERE receipt_time >= TIMESTAMP '2024-01-01' AND receipt_time < TIMESTAMP '2024-02-01'
        AND product_group IS NOT NULL AND quantity IS NOT NULL AND {tin_sql('tin')} IS NOT NULL),
s AS (SELECT DISTINCT tin, product_group FROM l),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) g(d)),
v AS (SELECT tin, product_group, day, sum(quantity) AS q FROM l GROUP BY ALL)
SELECT s.tin, s.product_group, cal.day, CAST(coalesce(v.q, 0) AS DECIMAL(24,3)) AS QANTITY_sum
FROM s CROSS JOIN cal LEFT JOIN v USING (tin, product_group, day)
"""


def seasonal_baseline(spark: SparkSession, data_dir: str, start_date: str = "2023-01-01",
                      end_date: str = "2023-12-30") -> DataFrame:
    """Mean and deviation of hourly quantity per series and hour of day, empty hours as zero."""
    lines = _series_lines(spark, data_dir, start_date, end_date)
    hourly = ts.aggregate_series(lines, grain="hour")
    base = ts.seasonal_baseline(hourly, start_date, end_date, grain="hour", slot="hour")
    return base.select("tin", F.col("product").alias("product_group"), F.col("slot").alias("hour"),
                       "n", "mean", "std")


SEASONAL_BASELINE_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT {tin_sql('tin')} AS tin, product_group, date_trunc('hour', receipt_time) AS h, quantity FROM lines
      WHERE receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31'
        AND product_group IS NOT NULL AND quantity IS NOT NULL AND {tin_sql('tin')} IS NOT NULL),
s AS (SELECT DISTINCT tin, product_group FROM l),
cal AS (SELECT h FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-30 23:00:00', INTERVAL 1 HOUR) g(h)),
v AS (SELECT tin, product_group, h, sum(quantity) AS q FROM l GROUP BY ALL),
d AS (SELECT s.tin, s.product_group, cal.h, CAST(coalesce(v.q, 0) AS DOUBLE) AS q
      FROM s CROSS JOIN cal LEFT JOIN v USING (tin, product_group, h))
SELECT tin, product_group, CAST(hour(h) AS INTEGER) AS hour, count(*) AS n, avg(q) AS mean, stddev_samp(q) AS std
FROM d GROUP BY ALL
"""


def score_anomalies(spark: SparkSession, data_dir: str, tins=("00000007",),
                    baseline=("2023-01-01", "2023-12-30"), evaluation=("2024-01-01", "2024-01-31"),
                    threshold: float = 3.0) -> DataFrame:
    """Score each hour of the evaluation window for the given taxpayers' product groups."""
    (b0, b1), (e0, e1) = baseline, evaluation
    def window_lines(lo, hi):
        return filter_entities(_series_lines(spark, data_dir, lo, hi), tins)
    base_h = ts.aggregate_series(window_lines(b0, b1), grain="hour")
    eval_h = ts.aggregate_series(window_lines(e0, e1), grain="hour")
    stats = ts.seasonal_baseline(base_h, b0, b1, grain="hour", slot="hour")
    scored = ts.score_anomalies(eval_h, stats, e0, e1, grain="hour", slot="hour", threshold=threshold)
    return scored.select("tin", F.col("product").alias("product_group"), F.col("bucket").alias("RECEIPT_TIME_HOUR"),
                         F.col("actual").cast("decimal(24,3)").alias("actual"), "expected", "z", "is_anomaly")


SCORE_ANOMALIES_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT {tin_sql('tin')} AS tin, product_group, date_trunc('hour', receipt_time) AS h, quantity FROM lines
      WHERE {tin_sql('tin')} = '00000007' AND product_group IS NOT NULL AND quantity IS NOT NULL
        AND ((receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31')
          OR (receipt_time >= TIMESTAMP '2024-01-01' AND receipt_time < TIMESTAMP '2024-02-01'))),
s AS (SELECT DISTINCT tin, product_group FROM l),
v AS (SELECT tin, product_group, h, sum(quantity) AS q FROM l GROUP BY ALL),
bcal AS (SELECT h FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-30 23:00:00', INTERVAL 1 HOUR) g(h)),
ecal AS (SELECT h FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR) g(h)),
b AS (SELECT s.tin, s.product_group, hour(bcal.h) AS hr, avg(CAST(coalesce(v.q, 0) AS DOUBLE)) AS mean,
             stddev_samp(CAST(coalesce(v.q, 0) AS DOUBLE)) AS std
      FROM s CROSS JOIN bcal LEFT JOIN v USING (tin, product_group, h) GROUP BY ALL),
e AS (SELECT s.tin, s.product_group, ecal.h, CAST(coalesce(v.q, 0) AS DECIMAL(24,3)) AS actual
      FROM s CROSS JOIN ecal LEFT JOIN v USING (tin, product_group, h)),
z AS (SELECT e.*, b.mean AS expected,
             CASE WHEN b.std > 0 THEN (CAST(e.actual AS DOUBLE) - b.mean) / b.std END AS z
      FROM e JOIN b ON b.tin = e.tin AND b.product_group = e.product_group AND b.hr = hour(e.h))
SELECT tin, product_group, h AS RECEIPT_TIME_HOUR, actual, expected, z, abs(z) > 3 AS is_anomaly FROM z
"""


def _daily_scores(spark: SparkSession, data_dir: str, baseline, evaluation, threshold: float,
                  slot: str = "none") -> DataFrame:
    """Daily scores of every series with a line anywhere from the baseline start to the evaluation end."""
    (b0, b1), (e0, e1) = baseline, evaluation
    lo, hi = min(b0, e0), max(b1, e1)
    lines = _series_lines(spark, data_dir, lo, hi)
    daily = ts.aggregate_series(lines, grain="day")
    return ts.score_against_baseline(daily, baseline, evaluation, grain="day", slot=slot, threshold=threshold)


DEFAULT_BASELINE = ("2023-01-01", "2023-12-30")
DEFAULT_EVALUATION = ("2024-01-01", "2024-01-31")


def daily_scores(spark: SparkSession, data_dir: str, baseline=DEFAULT_BASELINE, evaluation=DEFAULT_EVALUATION,
                 threshold: float = 3.0) -> DataFrame:
    """Scored evaluation days of every daily series: the common input of the temporal and entity charts."""
    return _daily_scores(spark, data_dir, baseline, evaluation, threshold)


def temporal_from_scores(scored: DataFrame) -> DataFrame:
    """The temporal chart table of already scored daily series."""
    out = ts.temporal_summary(scored)
    return out.select(F.col("product").alias("product_group"), F.to_date("bucket").alias("day"),
                      F.col("actual_sum").cast("decimal(24,3)").alias("actual_sum"), "expected_sum", "n_anomalies")


def entity_from_scores(scored: DataFrame) -> DataFrame:
    """The entity chart table of already scored daily series."""
    out = ts.entity_summary(scored)
    return out.select("tin", F.col("actual_sum").cast("decimal(24,3)").alias("actual_sum"), "expected_sum",
                      "n_anomalies", "max_abs_z")


def temporal_summary(spark: SparkSession, data_dir: str, baseline=DEFAULT_BASELINE,
                     evaluation=DEFAULT_EVALUATION, threshold: float = 3.0) -> DataFrame:
    """Per product group and evaluation day: actual and expected totals and the unusual series count."""
    return temporal_from_scores(daily_scores(spark, data_dir, baseline, evaluation, threshold))


def entity_summary(spark: SparkSession, data_dir: str, baseline=DEFAULT_BASELINE,
                   evaluation=DEFAULT_EVALUATION, threshold: float = 3.0) -> DataFrame:
    """Per taxpayer: totals, unusual series-days and the largest ``abs(z)`` in the evaluation window."""
    return entity_from_scores(daily_scores(spark, data_dir, baseline, evaluation, threshold))


_DAILY_SCORES_SQL = f"""
WITH {LINES_CTE},
l AS (SELECT {tin_sql('tin')} AS tin, product_group, CAST(receipt_time AS DATE) AS day, quantity FROM lines
      WHERE {tin_sql('tin')} IS NOT NULL AND product_group IS NOT NULL AND quantity IS NOT NULL
        AND receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2024-02-01'),
s AS (SELECT DISTINCT tin, product_group FROM l),
v AS (SELECT tin, product_group, day, sum(quantity) AS q FROM l GROUP BY ALL),
bcal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-12-30', INTERVAL 1 DAY) g(d)),
ecal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) g(d)),
b AS (SELECT s.tin, s.product_group, avg(CAST(coalesce(v.q, 0) AS DOUBLE)) AS mean,
             stddev_samp(CAST(coalesce(v.q, 0) AS DOUBLE)) AS std
      FROM s CROSS JOIN bcal LEFT JOIN v USING (tin, product_group, day) GROUP BY ALL),
e AS (SELECT s.tin, s.product_group, ecal.day, coalesce(v.q, 0) AS actual
      FROM s CROSS JOIN ecal LEFT JOIN v USING (tin, product_group, day)),
z AS (SELECT e.*, b.mean AS expected, CASE WHEN b.std > 0 THEN (CAST(e.actual AS DOUBLE) - b.mean) / b.std END AS z
      FROM e JOIN b USING (tin, product_group))
"""

TEMPORAL_SUMMARY_SQL = _DAILY_SCORES_SQL + """
SELECT product_group, day, CAST(sum(actual) AS DECIMAL(24,3)) AS actual_sum, sum(expected) AS expected_sum,
       count(*) FILTER (WHERE abs(z) > 3) AS n_anomalies
FROM z GROUP BY ALL
"""

ENTITY_SUMMARY_SQL = _DAILY_SCORES_SQL + """
SELECT tin, CAST(sum(actual) AS DECIMAL(24,3)) AS actual_sum, sum(expected) AS expected_sum,
       count(*) FILTER (WHERE abs(z) > 3) AS n_anomalies, max(abs(z)) AS max_abs_z
FROM z GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# The whole time-series analysis of one request.

DEFAULT_REQUEST = {
    "start_date": "2023-01-01", "end_date": "2023-12-30",
    "time_col": "RECEIPT_TIME_HOUR", "product_id_col": "PRODUCT_GROUP", "target_col": "QANTITY_sum",
    "ADG_code": ["2402.0", "2710.0"], "time_range": ["2023-12-01", "2024-03-01"],
    "plot_temporal": True, "plot_entity": True, "category_score": 0.5,
}


# Names a request may give its series columns, and the receipt columns they stand for.
TIME_COLUMNS = {"RECEIPT_TIME_HOUR": "receipt_time", "receipt_time": "receipt_time", "received_at": "received_at"}
PRODUCT_COLUMNS = {"PRODUCT_GROUP": "product_group", "product_group": "product_group", "adg_code": "adg_code"}
TARGET_COLUMNS = {"QANTITY_sum": "quantity", "quantity": "quantity", "amount_sum": "amount", "amount": "amount"}


def _column(params: Mapping, key: str, known: Mapping[str, str]) -> str:
    if params[key] not in known:
        raise ValueError(f"unknown {key} {params[key]!r}; known: {sorted(known)}")
    return known[params[key]]


def time_series_params(document: Mapping | str | None) -> dict:
    """Resolve a time-series parameter document (dict, JSON text or path) with its alias spellings.

    ``adg`` is ``ADG_code``; ``TINs`` may be a dictionary (its keys are the
    ids) or a list; absent keys take the standard report settings.
    """
    if document is None:
        doc: dict = {}
    elif isinstance(document, Mapping):
        doc = dict(document)
    elif isinstance(document, str) and document.lstrip().startswith("{"):
        doc = json.loads(document)
    else:
        with open(document, encoding="utf-8") as fh:
            doc = json.load(fh)
    p = {**DEFAULT_REQUEST, **doc}
    if "adg" in doc and "ADG_code" not in doc:
        p["ADG_code"] = doc["adg"]
    tins = doc.get("TINs", doc.get("TIN"))
    p["tins"] = list(tins.keys()) if isinstance(tins, Mapping) else tins
    p["codes"] = canonical_codes(p["ADG_code"])
    return p


def run_time_series(spark: SparkSession, data_dir: str, request: Mapping | str | None = None,
                    out: str | None = None, threshold: float = 3.0, slot: str = "weekday",
                    grain: str = "day") -> DataFrame:
    """Flag unusual daily or hourly (``grain``) sales per taxpayer and product group against a weekday baseline.

    Steps: taxpayer-code pairs qualify when their baseline share of the
    taxpayer's amount reaches ``category_score``; qualifying lines under the
    requested codes, with a product group and quantity, in either window,
    form daily series; each series is scored per evaluation day against the
    mean and sample deviation of the baseline days of the same weekday.
    The scored rows are written to ``<out>/scored`` and, when switched on,
    the chart tables to ``<out>/temporal`` and ``<out>/entity``; the written
    scored rows are returned. ``time_col``, ``product_id_col`` and
    ``target_col`` choose the receipt columns that make up the series;
    ``product_group`` then holds the chosen product column. Hourly rows have
    an ``hour`` in place of the ``day``.
    """
    p = time_series_params(request)
    b0, b1 = p["start_date"], p["end_date"]
    e0, e1 = p["time_range"]
    time_col = _column(p, "time_col", TIME_COLUMNS)
    product, target = _column(p, "product_id_col", PRODUCT_COLUMNS), _column(p, "target_col", TARGET_COLUMNS)
    t = Tables(spark, data_dir)

    # Shares over the baseline, all codes, non-NULL amounts.
    base_raw = filter_date_range(t.receipt_lines, time_col, b0, b1).where(F.col("amount").isNotNull())
    base = with_tin(distinct_lines(base_raw, ["tin", "adg_code", "amount"]))
    base = filter_entities(base, p["tins"])
    shares = category_share_of(base.withColumn("adg_code", normalize_product_code("adg_code")))
    qualifying = (shares.where(F.col("adg_code").isin(p["codes"])
                               & (F.col("share") >= F.lit(float(p["category_score"]))))
                  .select("tin", "adg_code"))

    raw = t.receipt_lines.where(in_range(time_col, b0, b1) | in_range(time_col, e0, e1))
    raw = filter_product_codes(raw, p["codes"]).where(F.col(product).isNotNull() & F.col(target).isNotNull())
    lines = with_tin(distinct_lines(raw, list(dict.fromkeys(["tin", time_col, "adg_code", product, target]))))
    lines = filter_entities(lines, p["tins"]).withColumn("adg_code", normalize_product_code("adg_code"))
    lines = lines.join(qualifying, ["tin", "adg_code"], "left_semi")

    sums = ts.aggregate_series(lines, grain, time_col, product, target)
    scored = ts.score_against_baseline(sums, (b0, b1), (e0, e1), grain=grain, slot=slot, threshold=threshold)
    scored = scored.select("tin", F.col("product").alias("product_group"), (F.to_date("bucket") if grain == "day" else F.col("bucket")).alias(grain),
                           F.col("actual").cast("decimal(24,3)").alias("actual"), "expected", "std", "z",
                           "is_anomaly")

    out = out or run_dir(spark, "time_series")
    scored.sortWithinPartitions("tin", "product_group", grain).write.mode("overwrite").parquet(f"{out}/scored")
    written = spark.read.schema(scored.schema).parquet(f"{out}/scored")
    as_series = written.select(F.col("tin"), F.col("product_group").alias("product"), F.col(grain).alias("bucket"),
                               "actual", "expected", "z", "is_anomaly")
    if p.get("plot_temporal"):
        ts.temporal_summary(as_series).withColumnRenamed("product", "product_group") \
            .withColumnRenamed("bucket", grain).write.mode("overwrite").parquet(f"{out}/temporal")
    if p.get("plot_entity"):
        ts.entity_summary(as_series).write.mode("overwrite").parquet(f"{out}/entity")
    return written


RUN_TIME_SERIES_SQL = f"""
WITH {LINES_CTE},
bl AS (SELECT {tin_sql('tin')} AS tin, {code_sql('adg_code')} AS code, amount FROM lines
       WHERE {tin_sql('tin')} IS NOT NULL AND amount IS NOT NULL
         AND receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2023-12-31'),
tot AS (SELECT tin, sum(amount) AS t FROM bl GROUP BY ALL),
q AS (SELECT bl.tin, code FROM bl JOIN tot USING (tin) WHERE code IN ('2402.0', '2710.0')
      GROUP BY bl.tin, code, tot.t HAVING tot.t <> 0 AND CAST(sum(amount) AS DOUBLE) / CAST(tot.t AS DOUBLE) >= 0.5),
l AS (SELECT {tin_sql('tin')} AS tin, product_group, CAST(receipt_time AS DATE) AS day, quantity FROM lines
      WHERE {tin_sql('tin')} IS NOT NULL AND product_group IS NOT NULL AND quantity IS NOT NULL
        AND receipt_time >= TIMESTAMP '2023-01-01' AND receipt_time < TIMESTAMP '2024-03-02'
        AND ({tin_sql('tin')}, {code_sql('adg_code')}) IN (SELECT (tin, code) FROM q)),
s AS (SELECT DISTINCT tin, product_group FROM l),
v AS (SELECT tin, product_group, day, sum(quantity) AS q FROM l GROUP BY ALL),
bcal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-12-30', INTERVAL 1 DAY) g(d)),
ecal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY) g(d)),
b AS (SELECT s.tin, s.product_group, isodow(bcal.day) AS wd, avg(CAST(coalesce(v.q, 0) AS DOUBLE)) AS mean,
             stddev_samp(CAST(coalesce(v.q, 0) AS DOUBLE)) AS std
      FROM s CROSS JOIN bcal LEFT JOIN v USING (tin, product_group, day) GROUP BY ALL),
e AS (SELECT s.tin, s.product_group, ecal.day, CAST(coalesce(v.q, 0) AS DECIMAL(24,3)) AS actual
      FROM s CROSS JOIN ecal LEFT JOIN v USING (tin, product_group, day)),
z AS (SELECT e.*, b.mean AS expected, b.std, CASE WHEN b.std > 0 THEN (CAST(e.actual AS DOUBLE) - b.mean) / b.std END AS z
      FROM e JOIN b ON b.tin = e.tin AND b.product_group = e.product_group AND b.wd = isodow(e.day))
SELECT tin, product_group, day, actual, expected, std, z, abs(z) > 3 AS is_anomaly FROM z
"""
