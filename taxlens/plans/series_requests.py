"""Answer time-series requests, each from its own windows, codes and share limit, in one pass over the sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code
from taxlens.operators.cleaning import distinct_lines, with_tin
from taxlens.plans.sqlparts import LINES_CTE, code_sql, tin_sql
from taxlens.session import run_dir
from taxlens.sources.requests import clean_tins, is_json_object, json_keys, parse_requests
from taxlens.sources.tables import Tables

CASE = ["request_id", "tin"]
WINDOWS = ["start_date", "end_date", "range_start", "range_end"]

# Join keys over which the days of one taxpayer and code are dealt.
DAY_GROUPS = 16


def series_cases(requests: DataFrame) -> DataFrame:
    """One row per complete time-series request and taxpayer it names, with the request's parameters."""
    asked = requests.where((F.col("models_name") == "model_unsupervised_time_series") & is_json_object(F.col("input_json"))).distinct()
    stamps = asked.select("request_id", "usergroup_id", "added_by_user", F.explode(clean_tins(json_keys(F.col("input_json"), "TINs"))).alias("tin"))
    return (stamps.join(parse_requests(asked).select("request_id", "codes", "category_score", *WINDOWS), "request_id")
            .dropDuplicates(CASE))


def covered_lines(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct ``lines`` from the first to the last day that the cases of their taxpayer ask for, with canonical ``tin`` and ``adg_code``.

    Raw lines are dealt by taxpayer and ``day_group`` once. Copies of a line
    meet there, so that neither dropping them nor summing lines by day has to
    shuffle the lines again, and a large taxpayer spreads over many tasks.
    """
    periods = (cases.groupBy(F.col("tin").alias("taxpayer"))
               .agg(F.min(F.least("start_date", "range_start")).alias("first_day"), F.max(F.greatest("end_date", "range_end")).alias("last_day"))
               .withColumn("day_group", F.explode(F.sequence(F.lit(0), F.lit(DAY_GROUPS - 1)))))
    # Only exact copies may be dropped, so the raw number is kept where it is not written in the canonical way.
    dealt = with_tin(lines, target="taxpayer").withColumns({"tin": F.nullif("tin", "taxpayer"), "day_group": F.dayofmonth("receipt_time") % DAY_GROUPS})
    # A task holds its share of the periods, one short row for each join key, so that the lines need not be sorted.
    covered = dealt.join(periods.hint("shuffle_hash"), ["taxpayer", "day_group"]).where(F.to_date("receipt_time").between(F.col("first_day"), F.col("last_day")))
    return (distinct_lines(covered, ["taxpayer", "day_group", "tin", "receipt_time", "adg_code", "product_group", "amount", "quantity"])
            .withColumns({"tin": F.col("taxpayer"), "adg_code": normalize_product_code("adg_code")}).drop("taxpayer"))


def _days_on(weekday: str, first: str, last: str) -> Column:
    """Days from `first` to `last` that fall on a weekday (Monday 0)."""
    offset = F.pmod(F.col(weekday) - F.weekday(first), F.lit(7))
    return F.greatest(F.floor((F.datediff(last, first) - offset) / 7) + 1, F.lit(0)).cast("long")


def score_cases(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per case with at least one series: n_series, actual_sum, expected_sum, n_anomalies and max_abs_z.

    ``lines`` are the ``covered_lines`` of the cases.
    They are summed by day first, and a taxpayer's days are dealt over
    ``DAY_GROUPS`` join keys, so many requests for one large taxpayer spread
    over many tasks. Days without sales are counted from the calendar and
    never stored.
    """
    dealt = cases.withColumn("day_group", F.explode(F.sequence(F.lit(0), F.lit(DAY_GROUPS - 1))))
    in_base, in_range = F.col("day").between(F.col("start_date"), F.col("end_date")), F.col("day").between(F.col("range_start"), F.col("range_end"))
    daily = (lines.groupBy("tin", "day_group", "adg_code", "product_group", F.to_date("receipt_time").alias("day"))
             .agg(F.sum("amount").alias("amount"), F.sum("quantity").cast("decimal(18,3)").alias("quantity"))).checkpoint()

    totals = (dealt.join(daily.groupBy("tin", "day", "day_group").agg(F.sum("amount").alias("amount")), ["tin", "day_group"])
              .where(in_base).groupBy(*CASE).agg(F.sum("amount").alias("total")))
    hits = (dealt.withColumn("adg_code", F.explode("codes")).join(daily, ["tin", "adg_code", "day_group"])
            .where(in_base | in_range)
            .select(*CASE, *WINDOWS, "category_score", "adg_code", "product_group", "day", "amount", "quantity")).checkpoint()
    main_codes = (hits.where(in_base).groupBy(*CASE, "adg_code", "category_score").agg(F.sum("amount").alias("amount")).join(totals, CASE)
                  .where((F.col("total") != 0) & (F.try_divide(F.col("amount").cast("double"), F.col("total").cast("double")) >= F.col("category_score"))))

    values = (hits.where("product_group IS NOT NULL AND quantity IS NOT NULL").join(main_codes.select(*CASE, "adg_code"), [*CASE, "adg_code"], "left_semi")
              .groupBy(*CASE, *WINDOWS, "product_group", "day").agg(F.sum("quantity").cast("decimal(18,3)").alias("v")))
    v = F.col("v")
    slots = (values.groupBy(*CASE, *WINDOWS, "product_group", F.weekday("day").alias("slot"))
             .agg(F.sum(F.when(in_base, v)).alias("s1"), F.sum(F.when(in_base, v * v)).alias("s2"),
                  F.collect_list(F.when(in_range, v)).alias("actual"), F.sum(F.when(in_range, v)).alias("actual_sum"))
             .withColumns({"n": _days_on("slot", "start_date", "end_date"), "n_range": _days_on("slot", "range_start", "range_end"),
                           "s1": F.coalesce("s1", F.lit(0)), "s2": F.coalesce("s2", F.lit(0))}))
    n, s1, s2 = F.col("n"), F.col("s1"), F.col("s2")
    spread = F.when(n > 1, F.sqrt((s2 * n - s1 * s1).cast("double") / (n * (n - 1))))
    empty = F.col("n_range") - F.size("actual")
    scored = (slots.withColumns({"mean": F.when(n > 0, s1.cast("double") / n), "std": spread, "empty": empty})
              .withColumn("z", F.when(F.col("std") > 0, F.transform("actual", lambda a: F.abs((a.cast("double") - F.col("mean")) / F.col("std")))))
              .withColumn("z_empty", F.when((F.col("std") > 0) & (F.col("empty") > 0), F.abs(F.col("mean") / F.col("std")))))
    unusual = (F.coalesce(F.size(F.filter("z", lambda z: z > 3)), F.lit(0)) * F.col("z").isNotNull().cast("int")
               + F.when(F.col("z_empty") > 3, F.col("empty")).otherwise(0))
    series = scored.groupBy(*CASE, "product_group").agg(
        F.sum("actual_sum").alias("actual_sum"), F.sum(F.col("mean") * F.col("n_range")).alias("expected_sum"),
        F.sum(unusual).alias("n_anomalies"), F.max(F.greatest(F.array_max("z"), "z_empty")).alias("max_abs_z"))
    return series.groupBy(*CASE).agg(
        F.count("*").alias("n_series"), F.coalesce(F.sum("actual_sum"), F.lit(0)).cast("decimal(28,3)").alias("actual_sum"),
        F.sum("expected_sum").alias("expected_sum"), F.sum("n_anomalies").alias("n_anomalies"), F.max("max_abs_z").alias("max_abs_z"))


def answer_series_requests(requests: DataFrame, lines: DataFrame, dest: str) -> DataFrame:
    """Answer ``requests`` from raw receipt ``lines`` into the table at ``dest``, and return that table.

    Every request has its own partition, so answering it again replaces its
    own rows only. A taxpayer without any series gets counts of 0 and NULLs.
    """
    cases = series_cases(requests).checkpoint()
    out = (cases.select(*CASE, "usergroup_id", "added_by_user").join(score_cases(cases, covered_lines(cases, lines)), CASE, "left")
           .select(*CASE, F.coalesce("n_series", F.lit(0)).alias("n_series"), "actual_sum", "expected_sum",
                   F.coalesce("n_anomalies", F.lit(0)).cast("long").alias("n_anomalies"), "max_abs_z", "usergroup_id", "added_by_user"))
    (out.repartition("request_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_id").parquet(dest))
    return requests.sparkSession.read.schema(out.schema).parquet(dest).select(out.columns)


def score_series_requests(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """How unusual the sales of each requested taxpayer were in the time range of each request."""
    t = Tables(spark, data_dir)
    return answer_series_requests(t.run_requests, t.receipt_lines, dest or run_dir(spark, "series_requests"))


SCORE_SERIES_REQUESTS_SQL = f"""
WITH {LINES_CTE},
r AS (SELECT DISTINCT request_id, usergroup_id, added_by_user, input_json AS j FROM run_requests
      WHERE models_name = 'model_unsupervised_time_series' AND json_valid(input_json) AND json_type(input_json) = 'OBJECT'),
p AS (SELECT request_id, usergroup_id, added_by_user, CAST(j->>'$.start_date' AS DATE) AS b0, CAST(j->>'$.end_date' AS DATE) AS b1,
             CAST(j->>'$.time_range[0]' AS DATE) AS e0, CAST(j->>'$.time_range[1]' AS DATE) AS e1,
             CAST(j->>'$.category_score' AS DOUBLE) AS least, j FROM r),
c AS (SELECT DISTINCT request_id, {tin_sql('k')} AS tin, usergroup_id, added_by_user, b0, b1, e0, e1, least
      FROM (SELECT *, unnest(json_keys(j, '$.TINs')) AS k FROM p) WHERE {tin_sql('k')} IS NOT NULL),
codes AS (SELECT DISTINCT request_id, {code_sql('k')} AS code FROM (SELECT request_id, unnest(j->>'$.ADG_code[*]') AS k FROM p)),
l AS (SELECT {tin_sql('tin')} AS tin, {code_sql('adg_code')} AS code, product_group AS g, CAST(receipt_time AS DATE) AS day, amount, quantity FROM lines),
h AS (SELECT c.*, l.code, l.g, l.day, l.amount, l.quantity FROM c JOIN l USING (tin) WHERE l.day BETWEEN b0 AND b1 OR l.day BETWEEN e0 AND e1),
share AS (SELECT request_id, tin, code, sum(amount) AS a, sum(sum(amount)) OVER (PARTITION BY request_id, tin) AS total, any_value(least) AS least
          FROM h WHERE day BETWEEN b0 AND b1 GROUP BY request_id, tin, code),
q AS (SELECT request_id, tin, code FROM share JOIN codes USING (request_id, code) WHERE total <> 0 AND CAST(a AS DOUBLE) / CAST(total AS DOUBLE) >= least),
v AS (SELECT request_id, tin, g, day, sum(quantity) AS v FROM h JOIN q USING (request_id, tin, code)
      WHERE g IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT v.request_id, v.tin, v.g, b0, b1, e0, e1 FROM v JOIN c USING (request_id, tin)),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2021-12-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
f AS (SELECT s.*, cal.day, CAST(coalesce(v.v, 0) AS DOUBLE) AS v
      FROM s JOIN cal ON cal.day BETWEEN b0 AND b1 OR cal.day BETWEEN e0 AND e1 LEFT JOIN v USING (request_id, tin, g, day)),
b AS (SELECT request_id, tin, g, isodow(day) AS wd, avg(v) AS mean, stddev_samp(v) AS std FROM f WHERE day BETWEEN b0 AND b1 GROUP BY ALL),
z AS (SELECT f.request_id, f.tin, f.g, f.v, b.mean, CASE WHEN b.std > 0 THEN abs((f.v - b.mean) / b.std) END AS z
      FROM f LEFT JOIN b ON b.request_id = f.request_id AND b.tin = f.tin AND b.g = f.g AND b.wd = isodow(f.day) WHERE f.day BETWEEN e0 AND e1),
o AS (SELECT request_id, tin, count(DISTINCT g) AS n, sum(v) AS actual, sum(mean) AS expected, count(*) FILTER (WHERE z > 3) AS odd, max(z) AS z FROM z GROUP BY ALL)
SELECT c.request_id, c.tin, coalesce(o.n, 0) AS n_series, CAST(o.actual AS DECIMAL(28,3)) AS actual_sum, o.expected AS expected_sum,
       coalesce(o.odd, 0) AS n_anomalies, o.z AS max_abs_z, c.usergroup_id, c.added_by_user
FROM c LEFT JOIN o USING (request_id, tin)
"""
