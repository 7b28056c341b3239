"""What an audit changes: reported revenue before and after it, next to taxpayers that were never audited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import capitalise
from taxlens.operators.cleaning import latest_reports, with_tin
from taxlens.operators.ranking import exact_medians
from taxlens.plans.sqlparts import LATEST_REPORTS_CTE, cap_sql, tin_sql
from taxlens.sources.tables import Tables

# Months compared on either side of the month in which an audit opens.
MONTHS = 6


def _sectors(registry: DataFrame) -> DataFrame:
    """Current sector of each taxpayer; of versions equally new, the smallest sector."""
    newest = F.struct(-F.unix_date("valid_from"), -F.unix_micros(F.col("recorded_at").cast("timestamp")), F.col("sector").isNull(), "sector")
    return with_tin(registry.withColumn("sector", capitalise("sector"))).groupBy("tin").agg(F.min(newest)["sector"].alias("sector"))


def _mean(first: int) -> Column:
    """Mean known revenue of MONTHS months, the first of which is `first` months from `month`."""
    months = F.transform(F.sequence(F.lit(first), F.lit(first + MONTHS - 1)), lambda i: F.try_element_at("revenue", F.add_months("month", i)))
    known = F.filter(months, lambda v: v.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(38,2)"), lambda a, v: (a + v).cast("decimal(38,2)"))
    return F.when(F.size(known) > 0, total.cast("double") / F.size(known))


def revenue_change(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """`cases` (tin, month) with before, after and change: mean monthly revenue on either side of the month."""
    # One entry for each month that a taxpayer reported.
    monthly = latest_reports(reports.select("tin", "period_month", "revision", "submitted_at", "report_id", "revenue"))
    series = monthly.groupBy("tin").agg(F.map_from_entries(F.collect_list(F.struct("period_month", "revenue"))).alias("revenue"))
    return (cases.join(series, "tin", "left").withColumns({"before": _mean(-MONTHS), "after": _mean(1)}).drop("revenue")
            .withColumn("change", F.when(F.col("before") != 0, F.col("after") / F.col("before") - 1)))


def audit_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit with the change in its taxpayer's revenue, and the median change of never-audited taxpayers of its sector over the same months."""
    t = Tables(spark, data_dir)
    sectors = _sectors(t.taxpayer_registry)
    audits = (with_tin(t.audit_outcomes).select("audit_id", "tin", "opened_on", F.trunc("opened_on", "month").alias("month"))
              .join(sectors, "tin", "left"))
    # A peer is looked at once for each month in which an audit of its sector opened.
    asked = audits.where("sector IS NOT NULL").select("sector", "month").distinct()
    peers = sectors.join(with_tin(t.audit_outcomes).select("tin"), "tin", "left_anti").join(asked, "sector")
    changes = revenue_change(peers, t.tax_reports).where("change IS NOT NULL").select("sector", "month", "change").checkpoint()
    usual = (changes.groupBy("sector", "month").agg(F.count("*").alias("n_peers"))
             .join(exact_medians(changes, ["sector", "month"], "change").withColumnRenamed("median", "peer_change"), ["sector", "month"]))
    return (revenue_change(audits, t.tax_reports).join(usual, ["sector", "month"], "left")
            .select("audit_id", "tin", "opened_on", "sector", "before", "after", "change", F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
                    "peer_change", (F.col("change") - F.col("peer_change")).alias("effect")))


AUDIT_EFFECT_SQL = f"""
WITH {LATEST_REPORTS_CTE},
s AS (SELECT tin, sector FROM (SELECT {tin_sql('tin')} AS tin, {cap_sql('sector')} AS sector,
             row_number() OVER (PARTITION BY {tin_sql('tin')} ORDER BY valid_from DESC, recorded_at DESC, {cap_sql('sector')} NULLS LAST) AS rn
      FROM taxpayer_registry) WHERE rn = 1 AND tin IS NOT NULL),
a AS (SELECT audit_id, {tin_sql('tin')} AS tin, opened_on, date_trunc('month', opened_on) AS month FROM audit_outcomes WHERE {tin_sql('tin')} IS NOT NULL),
c AS (SELECT tin, month FROM a UNION
      SELECT s.tin, o.month FROM s JOIN (SELECT DISTINCT sector, month FROM a JOIN s USING (tin)) o USING (sector)),
m AS (SELECT c.tin, c.month,
             avg(revenue) FILTER (WHERE period_month < c.month AND period_month >= c.month - INTERVAL 6 MONTH) AS before,
             avg(revenue) FILTER (WHERE period_month > c.month AND period_month <= c.month + INTERVAL 6 MONTH) AS after
      FROM c LEFT JOIN latest USING (tin) GROUP BY ALL),
d AS (SELECT *, CASE WHEN before <> 0 THEN after / before - 1 END AS change FROM m),
p AS (SELECT sector, month, count(*) AS n, median(change) AS change FROM d JOIN s USING (tin)
      WHERE change IS NOT NULL AND tin NOT IN (SELECT tin FROM a) GROUP BY ALL)
SELECT audit_id, tin, opened_on, s.sector, before, after, d.change, coalesce(p.n, 0) AS n_peers, p.change AS peer_change, d.change - p.change AS effect
FROM a JOIN d USING (tin, month) LEFT JOIN s USING (tin) LEFT JOIN p ON p.sector = s.sector AND p.month = a.month
"""
