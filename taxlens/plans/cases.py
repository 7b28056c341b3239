"""Audit cases as they stood when the audit opened, so that models learn from nothing that came in later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import capitalise, year_flag
from taxlens.operators.cleaning import distinct_lines, with_tin
from taxlens.plans.sqlparts import LINES_CTE, cap_sql, tin_sql
from taxlens.sources.tables import Tables

CASE = ["tin", "time_flag", "opened_on"]


def known_reports(cases: DataFrame, reports: DataFrame) -> DataFrame:
    """Per case: revenue (A41), cost and months from the reports known by then, and how many came later."""
    known = F.coalesce(F.col("submitted_at") < F.col("opened_on"), F.lit(False))
    latest = F.struct("revision", "submitted_at", -F.col("report_id"))
    months = (with_tin(reports).withColumn("time_flag", year_flag("period_month")).join(cases, ["tin", "time_flag"])
              .groupBy(*CASE, "period_month")
              .agg(F.max_by(F.struct("revenue", "cost"), F.when(known, latest)).alias("r"),
                   F.max(known).alias("known"), F.count_if(~known).alias("later")))
    return months.groupBy(*CASE).agg(F.sum("r.revenue").alias("A41"), F.sum("r.cost").alias("cost"),
                                     F.count_if("known").alias("n_months"), F.sum("later").alias("n_later_reports"))


def known_receipts(cases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per case: amount of the year's receipt lines that had arrived by then.

    Only lines of the cases' taxpayers are looked at. They are summed by day
    of arrival before they meet the cases, so a taxpayer with very many lines
    brings a few hundred rows to the join.
    """
    theirs = with_tin(lines.where("amount IS NOT NULL")).join(cases.select("tin").distinct(), "tin", "left_semi")
    daily = (distinct_lines(theirs, ["tin", "receipt_time", "received_at", "amount"])
             .groupBy("tin", year_flag("receipt_time").alias("time_flag"), F.to_date("received_at").alias("day"))
             .agg(F.sum("amount").alias("amount")))
    return (daily.join(cases, ["tin", "time_flag"]).where("day < opened_on")
            .groupBy(*CASE).agg(F.sum("amount").cast("decimal(24,2)").alias("receipts_amount")))


def known_purchases(cases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per case: the year's purchase invoices issued by then, and the share of cancelled ones."""
    return (with_tin(invoices, "buyer_tin").withColumn("time_flag", year_flag("invoice_date")).join(cases, ["tin", "time_flag"]).where("issued_at < opened_on")
            .groupBy(*CASE).agg(F.count("*").alias("n_invoices"), F.avg((F.col("status") == "cancelled").cast("int")).alias("cancelled_share")))


def known_registration(cases: DataFrame, registry: DataFrame) -> DataFrame:
    """Per case: sector and region of the registry version in force and recorded by then."""
    rows = with_tin(registry).select("tin", "valid_from", "recorded_at", capitalise("sector").alias("sector"), "region_code")
    return (rows.join(cases, "tin").where("recorded_at < opened_on AND valid_from <= opened_on")
            .groupBy(*CASE).agg(F.max_by(F.struct("sector", "region_code"), F.struct("valid_from", "recorded_at")).alias("r"))
            .select(*CASE, "r.*"))


def audit_case_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit, pending ones included, with what was known about the taxpayer before the day it opened.

    Sums and attributes are NULL and counts 0 where nothing was known.
    """
    t = Tables(spark, data_dir)
    audits = (with_tin(t.audit_outcomes).select("audit_id", *CASE, F.col("is_fraud").cast("int").alias("is_fraud"))
              .distinct().checkpoint())
    cases = audits.select(*CASE).distinct()
    out = audits
    for known in (known_reports(cases, t.tax_reports), known_receipts(cases, t.receipt_lines), known_registration(cases, t.taxpayer_registry)):
        out = out.join(known, CASE, "left")
    return out.select("audit_id", *CASE, "is_fraud", "A41", "cost", F.coalesce("n_months", F.lit(0)).alias("n_months"),
                      F.coalesce("n_later_reports", F.lit(0)).alias("n_later_reports"), "receipts_amount", "sector", "region_code")


AUDIT_CASE_SNAPSHOT_SQL = f"""
WITH {LINES_CTE},
a AS (SELECT DISTINCT audit_id, {tin_sql('tin')} AS tin, time_flag, opened_on, CAST(is_fraud AS INTEGER) AS is_fraud
      FROM audit_outcomes WHERE {tin_sql('tin')} IS NOT NULL),
r AS (SELECT a.audit_id, r.*, coalesce(r.submitted_at < a.opened_on, false) AS known
      FROM a JOIN tax_reports r ON {tin_sql('r.tin')} = a.tin AND strftime(r.period_month, '%Y') = a.time_flag),
best AS (SELECT *, row_number() OVER (PARTITION BY audit_id, period_month ORDER BY revision DESC, submitted_at DESC, report_id) AS rn
         FROM r WHERE known),
m AS (SELECT audit_id, sum(revenue) AS A41, sum(cost) AS cost, count(*) AS n FROM best WHERE rn = 1 GROUP BY ALL),
late AS (SELECT audit_id, count(*) AS n FROM r WHERE NOT known GROUP BY ALL),
s AS (SELECT a.audit_id, sum(l.amount) AS amount FROM a JOIN lines l ON {tin_sql('l.tin')} = a.tin
      AND CAST(year(l.receipt_time) AS VARCHAR) = a.time_flag AND l.received_at < a.opened_on GROUP BY ALL),
g AS (SELECT a.audit_id, {cap_sql('g.sector')} AS sector, g.region_code,
             row_number() OVER (PARTITION BY a.audit_id ORDER BY g.valid_from DESC, g.recorded_at DESC) AS rn
      FROM a JOIN taxpayer_registry g ON {tin_sql('g.tin')} = a.tin AND g.recorded_at < a.opened_on AND g.valid_from <= a.opened_on)
SELECT a.audit_id, a.tin, a.time_flag, a.opened_on, a.is_fraud, m.A41, m.cost, coalesce(m.n, 0) AS n_months,
       coalesce(late.n, 0) AS n_later_reports, s.amount AS receipts_amount, g.sector, g.region_code
FROM a LEFT JOIN m USING (audit_id) LEFT JOIN late USING (audit_id) LEFT JOIN s USING (audit_id)
LEFT JOIN g ON g.audit_id = a.audit_id AND g.rn = 1
"""
