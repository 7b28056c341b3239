"""Reports over tax reports, purchase invoices and audit outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions import normalize_tin, year_flag
from taxlens.operators.cleaning import attach_attribute, latest_reports, with_tin
from taxlens.operators.features import combine_by_key
from taxlens.plans.features import invoices_normalised, receipt_lines_clean
from taxlens.plans.sqlparts import CURRENT_REGISTRY_CTE, LATEST_REPORTS_CTE, LINES_CTE, tin_sql
from taxlens.sources.tables import Tables


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the month end to filing of each original monthly report, per taxpayer and year."""
    r = with_tin(Tables(spark, data_dir).tax_reports.where(F.col("revision") == 1))
    first = r.groupBy("tin", "period_month").agg(F.min("submitted_at").alias("submitted_at"))
    due = F.add_months(F.trunc("period_month", "month"), 1)
    delay = F.datediff(F.to_date("submitted_at"), due)
    return (first.groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
            .agg(F.count("*").alias("n_months"), F.avg(delay).cast("double").alias("mean_delay"),
                 F.max(delay).cast("int").alias("max_delay")))


FILING_DELAYS_SQL = f"""
WITH f AS (SELECT {tin_sql('tin')} AS tin, period_month, min(submitted_at) AS s FROM tax_reports
           WHERE revision = 1 AND {tin_sql('tin')} IS NOT NULL GROUP BY ALL),
d AS (SELECT tin, period_month,
             datediff('day', CAST(date_trunc('month', period_month) + INTERVAL 1 MONTH AS DATE), CAST(s AS DATE)) AS dl
      FROM f)
SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG, count(*) AS n_months, avg(dl) AS mean_delay,
       CAST(max(dl) AS INTEGER) AS max_delay
FROM d GROUP BY ALL
"""


def monthly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net monthly purchases per buyer: credit notes netted, cancelled invoices left out."""
    inv = invoices_normalised(spark, data_dir).where(F.col("status") != "cancelled")
    return (inv.groupBy(F.col("buyer_tin").alias("tin"), F.trunc("invoice_date", "month").alias("month"))
            .agg(F.sum("net_amount").alias("net_sum"), F.sum("vat_amount").alias("vat_sum"),
                 F.count("*").alias("n_invoices"), F.count_distinct("supplier_tin").alias("n_suppliers")))


MONTHLY_PURCHASES_SQL = f"""
SELECT {tin_sql('buyer_tin')} AS tin, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       sum(net_amount) AS net_sum, sum(vat_amount) AS vat_sum, count(*) AS n_invoices,
       count(DISTINCT {tin_sql('supplier_tin')}) AS n_suppliers
FROM purchase_invoices WHERE {tin_sql('buyer_tin')} IS NOT NULL AND status <> 'cancelled'
GROUP BY ALL
"""


def registered_tins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical taxpayer numbers present in the registry."""
    return with_tin(Tables(spark, data_dir).taxpayer_registry.select("tin")).distinct()


def unregistered_supplier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each buyer's yearly purchases from suppliers missing from the registry.

    Invoices are first summed per (buyer, year, supplier), so the registry
    lookup joins one row per trading pair instead of every invoice.
    """
    inv = invoices_normalised(spark, data_dir).where(F.col("status") != "cancelled")
    pairs = (inv.groupBy(F.col("buyer_tin").alias("tin"), year_flag("invoice_date").alias("TIME_FLAG"),
                         "supplier_tin")
             .agg(F.sum("net_amount").alias("net")))
    reg = registered_tins(spark, data_dir).select(F.col("tin").alias("supplier_tin"), F.lit(True).alias("reg"))
    tagged = pairs.join(reg, "supplier_tin", "left")
    unreg = F.col("reg").isNull()
    return (tagged.groupBy("tin", "TIME_FLAG")
            .agg(F.sum("net").cast("decimal(26,2)").alias("total_net"),
                 F.coalesce(F.sum(F.when(unreg, F.col("net"))), F.lit(0)).cast("decimal(26,2)").alias("unregistered_net"),
                 F.count_distinct(F.when(unreg, F.col("supplier_tin"))).alias("n_unregistered"))
            .withColumn("share", F.when(F.col("total_net") != 0,
                                        F.col("unregistered_net").cast("double") / F.col("total_net").cast("double")))
            .select("tin", "TIME_FLAG", "total_net", "unregistered_net", "share", "n_unregistered"))


UNREGISTERED_SUPPLIER_SHARE_SQL = f"""
WITH reg AS (SELECT DISTINCT {tin_sql('tin')} AS tin FROM taxpayer_registry WHERE {tin_sql('tin')} IS NOT NULL),
i AS (SELECT {tin_sql('buyer_tin')} AS tin, strftime(invoice_date, '%Y') AS TIME_FLAG,
             {tin_sql('supplier_tin')} AS s, net_amount FROM purchase_invoices
      WHERE {tin_sql('buyer_tin')} IS NOT NULL AND status <> 'cancelled'),
t AS (SELECT i.*, reg.tin IS NULL AS unreg FROM i LEFT JOIN reg ON reg.tin = i.s)
SELECT tin, TIME_FLAG, sum(net_amount) AS total_net,
       coalesce(sum(net_amount) FILTER (WHERE unreg), 0) AS unregistered_net,
       CASE WHEN sum(net_amount) <> 0 THEN CAST(coalesce(sum(net_amount) FILTER (WHERE unreg), 0) AS DOUBLE)
                                            / CAST(sum(net_amount) AS DOUBLE) END AS share,
       count(DISTINCT s) FILTER (WHERE unreg) AS n_unregistered
FROM t GROUP BY ALL
"""


def reported_vs_receipt_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported monthly revenue next to the month's cash-register sales, per taxpayer."""
    rep = latest_reports(Tables(spark, data_dir).tax_reports).select(
        "tin", F.col("period_month").alias("month"), F.col("revenue").alias("reported"), F.lit(True).alias("_r"))
    lines = receipt_lines_clean(spark, data_dir, ["receipt_time", "amount"])
    sales = (lines.groupBy("tin", F.trunc(F.to_date("receipt_time"), "month").alias("month"))
             .agg(F.sum("amount").alias("receipts_amount")))
    both = combine_by_key([rep, sales], ["tin", "month"]).drop("_r")
    r, s = F.col("reported"), F.col("receipts_amount")
    return both.select("tin", "month", "reported", "receipts_amount", (s - r).alias("gap"),
                       F.when(s != 0, r.cast("double") / s.cast("double")).alias("ratio"))


REPORTED_VS_RECEIPT_REVENUE_SQL = f"""
WITH {LATEST_REPORTS_CTE}, {LINES_CTE},
s AS (SELECT {tin_sql('tin')} AS tin, CAST(date_trunc('month', receipt_time) AS DATE) AS month,
             sum(amount) AS receipts_amount
      FROM lines WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL),
r AS (SELECT tin, period_month AS month, revenue AS reported FROM latest)
SELECT coalesce(r.tin, s.tin) AS tin, coalesce(r.month, s.month) AS month, r.reported, s.receipts_amount,
       s.receipts_amount - r.reported AS gap,
       CASE WHEN s.receipts_amount <> 0 THEN CAST(r.reported AS DOUBLE) / CAST(s.receipts_amount AS DOUBLE) END AS ratio
FROM r FULL OUTER JOIN s ON r.tin = s.tin AND r.month = s.month
"""


def audit_rate_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits, frauds, pending audits and the fraud rate among closed audits, per sector and year."""
    t = Tables(spark, data_dir)
    a = with_tin(t.audit_outcomes)
    per_tin = (a.groupBy("tin", "time_flag")
               .agg(F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("f"),
                    F.count_if(F.col("is_fraud").isNull()).alias("p")))
    tagged = attach_attribute(per_tin, t.taxpayer_registry, "sector", "sector")
    out = (tagged.groupBy("sector", "time_flag")
           .agg(F.sum("n").alias("n_audits"), F.sum("f").alias("n_fraud"), F.sum("p").alias("n_pending")))
    closed = F.col("n_audits") - F.col("n_pending")
    return out.withColumn("fraud_rate", F.when(closed > 0, F.col("n_fraud").cast("double") / closed.cast("double")))


AUDIT_RATE_BY_SECTOR_SQL = f"""
WITH {CURRENT_REGISTRY_CTE}
SELECT coalesce(cur.sector, 'UNKNOWN') AS sector, a.time_flag, count(*) AS n_audits,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, count(*) FILTER (WHERE is_fraud IS NULL) AS n_pending,
       CASE WHEN count(*) - count(*) FILTER (WHERE is_fraud IS NULL) > 0
            THEN CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE)
                 / (count(*) - count(*) FILTER (WHERE is_fraud IS NULL)) END AS fraud_rate
FROM audit_outcomes a LEFT JOIN cur ON cur.tin = {tin_sql('a.tin')}
WHERE {tin_sql('a.tin')} IS NOT NULL
GROUP BY ALL
"""


def invoice_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month: purchases its buyers declare from it next to the revenue it reports.

    A supplier whose buyers declare more purchases than it reports as
    revenue (``over_declared``) is a classic under-reporting signal.
    Invoices are summed per (supplier, month) before meeting the reports, so
    a supplier with many buyers reaches the join as one row per month.
    Cancelled invoices are left out; credit notes net.
    """
    inv = (Tables(spark, data_dir).purchase_invoices
           .withColumns({"buyer_tin": normalize_tin("buyer_tin"), "supplier_tin": normalize_tin("supplier_tin")})
           .where(F.col("buyer_tin").isNotNull() & F.col("supplier_tin").isNotNull()
                  & (F.col("status") != "cancelled")))
    declared = (inv.groupBy(F.col("supplier_tin").alias("tin"), F.trunc("invoice_date", "month").alias("month"))
                .agg(F.sum("net_amount").alias("declared_purchases"), F.count_distinct("buyer_tin").alias("n_buyers")))
    rep = latest_reports(Tables(spark, data_dir).tax_reports).select(
        "tin", F.col("period_month").alias("month"), F.col("revenue").alias("reported_revenue"))
    j = declared.join(rep, ["tin", "month"], "left")
    gap = F.col("declared_purchases") - F.col("reported_revenue")
    return j.select("tin", "month", "declared_purchases", "n_buyers", "reported_revenue", gap.alias("gap"),
                    F.coalesce(gap > 0, F.lit(True)).alias("over_declared"))


INVOICE_CHAIN_GAPS_SQL = f"""
WITH {LATEST_REPORTS_CTE},
d AS (SELECT {tin_sql('supplier_tin')} AS tin, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
             sum(net_amount) AS declared_purchases, count(DISTINCT {tin_sql('buyer_tin')}) AS n_buyers
      FROM purchase_invoices
      WHERE {tin_sql('buyer_tin')} IS NOT NULL AND {tin_sql('supplier_tin')} IS NOT NULL AND status <> 'cancelled'
      GROUP BY ALL)
SELECT d.tin, d.month, d.declared_purchases, d.n_buyers, l.revenue AS reported_revenue,
       d.declared_purchases - l.revenue AS gap, coalesce(d.declared_purchases - l.revenue > 0, true) AS over_declared
FROM d LEFT JOIN latest l ON l.tin = d.tin AND l.period_month = d.month
"""


def amended_report_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxpayer and year: months reported, months amended, their share and the revenue change of amendments.

    A month is amended when a revision above 1 exists. The change is the
    latest revision's revenue minus the original's (lowest revision, first
    submitted), summed over amended months with both values known.
    """
    r = with_tin(Tables(spark, data_dir).tax_reports)
    first_key = F.struct(-F.col("revision"), -F.unix_micros(F.col("submitted_at").cast("timestamp")),
                         -F.col("report_id"))
    last_key = F.struct(F.col("revision"), F.col("submitted_at"), -F.col("report_id"))
    per_month = (r.groupBy("tin", "period_month")
                 .agg(F.max("revision").alias("max_rev"), F.max_by("revenue", first_key).alias("original"),
                      F.max_by("revenue", last_key).alias("latest")))
    amended = F.col("max_rev") > 1
    return (per_month.groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
            .agg(F.count("*").alias("n_months"), F.count_if(amended).alias("n_amended"),
                 F.sum(F.when(amended, F.col("latest") - F.col("original"))).alias("revenue_change"))
            .withColumn("amended_share", F.col("n_amended") / F.col("n_months"))
            .select("tin", "TIME_FLAG", "n_months", "n_amended", "amended_share", "revenue_change"))


AMENDED_REPORT_RATE_SQL = f"""
WITH r AS (SELECT * REPLACE ({tin_sql('tin')} AS tin) FROM tax_reports WHERE {tin_sql('tin')} IS NOT NULL),
m AS (SELECT tin, period_month, max(revision) AS max_rev,
             arg_min_null(revenue, (revision, submitted_at, report_id)) AS original,
             arg_max_null(revenue, (revision, submitted_at, -report_id)) AS latest
      FROM r GROUP BY ALL)
SELECT tin, strftime(period_month, '%Y') AS TIME_FLAG, count(*) AS n_months,
       count(*) FILTER (WHERE max_rev > 1) AS n_amended,
       CAST(count(*) FILTER (WHERE max_rev > 1) AS DOUBLE) / count(*) AS amended_share,
       sum(CASE WHEN max_rev > 1 THEN latest - original END) AS revenue_change
FROM m GROUP BY ALL
"""


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a taxpayer sold through its cash registers but filed no monthly report.

    One row per such (tin, month) with the month's line count and sales
    amount, and ``last_filed_month``, the latest earlier month the taxpayer
    did report (NULL if none): the list a compliance team works through to
    chase non-filers. Any revision counts as filed. Sales and filed months
    are each reduced to (tin, month) rows before they meet, so the
    look-back is a window over one taxpayer's months (a few dozen rows),
    never over its lines.
    """
    lines = receipt_lines_clean(spark, data_dir, ["receipt_time", "amount"])
    sales = (lines.groupBy("tin", F.trunc(F.to_date("receipt_time"), "month").alias("month"))
             .agg(F.count("*").alias("n_lines"), F.sum("amount").alias("receipts_amount"),
                  F.lit(False).alias("filed")))
    filed = (with_tin(Tables(spark, data_dir).tax_reports.select("tin", "period_month"))
             .select("tin", F.trunc("period_month", "month").alias("month"),
                     F.lit(None).cast("long").alias("n_lines"),
                     F.lit(None).cast(sales.schema["receipts_amount"].dataType).alias("receipts_amount"),
                     F.lit(True).alias("filed")))
    months = (sales.unionByName(filed).groupBy("tin", "month")
              .agg(F.max("filed").alias("filed"), F.max("n_lines").alias("n_lines"),
                   F.first("receipts_amount", ignorenulls=True).alias("receipts_amount")))
    before = Window.partitionBy("tin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("filed"), F.col("month"))).over(before)
    return (months.withColumn("last_filed_month", last)
            .where(~F.col("filed") & F.col("n_lines").isNotNull())
            .select("tin", "month", "n_lines", "receipts_amount", "last_filed_month"))


MISSING_REPORTS_SQL = f"""
WITH {LINES_CTE},
s AS (SELECT {tin_sql('tin')} AS tin, CAST(date_trunc('month', receipt_time) AS DATE) AS month,
             count(*) AS n_lines, sum(amount) AS receipts_amount
      FROM lines WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT {tin_sql('tin')} AS tin, CAST(date_trunc('month', period_month) AS DATE) AS month
      FROM tax_reports WHERE {tin_sql('tin')} IS NOT NULL)
SELECT s.tin, s.month, s.n_lines, s.receipts_amount,
       (SELECT max(r2.month) FROM r r2 WHERE r2.tin = s.tin AND r2.month < s.month) AS last_filed_month
FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tin = s.tin AND r.month = s.month)
"""
