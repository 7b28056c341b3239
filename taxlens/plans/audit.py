"""Audit and fraud jobs: training sets, the risk model, shortlists, metrics and scored requests."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import profitability, year_flag
from taxlens.operators import audit as au
from taxlens.operators.cleaning import attach_attribute, current_registry, distinct_lines, latest_reports, with_tin
from taxlens.operators.features import combine_by_key
from taxlens.operators.ranking import global_row_number, top_k_per_group
from taxlens.operators.filters import filter_period, year_bounds
from taxlens.plans.features import invoices_normalised
from taxlens.plans.sqlparts import CURRENT_REGISTRY_CTE, LATEST_REPORTS_CTE, tin_sql
from taxlens.session import run_concurrently, run_dir
from taxlens.sources.requests import clean_tins, is_json_object, json_list
from taxlens.sources.tables import Tables


def entity_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-years with any report month, receipt line or invoice as buyer, with report-month and receipt counts."""
    t = Tables(spark, data_dir)
    rep = (with_tin(t.tax_reports.select("tin", "period_month"))
           .groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
           .agg(F.count_distinct("period_month").alias("n_report_months")))
    rec = (with_tin(t.receipt_lines.select("tin", "receipt_id", "receipt_time"))
           .groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
           .agg(F.count_distinct("receipt_id").alias("n_receipts")))
    inv = (invoices_normalised(spark, data_dir)
           .groupBy(F.col("buyer_tin").alias("tin"), year_flag("invoice_date").alias("TIME_FLAG"))
           .agg(F.lit(True).alias("_inv")))
    both = combine_by_key([rep, rec, inv])
    return both.select("tin", "TIME_FLAG", F.coalesce("n_report_months", F.lit(0)).alias("n_report_months"),
                       F.coalesce("n_receipts", F.lit(0)).alias("n_receipts"))


def training_set(spark: SparkSession, data_dir: str, before: str = "2024") -> DataFrame:
    """Known audit outcomes before ``before`` paired with entity-years that have any activity."""
    audits = with_tin(Tables(spark, data_dir).audit_outcomes)
    pairs = au.training_pairs(entity_years(spark, data_dir), audits, before)
    return pairs.select("tin", "TIME_FLAG", "is_fraud", "audit_type", "n_report_months", "n_receipts")


TRAINING_SET_SQL = f"""
WITH rep AS (SELECT {tin_sql('tin')} AS tin, strftime(period_month, '%Y') AS TIME_FLAG,
                    count(DISTINCT period_month) AS m FROM tax_reports WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL),
rec AS (SELECT {tin_sql('tin')} AS tin, CAST(year(receipt_time) AS VARCHAR) AS TIME_FLAG, count(DISTINCT receipt_id) AS r
        FROM receipt_lines WHERE {tin_sql('tin')} IS NOT NULL GROUP BY ALL),
inv AS (SELECT DISTINCT {tin_sql('buyer_tin')} AS tin, strftime(invoice_date, '%Y') AS TIME_FLAG FROM purchase_invoices
        WHERE {tin_sql('buyer_tin')} IS NOT NULL),
k AS (SELECT tin, TIME_FLAG FROM rep UNION SELECT tin, TIME_FLAG FROM rec UNION SELECT tin, TIME_FLAG FROM inv),
a AS (SELECT {tin_sql('tin')} AS tin, time_flag AS TIME_FLAG, is_fraud, audit_type FROM audit_outcomes
      WHERE is_fraud IS NOT NULL AND time_flag < '2024')
SELECT a.tin, a.TIME_FLAG, CAST(a.is_fraud AS INTEGER) AS is_fraud, a.audit_type,
       coalesce(rep.m, 0) AS n_report_months, coalesce(rec.r, 0) AS n_receipts
FROM a JOIN k USING (tin, TIME_FLAG) LEFT JOIN rep USING (tin, TIME_FLAG) LEFT JOIN rec USING (tin, TIME_FLAG)
"""


def audit_features(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """What the risk model looks at, per entity-year with any report, receipt line or invoice, written under ``out``.

    Log-scaled reported revenue and receipt sales, receipt sales relative to
    reported revenue, the profit margin, the shares of return lines and of
    cancelled invoices among purchases, and the current sector and region.
    """
    t = Tables(spark, data_dir)
    rep = (latest_reports(t.tax_reports).groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
           .agg(F.sum("revenue").alias("A41"), F.sum("cost").alias("cost")))
    lines = with_tin(distinct_lines(t.receipt_lines, ["tin", "receipt_time", "amount", "quantity"]))
    rec = (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
           .agg(F.sum("amount").cast("double").alias("sales"),
                F.avg(F.when(F.col("quantity") < 0, 1.0).otherwise(0.0)).alias("return_rate")))
    inv = (invoices_normalised(spark, data_dir)
           .groupBy(F.col("buyer_tin").alias("tin"), year_flag("invoice_date").alias("TIME_FLAG"))
           .agg(F.avg(F.when(F.col("status") == "cancelled", 1.0).otherwise(0.0)).alias("cancelled_share")))
    registered = current_registry(t.taxpayer_registry).select("tin", "sector", F.col("region_code").alias("REGION_CODE"))
    a41 = F.col("A41").cast("double")
    table = (combine_by_key([rep, rec, inv]).join(registered, "tin", "left").fillna("UNKNOWN", ["sector", "REGION_CODE"])
             .select("tin", "TIME_FLAG", F.log1p(F.greatest(a41, F.lit(0.0))).alias("log_A41"),
                     F.log1p(F.greatest(F.col("sales"), F.lit(0.0))).alias("log_sales"),
                     F.when(a41 > 0, F.col("sales") / a41).alias("sales_to_reported"),
                     profitability("A41", "cost").alias("profitability"), "return_rate", "cancelled_share", "sector", "REGION_CODE"))
    table.write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.schema(table.schema).parquet(f"{out}/audit")


def fit_risk_model(spark: SparkSession, features: DataFrame, audits: DataFrame, before: str) -> PipelineModel:
    """Fit the risk pipeline on known outcomes of periods before ``before``."""
    return au.train_risk_model(au.training_pairs(features, audits, before))


def train_risk_model(spark: SparkSession, data_dir: str, before: str = "2024",
                     model_path: str | None = None) -> DataFrame:
    """Fit and save the class-weighted fraud classifier; return its coefficients."""
    feats = audit_features(spark, data_dir, run_dir(spark, "risk_features"))
    audits = with_tin(Tables(spark, data_dir).audit_outcomes)
    model = fit_risk_model(spark, feats, audits, before)
    model.write().overwrite().save(model_path or run_dir(spark, "risk_model"))
    return spark.createDataFrame(au.coefficients(model), "feature string, coefficient double")


def year_margin_score(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Per taxpayer: ``1 - (A41 - cost) / A41`` over the year's latest reports; NULL without a margin."""
    rep = Tables(spark, data_dir).tax_reports
    lo, hi = year_bounds(year)
    rep = rep.where((F.col("period_month") >= F.to_date(lo)) & (F.col("period_month") < F.to_date(hi)))
    y = latest_reports(rep).groupBy("tin").agg(F.sum("revenue").alias("A41"), F.sum("cost").alias("cost"))
    a, c = F.col("A41"), F.col("cost")
    return y.select("tin", F.when(a != 0, F.lit(1.0) - (a - c).cast("double") / a.cast("double")).alias("score"))


_MARGIN_SQL = f"""
{LATEST_REPORTS_CTE},
y AS (SELECT tin, sum(revenue) AS A41, sum(cost) AS cost FROM latest WHERE year(period_month) = 2023 GROUP BY ALL),
sc AS (SELECT tin, CASE WHEN A41 <> 0 THEN 1.0 - CAST(A41 - cost AS DOUBLE) / CAST(A41 AS DOUBLE) END AS score FROM y)
"""


def rank_audit_candidates(spark: SparkSession, data_dir: str, year: str = "2023", k: int = 10) -> DataFrame:
    """Top k taxpayers per sector by a margin-based risk score, ties to the smaller tin."""
    sc = year_margin_score(spark, data_dir, year).where(F.col("score").isNotNull())
    tagged = attach_attribute(sc, Tables(spark, data_dir).taxpayer_registry, "sector", "sector")
    top = top_k_per_group(tagged, ["sector"], [F.col("score").desc(), F.col("tin")], k, salt_key="tin")
    return top.select("sector", "rank", "tin", "score")


RANK_AUDIT_CANDIDATES_SQL = f"""
WITH {_MARGIN_SQL}, {CURRENT_REGISTRY_CTE},
t AS (SELECT coalesce(cur.sector, 'UNKNOWN') AS sector, sc.tin, sc.score FROM sc LEFT JOIN cur USING (tin)
      WHERE sc.score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY score DESC, tin) AS rank FROM t)
SELECT sector, CAST(rank AS INTEGER) AS rank, tin, score FROM r WHERE rank <= 10
"""


def evaluate_risk(spark: SparkSession, data_dir: str, year: str = "2023", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and ROC AUC of the margin score against the year's audits."""
    sc = year_margin_score(spark, data_dir, year).where(F.col("score").isNotNull())
    audits = (with_tin(Tables(spark, data_dir).audit_outcomes)
              .where((F.col("time_flag") == str(year)) & F.col("is_fraud").isNotNull())
              .select("tin", F.col("is_fraud").cast("int").alias("label")))
    return au.evaluate_scores(audits.join(sc, "tin"), "score", "label", threshold)


EVALUATE_RISK_SQL = f"""
WITH {_MARGIN_SQL},
c AS (SELECT sc.score, CAST(a.is_fraud AS INTEGER) AS label FROM audit_outcomes a JOIN sc ON sc.tin = {tin_sql('a.tin')}
      WHERE a.time_flag = '2023' AND a.is_fraud IS NOT NULL AND sc.score IS NOT NULL),
m AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn FROM c),
auc AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
               / ((SELECT count(*) FROM c WHERE label = 1) * (SELECT count(*) FROM c WHERE label = 0)) AS auc
        FROM c p, c n WHERE p.label = 1 AND n.label = 0)
SELECT tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, auc.auc FROM m, auc
"""


# Risk of a taxpayer when no audit outcome is known that a model could learn from.
PRIOR_RISK = 0.5


def run_audit(spark: SparkSession, data_dir: str, year: str = "2024", tins: DataFrame | list[str] | None = None,
              model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Train on past outcomes, score requested taxpayers for one year and rank them by risk.

    By default every registered taxpayer is requested; ``tins`` narrows that
    to a list or a table of taxpayer numbers. Without known outcomes before
    the year everyone gets ``PRIOR_RISK``. Writes the model (or
    reuses the one at ``model_path`` when it exists), the ranked scores and
    held-out metrics (a model fitted before the previous year, scored on that
    year's audits) under ``out``; returns the ranked scores.
    """
    out = out or run_dir(spark, "audit")
    t = Tables(spark, data_dir)
    feats = audit_features(spark, data_dir, f"{out}/features")
    audits = with_tin(t.audit_outcomes)
    if isinstance(tins, list):
        tins = with_tin(spark.createDataFrame([(str(x),) for x in tins], "tin string"))
    requested = (tins if tins is not None else with_tin(t.taxpayer_registry.select("tin"))).select("tin").distinct()

    def score_year() -> None:
        model = _load_or_fit(spark, model_path or f"{out}/model", feats, audits, str(year))
        of_year = filter_period(feats, [year])
        have = of_year.join(requested, "tin", "left_semi")
        scored = (au.score_risk(model, have, keep=["tin"]) if model else have.select("tin", F.lit(PRIOR_RISK).alias("risk"))).checkpoint(eager=True)
        ranked = global_row_number(scored, [F.col("risk").desc(), F.col("tin")], "rank").withColumn("rank", F.col("rank").cast("int"))
        (requested.join(ranked, "tin", "left")
         .select("tin", F.lit(str(year)).alias("time_flag"), "risk", "rank",
                 F.when(F.col("risk").isNotNull(), "scored").otherwise("no_features").alias("status"))
         .write.mode("overwrite").parquet(f"{out}/scores"))

    def held_out_metrics() -> None:
        prev = str(int(year) - 1)
        known = au.training_pairs(feats, audits, prev)
        if known.isEmpty():
            return
        held = au.train_risk_model(known)
        test = au.training_pairs(filter_period(feats, [prev]), audits, year)
        metrics = au.evaluate_scores(au.score_risk(held, test, keep=["tin", "is_fraud"]), "risk", "is_fraud")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics")

    # The scoring model and the held-out model are independent fits over the
    # same written features; they run as concurrent Spark jobs.
    run_concurrently(spark, [score_year, held_out_metrics])
    schema = "tin string, time_flag string, risk double, rank int, status string"
    return spark.read.schema(schema).parquet(f"{out}/scores")


def _load_or_fit(spark: SparkSession, path: str, feats: DataFrame, audits: DataFrame, year: str) -> PipelineModel | None:
    """The saved model at ``path``, or else one fitted on outcomes before ``year`` and saved there; None without any."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "metadata")):
        return PipelineModel.load(path)
    known = au.training_pairs(feats, audits, year)
    if known.isEmpty():
        return None
    model = au.train_risk_model(known)
    model.write().overwrite().save(path)
    return model


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(request_id, tin, time_flag)`` for every taxpayer of every complete supervised-model request."""
    reqs = Tables(spark, data_dir).run_requests
    doc = F.col("input_json")
    ok = reqs.where((F.col("models_name") == "supervised_model") & is_json_object(doc))
    return ok.select("request_id", F.explode(clean_tins(json_list(doc, "TIN"))).alias("tin"),
                     F.get_json_object(doc, "$.TIME_FLAGS").alias("time_flag"))


def score_audit_requests(spark: SparkSession, data_dir: str, model_paths: dict[str, str] | None = None,
                         out: str | None = None) -> DataFrame:
    """Risk of each requested taxpayer for the requested year, from a model of earlier outcomes.

    One model per distinct requested year (a short list), trained on known
    outcomes strictly before that year, or loaded from ``model_paths[year]``.
    Taxpayers without activity in the year get ``no_features``. In a year with
    no known outcome before it everyone else gets ``PRIOR_RISK`` and
    ``no_model``, since that risk rests on nothing.
    """
    out = out or run_dir(spark, "audit_requests")
    t = Tables(spark, data_dir)
    feats = audit_features(spark, data_dir, f"{out}/features")
    audits = with_tin(t.audit_outcomes)
    req = audit_requests(spark, data_dir).checkpoint(eager=True)
    years = sorted(r["time_flag"] for r in req.select("time_flag").distinct().collect() if r["time_flag"])
    fit_years = [y for y in years
                 if (model_paths or {}).get(y) or au.training_pairs(feats, audits, y).limit(1).count() > 0]
    # One model per requested year, fitted (or loaded) concurrently.
    models = dict(zip(fit_years, run_concurrently(spark, [
        (lambda y=y: _load_or_fit(spark, (model_paths or {}).get(y, f"{out}/model_{y}"), feats, audits, y))
        for y in fit_years])))
    first_known = audits.where("is_fraud IS NOT NULL").agg(F.min("time_flag")).first()[0]
    parts = []
    for y in years:
        wanted = req.where(F.col("time_flag") == y)
        have = filter_period(feats, [y]).join(wanted.select("tin").distinct(), "tin", "left_semi")
        if y not in models:
            # No known outcome precedes the year: there is nothing to learn from.
            scored = have.select("tin", F.lit(PRIOR_RISK).alias("risk"))
        else:
            scored = au.score_risk(models[y], have, keep=["tin"])
        present = have.select("tin", F.lit(True).alias("_has"))
        parts.append(wanted.join(scored, "tin", "left").join(present, "tin", "left"))
    if not parts:
        return spark.createDataFrame([], "request_id long, tin string, time_flag string, risk double, status string")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    nulls = req.where(F.col("time_flag").isNull()).select("request_id", "tin", "time_flag",
                                                          F.lit(None).cast("double").alias("risk"),
                                                          F.lit(None).cast("boolean").alias("_has"))
    allp = allp.unionByName(nulls)
    return allp.select("request_id", "tin", "time_flag", "risk",
                       F.when(~F.coalesce("_has", F.lit(False)), "no_features")
                       .when(~F.col("time_flag").isin(list(models)) & ~F.coalesce(F.lit(first_known) < F.col("time_flag"), F.lit(False)), "no_model")
                       .otherwise("scored").alias("status"))
