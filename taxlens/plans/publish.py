"""Run an analysis for a request and publish one score per taxpayer for dashboards.

Every analysis ends in the same table, so a dashboard can show them side by
side: ``run_id, tin, cluster, score`` and the title, user group and author
that the request names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.cleaning import with_tin
from taxlens.operators.timeseries import entity_summary
from taxlens.plans.audit import run_audit
from taxlens.plans.clustering import run_clustering
from taxlens.plans.timeseries import run_time_series, time_series_params
from taxlens.session import run_dir
from taxlens.sources.sinks import STAMP_COLUMNS, publish_results, read_published

STAMPS = {"usergroup_id": "7", "added_by_user": "analyst_001"}
TAXPAYERS = ["00000001", "00000006", "00000007"]

# The standing dashboards: run name, analysis and request.
STANDING_RUNS = {
    "audit": ("supervised_model", {"TIN": TAXPAYERS, "TIME_FLAGS": "2023", **STAMPS}),
    "series": ("model_unsupervised_time_series", {
        "TIN": TAXPAYERS, "start_date": "2023-01-01", "end_date": "2023-12-30", "time_range": ["2023-12-01", "2024-03-01"],
        "ADG_code": ["2402", "2710"], "time_col": "RECEIPT_TIME_HOUR", "product_id_col": "PRODUCT_GROUP",
        "target_col": "QANTITY_sum", "category_score": 0.5, **STAMPS}),
    "peers": ("unsupervised_model", {
        "year": "2024", "ADG_code": ["2402.0", "2710.0"], "sector_columns": ["level1"], "employee_columns": ["AVG_N_EMPLOYEES"],
        "revenue_columns": ["A41"], "target_column": "productivity", **STAMPS}),
}


def _scores(df: DataFrame, score: str, cluster: str = "CAST(NULL AS INT)") -> DataFrame:
    return df.select("tin", F.expr(cluster).cast("int").alias("cluster"), F.expr(score).cast("double").alias("score"))


def fraud_risk(spark: SparkSession, data_dir: str, request: Mapping) -> DataFrame:
    """Risk of each requested taxpayer in the requested year; NULL without activity in it."""
    return _scores(run_audit(spark, data_dir, str(request["TIME_FLAGS"]), list(request["TIN"])), "risk")


def unusual_hours(spark: SparkSession, data_dir: str, request: Mapping) -> DataFrame:
    """Unusual hours of each requested taxpayer in the requested range; NULL without a series to judge."""
    scored = run_time_series(spark, data_dir, {**request, "plot_temporal": False, "plot_entity": False}, slot="hour", grain="hour")
    asked = with_tin(spark.createDataFrame([(str(t),) for t in time_series_params(request)["tins"]], "tin string")).distinct()
    return _scores(asked.join(entity_summary(scored), "tin", "left"), "n_anomalies")


def peer_scores(spark: SparkSession, data_dir: str, request: Mapping) -> DataFrame:
    """Cluster of each taxpayer trading under the requested codes, and its z-score within it."""
    return _scores(run_clustering(spark, data_dir, request), "z", "cluster")


ANALYSES: dict[str, Callable[[SparkSession, str, Mapping], DataFrame]] = {
    "supervised_model": fraud_risk, "model_unsupervised_time_series": unusual_hours, "unsupervised_model": peer_scores,
}


def publish_analysis(spark: SparkSession, data_dir: str, dest: str, run_id: str, model: str, request: Mapping) -> DataFrame:
    """Run the analysis that ``model`` names and publish its scores as ``run_id`` under ``dest``.

    Publishing a run again replaces its own rows only. The request may name
    ``dashboard_title`` (default: the run), ``usergroup_id`` and
    ``added_by_user``. Unknown column names in it raise ``ValueError``.
    """
    scores = ANALYSES[model](spark, data_dir, request)
    publish_results(scores, dest, run_id, **{c: request.get(c) for c in STAMP_COLUMNS} | {"dashboard_title": request.get("dashboard_title", run_id)})
    return scores


def publish_analyses(spark: SparkSession, data_dir: str, dest: str | None = None,
                     runs: Mapping[str, tuple[str, Mapping]] | None = None) -> DataFrame:
    """Publish several runs (by default the standing dashboards) and return the published table."""
    dest = dest or run_dir(spark, "dashboards")
    for run_id, (model, request) in (runs or STANDING_RUNS).items():
        scores = publish_analysis(spark, data_dir, dest, run_id, model, request)
    return read_published(spark, dest, scores.schema)
