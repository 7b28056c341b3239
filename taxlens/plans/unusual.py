"""Taxpayers whose year looks unlike that of all others, without any audit outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.features import build_features
from taxlens.operators.isolation import with_unusualness
from taxlens.operators.ranking import global_row_number
from taxlens.plans.features import invoices_normalised, latest, receipt_lines_clean

FEATURES = ["A41", "cost", "AVG_N_EMPLOYEES", "OIN_COUNT", "CRN_COUNT", "supplier_COUNT_mean"]


def rank_unusual(years: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """`years` (tin, TIME_FLAG, features) scored and ranked within each year, the most unusual first, ties by tin."""
    scored = with_unusualness(years, "TIME_FLAG", "tin", features)
    # One ordering over all years, so that no task has to sort a whole year.
    placed = global_row_number(scored, [F.col("TIME_FLAG"), F.col("score").desc(), F.col("tin")], "place")
    first = placed.groupBy("TIME_FLAG").agg(F.min("place").alias("first"))
    return placed.join(first, "TIME_FLAG").select("tin", "TIME_FLAG", "score", (F.col("place") - F.col("first") + 1).cast("int").alias("rank"))


def unusual_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxpayer-year with any report, receipt or purchase, by how unusual it is across all features together."""
    lines = receipt_lines_clean(spark, data_dir, ["receipt_time", "oin", "crn"])
    years = build_features(latest(spark, data_dir), lines, invoices_normalised(spark, data_dir), None)
    return rank_unusual(years.select("tin", "TIME_FLAG", *FEATURES))
