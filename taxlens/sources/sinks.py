"""Sinks: published result tables stamped with their run, and chart tables for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.session import run_concurrently

STAMP_COLUMNS = ["dashboard_title", "usergroup_id", "added_by_user"]


def stamp(df: DataFrame, run_id: str, dashboard_title: str | None = None, usergroup_id: str | None = None,
          added_by_user: str | None = None) -> DataFrame:
    """Prefix ``run_id`` and append the dashboard title, user group and submitting user."""
    return df.select(F.lit(run_id).alias("run_id"), *df.columns,
                     F.lit(dashboard_title).cast("string").alias("dashboard_title"),
                     F.lit(usergroup_id).cast("string").alias("usergroup_id"),
                     F.lit(added_by_user).cast("string").alias("added_by_user"))


def publish_results(df: DataFrame, dest: str, run_id: str, dashboard_title: str | None = None,
                    usergroup_id: str | None = None, added_by_user: str | None = None) -> None:
    """Write stamped results under ``dest`` partitioned by ``run_id``.

    A run writes its own partition folder, so a rerun replaces its rows, with
    nothing if the new result is empty, and leaves other runs untouched.
    """
    (stamp(df, run_id, dashboard_title, usergroup_id, added_by_user)
     .drop("run_id").write.mode("overwrite").parquet(f"{dest.rstrip('/')}/run_id={quote(run_id, safe='')}"))


def read_published(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """Read a published table back; ``schema`` is the result's own schema (without the stamps)."""
    full = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in STAMP_COLUMNS],
                         T.StructField("run_id", T.StringType())])
    back = spark.read.schema(full).parquet(dest)
    return back.select("run_id", *schema.fieldNames(), *STAMP_COLUMNS)


def export_plot_data(tables: Mapping[str, DataFrame], path_to_plots: str, fmt: str = "parquet",
                     parallel: bool = False) -> dict[str, str]:
    """Write the table behind each chart to ``<path_to_plots>/<chart>``; return the folders written.

    With ``parallel`` the independent writes are submitted as concurrent
    Spark jobs.
    """
    out = {chart: f"{path_to_plots.rstrip('/')}/{chart}" for chart in tables}

    def write(chart: str) -> None:
        w = tables[chart].write.mode("overwrite").format(fmt)
        if fmt == "csv":
            w = w.option("header", "true")
        w.save(out[chart])

    steps = [(lambda c=c: write(c)) for c in tables]
    if parallel and tables:
        run_concurrently(next(iter(tables.values())).sparkSession, steps)
    else:
        for step in steps:
            step()
    return out
