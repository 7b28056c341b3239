"""The chart tables of the three analyses, exported to one plots folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.plans import audit, clustering, timeseries
from taxlens.session import run_dir
from taxlens.sources.sinks import export_plot_data as export


def export_plot_data(spark: SparkSession, data_dir: str, path_to_plots: str | None = None,
                     year: str = "2023") -> DataFrame:
    """Write the histogram, temporal, entity and ranking chart tables to subfolders of the plots folder.

    Returns one row per chart with its folder and row count, read from the
    written files.
    """
    path = path_to_plots or run_dir(spark, "plots")
    # The temporal and entity charts summarise the same scored series: score
    # once, cut the lineage in the shared checkpoint folder, derive both.
    scored = timeseries.daily_scores(spark, data_dir).checkpoint(eager=True)
    charts = {
        "histogram": clustering.histogram(spark, data_dir, year),
        "temporal": timeseries.temporal_from_scores(scored),
        "entity": timeseries.entity_from_scores(scored),
        "ranking": audit.rank_audit_candidates(spark, data_dir, year),
    }
    folders = export(charts, path, parallel=True)
    parts = [spark.read.schema(charts[c].schema).parquet(f).agg(F.count("*").alias("n_rows"))
             .select(F.lit(c).alias("chart"), F.lit(f).alias("path"), "n_rows") for c, f in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
