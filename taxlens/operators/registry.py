"""Registry versions as a history table with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.functions import capitalise
from taxlens.operators.cleaning import with_tin

ATTRIBUTES = ["legal_name", "sector", "level1", "activity_code", "region_code", "city_code", "status"]
HISTORY_COLUMNS = ["tin", "valid_from", "valid_to", "is_current", *ATTRIBUTES, "recorded_at"]


def versions(rows: DataFrame) -> DataFrame:
    """One version per ``(tin, valid_from)``: the row recorded last; tins canonical, sectors capitalised."""
    r = with_tin(rows).withColumn("sector", capitalise("sector"))
    payload = [*ATTRIBUTES, "recorded_at"]
    return (r.groupBy("tin", "valid_from")
            .agg(F.max_by(F.struct(*payload), F.col("recorded_at")).alias("v"))
            .select("tin", "valid_from", *[F.col(f"v.{c}").alias(c) for c in payload]))


def with_intervals(v: DataFrame) -> DataFrame:
    """Close each version the day before the taxpayer's next one; the last stays open and current.

    The window spans one taxpayer's versions (a handful), not fact rows.
    """
    nxt = F.lead("valid_from").over(Window.partitionBy("tin").orderBy("valid_from"))
    return (v.withColumn("_next", nxt)
            .withColumn("valid_to", F.date_sub(F.col("_next"), 1))
            .withColumn("is_current", F.col("_next").isNull())
            .select(*HISTORY_COLUMNS))


def merge_history(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Merge raw registry rows into a history table without duplicates.

    Only taxpayers that appear in ``new_rows`` are re-derived: their old
    versions and the new ones are combined (the later record of a
    ``(tin, valid_from)`` wins) and their intervals recomputed, which closes a
    previous version when a newer one arrives. Other taxpayers pass through
    untouched.
    """
    fresh = versions(new_rows)
    if history is None:
        return with_intervals(fresh)
    touched = fresh.select("tin").distinct()
    keep = history.join(touched, "tin", "left_anti").select(*HISTORY_COLUMNS)
    old = history.join(touched, "tin", "left_semi").select("tin", "valid_from", *ATTRIBUTES, "recorded_at")
    combined = old.unionByName(fresh)
    payload = [*ATTRIBUTES, "recorded_at"]
    merged = (combined.groupBy("tin", "valid_from")
              .agg(F.max_by(F.struct(*payload), F.col("recorded_at")).alias("v"))
              .select("tin", "valid_from", *[F.col(f"v.{c}").alias(c) for c in payload]))
    return keep.unionByName(with_intervals(merged))


def current_from_history(history: DataFrame) -> DataFrame:
    """Each taxpayer's current version with its version count and first ``valid_from``."""
    stats = history.groupBy("tin").agg(F.count("*").cast("int").alias("n_versions"),
                                       F.min("valid_from").alias("first_seen"))
    cur = history.where(F.col("is_current"))
    return cur.join(stats, "tin").select("tin", "valid_from", *ATTRIBUTES, "n_versions", "first_seen")
