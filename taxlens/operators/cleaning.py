"""Canonical views of the raw tables that most jobs start from.

* receipt lines counted once per ``(receipt_id, line_no)``;
* the latest revision of each monthly tax report;
* the current registry version of each taxpayer.

Each is an aggregation on its natural key, so Spark combines map-side before
the shuffle and no window has to sort a whole (possibly huge) key group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions import capitalise, normalize_tin

LINE_KEY = ["receipt_id", "line_no"]


def distinct_lines(receipts: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Receipt lines once per ``(receipt_id, line_no)``, keeping only ``columns``.

    Repeated deliveries of a line are exact copies, so a distinct over the
    key and the needed columns keeps one row per line. Unlike a key-only
    ``dropDuplicates`` (which must pick a first value per column and plans as
    a sort-based aggregate), this is a hash aggregate with map-side combining,
    and selecting the needed columns first keeps the shuffle narrow.
    """
    cols = list(dict.fromkeys([*LINE_KEY, *(columns or receipts.columns)]))
    return receipts.select(*cols).distinct()


def with_tin(df: DataFrame, source: str = "tin", target: str = "tin") -> DataFrame:
    """Replace a raw taxpayer number by its canonical form and drop invalid rows."""
    return df.withColumn(target, normalize_tin(source)).where(F.col(target).isNotNull())


def latest_reports(reports: DataFrame, with_revision_count: bool = False) -> DataFrame:
    """One report per ``(tin, period_month)``: highest revision, then latest submission, then smallest id.

    Rows whose taxpayer number is invalid are dropped. With
    ``with_revision_count`` the result also holds ``n_revisions``, the number
    of distinct revision numbers seen for the key.
    """
    payload = [c for c in reports.columns if c not in ("tin", "period_month")]
    r = with_tin(reports)
    order = F.struct(F.col("revision"), F.col("submitted_at"), (-F.col("report_id")).alias("neg_id"))
    aggs = [F.max_by(F.struct(*payload), order).alias("r")]
    if with_revision_count:
        aggs.append(F.count_distinct("revision").cast("int").alias("n_revisions"))
    out = r.groupBy("tin", "period_month").agg(*aggs)
    extra = ["n_revisions"] if with_revision_count else []
    return out.select("tin", "period_month", *[F.col(f"r.{c}").alias(c) for c in payload], *extra)


def current_registry(registry: DataFrame) -> DataFrame:
    """Each taxpayer's current registry version: latest ``valid_from``, then latest ``recorded_at``.

    ``sector`` is trimmed and capitalised, other attributes are kept as they are.
    Invalid taxpayer numbers are dropped; exact copies cannot change the winner.
    """
    payload = [c for c in registry.columns if c != "tin"]
    r = with_tin(registry).withColumn("sector", capitalise("sector"))
    order = F.struct(F.col("valid_from"), F.col("recorded_at"))
    return (r.groupBy("tin").agg(F.max_by(F.struct(*payload), order).alias("v"))
            .select("tin", *[F.col(f"v.{c}").alias(c) for c in payload]))


def registry_attribute(registry: DataFrame, attribute: str, alias: str | None = None,
                       unknown: str | None = "UNKNOWN") -> DataFrame:
    """``(tin, attribute)`` from the current registry version, NULLs shown as ``unknown``."""
    cur = current_registry(registry).select("tin", attribute)
    col = F.col(attribute) if unknown is None else F.coalesce(F.col(attribute), F.lit(unknown))
    return cur.select("tin", col.alias(alias or attribute))


def attach_attribute(facts: DataFrame, registry: DataFrame, attribute: str, alias: str,
                     unknown: str = "UNKNOWN") -> DataFrame:
    """Left-join a current registry attribute onto rows keyed by ``tin``.

    Unregistered taxpayers and NULL attributes get ``unknown``. Callers
    aggregate facts to taxpayer grain first, so the join carries one row per
    taxpayer and period rather than raw lines; AQE broadcasts the registry side
    when its measured size allows and splits a skewed taxpayer otherwise.
    """
    attr = registry_attribute(registry, attribute, alias, unknown=None)
    return (facts.join(attr, "tin", "left")
            .withColumn(alias, F.coalesce(F.col(alias), F.lit(unknown))))
