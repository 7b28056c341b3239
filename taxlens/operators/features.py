"""Per-taxpayer, per-year feature columns and the feature table that joins them.

Every feature family is an aggregation keyed by ``(tin, TIME_FLAG)``, computed
from its own fact table; the table then combines them. Column groups follow
the request switches of a clustering run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.functions import capitalise, productivity, profitability, year_flag
from taxlens.operators.cleaning import current_registry, with_tin

KEY = ["tin", "TIME_FLAG"]

# Column groups a request switches on or off, with the columns each holds.
FEATURE_GROUPS: dict[str, list[str]] = {
    "sector_columns": ["sector", "level1", "TURNOVERTAXREPORT_ACTIVITY_CODE"],
    "employee_columns": ["AVG_N_EMPLOYEES", "EMPLOYEE_CHANGE"],
    "product_columns": [],  # one column per product code, named by the code
    "additional_columns": ["var1", "var1_std", "var2", "var2_std", "var3", "var3_std"],
    "invoice_columns": ["supplier_COUNT_mean", "supplier_COUNT_std"],
    "location_columns": ["REGION_CODE", "CITY_CODE"],
    "count_columns": ["OIN_COUNT", "CRN_COUNT"],
    "revenue_columns": ["A41"],
    "time_flags": ["TIME_FLAG"],
}
TARGETS = ["productivity", "profitability"]


def revenue_features(latest: DataFrame) -> DataFrame:
    """``A41`` (summed revenue), summed ``cost`` and the month count per taxpayer-year."""
    return (latest.groupBy("tin", year_flag("period_month").alias("TIME_FLAG"))
            .agg(F.sum("revenue").alias("A41"), F.sum("cost").alias("cost"), F.count("*").alias("n_months")))


def employee_features(latest: DataFrame) -> DataFrame:
    """Mean monthly headcount and its change from the immediately preceding year.

    The window runs over yearly rows of one taxpayer (a handful per
    taxpayer), never over its monthly or raw rows.
    """
    yearly = (latest.groupBy("tin", F.year("period_month").alias("y"))
              .agg(F.avg("n_employees").alias("AVG_N_EMPLOYEES")))
    w = Window.partitionBy("tin").orderBy("y")
    prev_y, prev_v = F.lag("y").over(w), F.lag("AVG_N_EMPLOYEES").over(w)
    change = F.when(prev_y == F.col("y") - 1, F.col("AVG_N_EMPLOYEES") - prev_v)
    return yearly.select("tin", F.col("y").cast("string").alias("TIME_FLAG"), "AVG_N_EMPLOYEES",
                         change.alias("EMPLOYEE_CHANGE"))


def metric_features(latest: DataFrame, columns=("var1", "var2", "var3")) -> DataFrame:
    """Mean (named like the metric) and sample deviation (``_std``) of each monthly metric."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(c), F.stddev_samp(c).alias(f"{c}_std")]
    return latest.groupBy("tin", year_flag("period_month").alias("TIME_FLAG")).agg(*aggs)


def report_features(latest: DataFrame, metrics=("var1", "var2", "var3")) -> DataFrame:
    """The report-based columns of the feature table from one yearly aggregation.

    ``A41``, ``cost``, ``AVG_N_EMPLOYEES``, ``EMPLOYEE_CHANGE`` and each
    metric's mean and ``_std``, per taxpayer-year, with the same meaning as
    ``revenue_features``, ``employee_features`` and ``metric_features``.
    Computing them together shuffles the latest reports once instead of once
    per family.
    """
    aggs = [F.sum("revenue").alias("A41"), F.sum("cost").alias("cost"),
            F.avg("n_employees").alias("AVG_N_EMPLOYEES")]
    for c in metrics:
        aggs += [F.avg(c).alias(c), F.stddev_samp(c).alias(f"{c}_std")]
    yearly = latest.groupBy("tin", F.year("period_month").alias("y")).agg(*aggs)
    w = Window.partitionBy("tin").orderBy("y")
    prev_y, prev_v = F.lag("y").over(w), F.lag("AVG_N_EMPLOYEES").over(w)
    change = F.when(prev_y == F.col("y") - 1, F.col("AVG_N_EMPLOYEES") - prev_v)
    return yearly.select("tin", F.col("y").cast("string").alias("TIME_FLAG"), "A41", "cost", "AVG_N_EMPLOYEES",
                         change.alias("EMPLOYEE_CHANGE"), *[x for c in metrics for x in (c, f"{c}_std")])


def invoice_supplier_features(invoices: DataFrame) -> DataFrame:
    """Distinct suppliers per active month of a buyer, then their yearly mean and sample deviation.

    ``invoices`` holds normalised ``buyer_tin`` (non-NULL), ``supplier_tin``
    and ``invoice_date``.
    """
    monthly = (invoices.groupBy(F.col("buyer_tin").alias("tin"),
                                F.trunc("invoice_date", "month").alias("m"))
               .agg(F.count_distinct("supplier_tin").alias("n_suppliers")))
    return (monthly.groupBy("tin", year_flag("m").alias("TIME_FLAG"))
            .agg(F.avg("n_suppliers").cast("double").alias("supplier_COUNT_mean"),
                 F.stddev_samp("n_suppliers").alias("supplier_COUNT_std"),
                 F.count("*").alias("n_months")))


def count_features(lines: DataFrame) -> DataFrame:
    """Distinct operators, cash registers and receipts per taxpayer-year."""
    return (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"))
            .agg(F.count_distinct("oin").alias("OIN_COUNT"), F.count_distinct("crn").alias("CRN_COUNT"),
                 F.count_distinct("receipt_id").alias("n_receipts")))


def registry_versions(registry: DataFrame) -> DataFrame:
    """Raw registry rows with canonical tins and sectors, exact copies collapsed."""
    dedup = registry.dropDuplicates(["tin", "valid_from", "recorded_at"])
    return with_tin(dedup).withColumn("sector", capitalise("sector"))


def entity_attributes(registry: DataFrame) -> DataFrame:
    """One row per taxpayer: each attribute's most frequent non-NULL value, smallest on ties."""
    v = registry_versions(registry)
    pick = {"sector": "sector", "level1": "level1", "TURNOVERTAXREPORT_ACTIVITY_CODE": "activity_code",
            "REGION_CODE": "region_code", "CITY_CODE": "city_code"}
    return v.groupBy("tin").agg(*[F.mode(src, deterministic=True).alias(dst) for dst, src in pick.items()])


def productivity_profitability(revenue: DataFrame, employees: DataFrame) -> DataFrame:
    """Revenue per employee and profit margin per taxpayer-year."""
    j = revenue.join(employees, KEY, "full")
    return j.select(*KEY, productivity("A41", "AVG_N_EMPLOYEES").alias("productivity"),
                    profitability("A41", "cost").alias("profitability"))


def combine_by_key(parts: list[DataFrame], key: list[str] = KEY) -> DataFrame:
    """Outer-combine tables that are each unique on ``key``, with one shuffle.

    Each part is padded with NULL columns of the others and the union is
    grouped by the key; ``first(ignorenulls)`` picks each column's only
    non-NULL value. This replaces a chain of full outer joins (one shuffle
    per join) by a single aggregation.
    """
    cols: dict[str, object] = {}
    for p in parts:
        for f in p.schema.fields:
            if f.name not in key:
                cols.setdefault(f.name, f.dataType)
    padded = [p.select(*key, *[(_q(c) if c in p.columns else F.lit(None).cast(t)).alias(c)
                               for c, t in cols.items()]) for p in parts]
    u = padded[0]
    for p in padded[1:]:
        u = u.unionByName(p)
    return u.groupBy(*key).agg(*[F.first(_q(c), ignorenulls=True).alias(c) for c in cols])


def _q(name: str):
    """A column by its literal name, even when it contains dots (``2402.0``)."""
    return F.col("`" + name.replace("`", "``") + "`")


def build_features(latest: DataFrame, lines: DataFrame | None, invoices: DataFrame | None,
                   registry: DataFrame | None, product_shares: DataFrame | None = None,
                   metrics: bool = False, attributes: bool = False) -> DataFrame:
    """The entity-year feature table: one row per (tin, TIME_FLAG) seen in any fact table used.

    ``latest`` are the latest monthly reports; ``lines`` distinct receipt
    lines; ``invoices`` normalised invoices; ``registry`` raw registry rows.
    Count and product share columns are 0 for a key without lines; other missing inputs are NULL.
    """
    parts = [report_features(latest, ("var1", "var2", "var3") if metrics else ())]
    if lines is not None:
        parts.append(count_features(lines).drop("n_receipts"))
    if invoices is not None:
        parts.append(invoice_supplier_features(invoices).drop("n_months"))
    if product_shares is not None:
        parts.append(product_shares)
    t = combine_by_key(parts)
    if lines is not None:
        t = t.withColumns({"OIN_COUNT": F.coalesce("OIN_COUNT", F.lit(0)),
                           "CRN_COUNT": F.coalesce("CRN_COUNT", F.lit(0))})
    if product_shares is not None:
        # A year without receipts sold nothing under any code.
        t = t.select([F.coalesce(_q(c), F.lit(0.0)).alias(c) if c in product_shares.columns and c not in KEY else _q(c) for c in t.columns])
    t = t.withColumns({"productivity": productivity("A41", "AVG_N_EMPLOYEES"),
                       "profitability": profitability("A41", "cost")})
    if registry is not None:
        if attributes:
            t = t.join(entity_attributes(registry).drop("sector"), "tin", "left")
        t = t.join(current_registry(registry).select("tin", "sector"), "tin", "left")
    return t


def product_share_columns(lines: DataFrame, codes: list[str]) -> DataFrame:
    """One column per listed code: its share of the taxpayer-year's sales amount, 0 if unsold.

    ``lines`` holds ``tin``, ``receipt_time``, canonical ``adg_code`` and
    ``amount``. Pivoting over an explicit code list needs no extra pass to
    find the distinct codes.
    """
    # Lines without an amount add nothing to any sum; they are not filtered
    # out, so this branch reads the same distinct lines as the count
    # features and Spark shares the one shuffle between them.
    per = (lines.groupBy("tin", year_flag("receipt_time").alias("TIME_FLAG"), "adg_code")
           .agg(F.sum("amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy(*KEY))
    shares = per.withColumn("share", F.when(total != 0, F.col("amount").cast("double") / total.cast("double")))
    wide = shares.groupBy(*KEY).pivot("adg_code", list(codes)).agg(F.first("share"))
    return wide.select(*KEY, *[F.coalesce(_q(c), F.lit(0.0)).alias(c) for c in codes])


def select_feature_groups(features: DataFrame, columns_level1: Mapping[str, bool] | None = None,
                          groups: Mapping[str, list[str]] | None = None,
                          keys=("tin", "TIME_FLAG"), targets=TARGETS) -> DataFrame:
    """Project keys, targets and the column groups switched on.

    A switch that is omitted is on; an unknown switch raises ``ValueError``.
    ``groups`` overrides the columns of a group (for example the product codes
    of ``product_columns``); columns absent from the table are skipped.
    Names are backtick-quoted, so codes such as ``2402.0`` are not read as
    struct fields.
    """
    switches = dict(columns_level1 or {})
    unknown = sorted(set(switches) - set(FEATURE_GROUPS))
    if unknown:
        raise ValueError(f"unknown column groups: {unknown}; known: {sorted(FEATURE_GROUPS)}")
    members = {**FEATURE_GROUPS, **(groups or {})}
    chosen: list[str] = list(keys)
    for g in FEATURE_GROUPS:
        if switches.get(g, True):
            chosen += members[g]
    chosen += list(targets)
    present = [c for c in dict.fromkeys(chosen) if c in features.columns]
    return features.select(*[_q(c) for c in present])
