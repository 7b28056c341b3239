"""Peer-group jobs: encodings, scaled features, k-means assignments, profiles and deviations.

The exact jobs (profiles, deviations, histogram) use the taxpayer's sector
as the peer group, which makes their results checkable; ``run_clustering``
uses k-means clusters.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import productivity, profitability, year_flag
from taxlens.operators import clustering as cl
from taxlens.operators import features as feat
from taxlens.operators.cleaning import attach_attribute, latest_reports
from taxlens.operators.filters import canonical_codes, filter_entities, filter_sector, year_bounds
from taxlens.plans.features import feature_table
from taxlens.plans.sales import entities_trading
from taxlens.plans.sqlparts import CURRENT_REGISTRY_CTE, LATEST_REPORTS_CTE, cap_sql, tin_sql
from taxlens.session import run_dir
from taxlens.sources.tables import Tables


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer slots for each taxpayer's sector and region, alphabetical, NULL in the last slot."""
    attrs = feat.entity_attributes(Tables(spark, data_dir).taxpayer_registry).select(
        "tin", "sector", F.col("REGION_CODE").alias("region"))
    enc = cl.encode_categories(attrs, ["sector", "region"])
    return enc.select("tin", "sector_slot", "region_slot", "n_sector_slots", "n_region_slots")


def _mode(expr: str) -> str:
    return f"""(SELECT v FROM (SELECT {expr} AS v, count(*) AS n FROM reg r2 WHERE r2.tin = t.tin AND {expr} IS NOT NULL
               GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)"""


ENCODE_CATEGORIES_SQL = f"""
WITH reg AS (
  SELECT DISTINCT {tin_sql('tin')} AS tin, valid_from, recorded_at, {cap_sql('sector')} AS sector, region_code
  FROM taxpayer_registry WHERE {tin_sql('tin')} IS NOT NULL),
t AS (SELECT DISTINCT tin FROM reg),
a AS (SELECT t.tin, {_mode('r2.sector')} AS sector, {_mode('r2.region_code')} AS region FROM t),
s AS (SELECT sector, CAST(row_number() OVER (ORDER BY sector) - 1 AS INTEGER) AS slot
      FROM (SELECT DISTINCT sector FROM a WHERE sector IS NOT NULL)),
r AS (SELECT region, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS slot
      FROM (SELECT DISTINCT region FROM a WHERE region IS NOT NULL))
SELECT a.tin, coalesce(s.slot, (SELECT CAST(count(*) AS INTEGER) FROM s)) AS sector_slot,
       coalesce(r.slot, (SELECT CAST(count(*) AS INTEGER) FROM r)) AS region_slot,
       (SELECT CAST(count(*) + 1 AS INTEGER) FROM s) AS n_sector_slots,
       (SELECT CAST(count(*) + 1 AS INTEGER) FROM r) AS n_region_slots
FROM a LEFT JOIN s ON s.sector = a.sector LEFT JOIN r ON r.region = a.region
"""


def yearly_targets(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Per taxpayer with a report in ``year``: A41, cost, mean headcount, productivity and profitability."""
    rep = Tables(spark, data_dir).tax_reports
    lo, hi = year_bounds(year)
    rep = rep.where((F.col("period_month") >= F.to_date(lo)) & (F.col("period_month") < F.to_date(hi)))
    y = (latest_reports(rep).groupBy("tin")
         .agg(F.sum("revenue").alias("A41"), F.sum("cost").alias("cost"),
              F.avg("n_employees").alias("AVG_N_EMPLOYEES")))
    return y.select("tin", F.lit(str(year)).alias("TIME_FLAG"), "A41", "cost", "AVG_N_EMPLOYEES",
                    productivity("A41", "AVG_N_EMPLOYEES").alias("productivity"),
                    profitability("A41", "cost").alias("profitability"))


_YEARLY_SQL = f"""
WITH {LATEST_REPORTS_CTE}, {CURRENT_REGISTRY_CTE},
y AS (SELECT tin, sum(revenue) AS A41, sum(cost) AS cost, avg(n_employees) AS e FROM latest
      WHERE year(period_month) = 2023 GROUP BY ALL),
t AS (SELECT y.tin, y.A41, y.e,
             CASE WHEN e <> 0 THEN CAST(A41 AS DOUBLE) / e END AS productivity,
             CASE WHEN A41 <> 0 THEN CAST(A41 - cost AS DOUBLE) / CAST(A41 AS DOUBLE) END AS profitability,
             coalesce(cur.sector, 'UNKNOWN') AS cluster
      FROM y LEFT JOIN cur ON cur.tin = y.tin)
"""


def scale_features(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Yearly A41 and mean headcount, mean-filled and standardised across taxpayers."""
    y = yearly_targets(spark, data_dir, year)
    s = cl.scale_features(y, ["A41", "AVG_N_EMPLOYEES"])
    return s.select("tin", "TIME_FLAG", "A41_scaled", "AVG_N_EMPLOYEES_scaled")


SCALE_FEATURES_SQL = _YEARLY_SQL + """,
f AS (SELECT tin, coalesce(CAST(A41 AS DOUBLE), avg(CAST(A41 AS DOUBLE)) OVER ()) AS a,
             coalesce(e, avg(e) OVER ()) AS e FROM t),
s AS (SELECT *, avg(a) OVER () AS ma, stddev_samp(a) OVER () AS sa, avg(e) OVER () AS me, stddev_samp(e) OVER () AS se FROM f)
SELECT tin, '2023' AS TIME_FLAG, CASE WHEN sa > 0 THEN (a - ma) / sa ELSE 0.0 END AS A41_scaled,
       CASE WHEN se > 0 THEN (e - me) / se ELSE 0.0 END AS AVG_N_EMPLOYEES_scaled
FROM s
"""


def _with_sector(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return attach_attribute(df, Tables(spark, data_dir).taxpayer_registry, "sector", "cluster")


def cluster_profile(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Size, mean, median and deviation of productivity and profitability per sector and overall."""
    y = _with_sector(spark, data_dir, yearly_targets(spark, data_dir, year))
    return cl.cluster_profile(y, ["productivity", "profitability"])


CLUSTER_PROFILE_SQL = _YEARLY_SQL + """,
l AS (SELECT cluster, 'productivity' AS feature, productivity AS v FROM t
      UNION ALL SELECT cluster, 'profitability', profitability FROM t)
SELECT cluster, feature, count(v) AS n, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std FROM l GROUP BY ALL
UNION ALL
SELECT 'ALL', feature, count(v), avg(v), median(v), stddev_samp(v) FROM l GROUP BY ALL
"""


def peer_deviation(spark: SparkSession, data_dir: str, year: str = "2023") -> DataFrame:
    """Each taxpayer's z-score and percent rank of productivity within its sector."""
    y = _with_sector(spark, data_dir, yearly_targets(spark, data_dir, year))
    d = cl.peer_deviation(y, "productivity")
    return d.select("tin", "cluster", "productivity", "z", "pct_rank")


PEER_DEVIATION_SQL = _YEARLY_SQL + """,
s AS (SELECT cluster, avg(productivity) AS m, stddev_samp(productivity) AS sd FROM t GROUP BY ALL),
r AS (SELECT tin, CASE WHEN productivity IS NOT NULL THEN
             CASE WHEN count(productivity) OVER (PARTITION BY cluster) = 1 THEN 0.0
                  ELSE (rank() OVER (PARTITION BY cluster, productivity IS NULL ORDER BY productivity) - 1)
                       / (count(productivity) OVER (PARTITION BY cluster) - 1) END END AS pct_rank FROM t)
SELECT t.tin, t.cluster, t.productivity, CASE WHEN s.sd > 0 THEN (t.productivity - s.m) / s.sd END AS z, r.pct_rank
FROM t JOIN s USING (cluster) JOIN r USING (tin)
"""


def histogram(spark: SparkSession, data_dir: str, year: str = "2023", bins: int = 20,
              column: str = "productivity") -> DataFrame:
    """Equal-width histogram of a yearly target across taxpayers (the histogram chart's data)."""
    return cl.histogram(yearly_targets(spark, data_dir, year), column, bins)


HISTOGRAM_SQL = _YEARLY_SQL + """,
st AS (SELECT min(productivity) AS lo, max(productivity) AS hi, count(productivity) AS k FROM t),
b AS (SELECT CAST(least(floor((productivity - lo) / ((hi - lo) / 20)) + 1, 20) AS INTEGER) AS bin
      FROM t, st WHERE productivity IS NOT NULL AND hi > lo),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) g(i))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 20) AS lo, lo + bins.bin * ((hi - lo) / 20) AS hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n
FROM bins, st WHERE hi > lo
UNION ALL SELECT 1, lo, hi, k FROM st WHERE hi = lo
"""

# Numeric and categorical feature columns used by k-means.
NUMERIC = ["A41", "AVG_N_EMPLOYEES", "EMPLOYEE_CHANGE", "OIN_COUNT", "CRN_COUNT", "supplier_COUNT_mean",
           "supplier_COUNT_std", "var1", "var1_std", "var2", "var2_std", "var3", "var3_std"]
CATEGORICAL = ["sector", "level1", "TURNOVERTAXREPORT_ACTIVITY_CODE", "REGION_CODE", "CITY_CODE"]


def peer_features(spark: SparkSession, data_dir: str, year: str = "2023", sector=None, codes=None,
                  columns_level1: Mapping[str, bool] | None = None,
                  columns: Mapping[str, list[str]] | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """The feature rows of one year, narrowed like a request, with their vector column.

    Returns the table with a ``features`` vector and the numeric and
    categorical column names that went into it. Targets are kept out of
    the vector, so deviations from peers are not deviations from themselves.
    ``columns`` names the columns of a group (``{"employee_columns":
    ["AVG_N_EMPLOYEES"]}``) where not all of them are wanted;
    ``product_columns`` takes product codes and defaults to ``codes``.
    """
    codes = canonical_codes(codes) if codes else None
    groups = {"product_columns": codes or [], **(columns or {})}
    shares = groups["product_columns"] = canonical_codes(groups["product_columns"]) or []
    for group, names in groups.items():
        unknown = sorted(set(names) - set(feat.FEATURE_GROUPS[group])) if group != "product_columns" else []
        if unknown:
            raise ValueError(f"unknown columns in {group}: {unknown}; known: {feat.FEATURE_GROUPS[group]}")
    t = feature_table(spark, data_dir, metrics=True, attributes=True, product_codes=shares or None, year=year)
    t = filter_sector(t, sector)
    if codes:
        trading = entities_trading(spark, data_dir, codes, year)
        t = t.join(trading.select("tin", "TIME_FLAG"), ["tin", "TIME_FLAG"], "left_semi")
    sel = feat.select_feature_groups(t, columns_level1, groups=groups)
    # Encoding, scaling and k-means each pass over the rows; cut the lineage
    # once so they read the feature rows instead of re-running the fact aggregations.
    sel = sel.checkpoint(eager=True)
    numeric = [c for c in NUMERIC + shares if c in sel.columns]
    categorical = [c for c in CATEGORICAL if c in sel.columns]
    return cl.assemble(sel, numeric, categorical), numeric, categorical


def cluster_entities(spark: SparkSession, data_dir: str, year: str = "2023", k: int = 4, seed: int = 1) -> DataFrame:
    """K-means peer cluster and distance to its centre for each entity-year of one year."""
    vec, _, _ = peer_features(spark, data_dir, year)
    out = cl.cluster_entities(vec, k, seed)
    return out.select("tin", "TIME_FLAG", "cluster", "distance")


def choose_k(spark: SparkSession, data_dir: str, year: str = "2023", candidates=(2, 3, 4, 5, 6),
             seed: int = 1) -> DataFrame:
    """Silhouette per candidate k of the peer clustering of one year, best k marked."""
    vec, _, _ = peer_features(spark, data_dir, year)
    return cl.choose_k(vec, list(candidates), seed)


DEFAULT_CLUSTERING_REQUEST = {"year": "2024", "ADG_code": ["2402.0", "2710.0"], "plots_folder": "plots",
                              "target_column": "productivity", "histogram_column": "productivity"}


def clustering_params(document: Mapping | str | None) -> dict:
    """Resolve a clustering parameter document with its alias spellings (``path_to_plots``, ``adg``, ``TINs``)."""
    if document is None:
        doc: dict = {}
    elif isinstance(document, Mapping):
        doc = dict(document)
    elif isinstance(document, str) and document.lstrip().startswith("{"):
        doc = json.loads(document)
    else:
        with open(document, encoding="utf-8") as fh:
            doc = json.load(fh)
    p = {**DEFAULT_CLUSTERING_REQUEST, **doc}
    if "adg" in doc and "ADG_code" not in doc:
        p["ADG_code"] = doc["adg"]
    if "path_to_plots" in doc and "plots_folder" not in doc:
        p["plots_folder"] = doc["path_to_plots"]
    for key in ("target_column", "histogram_column"):
        if p[key] and p[key] not in feat.TARGETS:
            raise ValueError(f"unknown {key} {p[key]!r}; known: {feat.TARGETS}")
    tins = doc.get("TINs", doc.get("TIN"))
    p["tins"] = list(tins.keys()) if isinstance(tins, Mapping) else tins
    p["columns"] = {g: [doc[g]] if isinstance(doc[g], str) else list(doc[g]) for g in feat.FEATURE_GROUPS if doc.get(g) is not None}
    return p


def run_clustering(spark: SparkSession, data_dir: str, request: Mapping | str | None = None,
                   out: str | None = None, candidates=(2, 3, 4, 5, 6), seed: int = 1) -> DataFrame:
    """Group entity-years of one year into peer clusters and report each entity's deviation from its peers.

    Steps: the feature table of the year, narrowed by sector and by trading
    under the requested codes; the column groups switched on; scaling and
    one-hot encoding; k chosen by silhouette; k-means assignments; per
    cluster profiles and each entity's z-score and percent rank on the
    target; the histogram of the histogram column. Profiles and the
    histogram are written under ``out``; the requested taxpayers narrow the
    returned report, never the peer population. Lists such as
    ``employee_columns`` in the request choose single columns of a group.
    """
    p = clustering_params(request)
    vec, numeric, categorical = peer_features(spark, data_dir, p["year"], p.get("sector"), p.get("ADG_code"),
                                              p.get("columns_level1"), p["columns"])
    target = p.get("target_column") or "productivity"
    ks, models = cl.fit_candidates(vec, list(candidates), seed)
    best = ks.where("is_best").first()
    # The winning fit is applied as it is; fitting k again would repeat the same work.
    assigned = (cl.cluster_entities(vec, best["k"], seed, model=models[best["k"]]) if best
                else vec.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0)))
    keep = ["tin", "TIME_FLAG", "cluster", "distance", *[c for c in ("productivity", "profitability") if c in assigned.columns]]
    assigned = assigned.select(*keep)
    report = cl.peer_deviation(assigned, target) if target in assigned.columns else assigned
    out = out or run_dir(spark, "clustering")
    cl.cluster_profile(assigned, [c for c in ("productivity", "profitability") if c in assigned.columns]) \
        .write.mode("overwrite").parquet(f"{out}/profiles")
    hist_col = p.get("histogram_column") or "productivity"
    if hist_col in assigned.columns:
        cl.histogram(assigned, hist_col).write.mode("overwrite").parquet(f"{out}/histogram")
    ks.write.mode("overwrite").parquet(f"{out}/choose_k")
    report.write.mode("overwrite").parquet(f"{out}/assignments")
    written = spark.read.schema(report.schema).parquet(f"{out}/assignments")
    return filter_entities(written, p.get("tins"))
