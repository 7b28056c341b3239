"""Peer clustering: category encoding, feature scaling, k-means, k selection and peer statistics.

Statistics that every row needs (column means and deviations, histogram
bounds, cluster labels) are computed once as a tiny aggregate and applied
as literals, so the per-row work stays in generated code and no join with a
one-row table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.operators.features import _q
from taxlens.operators.ranking import exact_medians, positions_in_group
from taxlens.session import run_concurrently


def encode_categories(df: DataFrame, columns: Sequence[str], key: Sequence[str] = ("tin",)) -> DataFrame:
    """Integer slot per category column: alphabetical position, NULL and unseen values sharing the last slot.

    Adds ``<col>_slot`` and ``n_<col>_slots`` (distinct non-NULL values plus
    one). One multi-column ``StringIndexer`` (alphabetical order, ``keep``
    for invalid values) learns every column's labels in a single pass; only
    the distinct labels (short lists) reach the driver.
    """
    cols = list(columns)
    if not cols:
        return df
    model = StringIndexer(inputCols=cols, outputCols=[f"{c}_slot" for c in cols], stringOrderType="alphabetAsc",
                          handleInvalid="keep").fit(df.select(*cols))
    out = model.transform(df)
    for c, labels in zip(cols, model.labelsArray):
        out = (out.withColumn(f"{c}_slot", F.col(f"{c}_slot").cast("int"))
               .withColumn(f"n_{c}_slots", F.lit(len(labels) + 1).cast("int")))
    return out


def scale_features(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Fill NULLs with the column mean, then standardise with the sample deviation after filling.

    A constant or all-NULL column becomes 0 everywhere. One aggregation
    computes every column's mean and spread; the results are applied as
    literals.
    """
    aggs = [F.count("*").alias("n")]
    for i, c in enumerate(columns):
        x = _q(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.count(x).alias(f"k{i}")]
    st = df.agg(*aggs).first()
    n = st["n"]
    cols = []
    for i, c in enumerate(columns):
        m, s, k = st[f"m{i}"], st[f"s{i}"], st[f"k{i}"]
        # Filled values sit at the mean, so only observed values add spread.
        sd = ((s or 0.0) ** 2 * (k - 1) / (n - 1)) ** 0.5 if (m is not None and n > 1 and k > 1) else 0.0
        x = F.coalesce(_q(c).cast("double"), F.lit(m if m is not None else 0.0))
        cols.append((((x - F.lit(m)) / F.lit(sd)) if sd > 0 else F.lit(0.0)).alias(f"{c}{suffix}"))
    return df.select(*[_q(c) for c in df.columns], *cols)


def assemble(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = (),
             output: str = "features") -> DataFrame:
    """Scaled numeric columns plus one-hot categories as one MLlib vector column.

    Dotted names (product codes) are renamed first, since MLlib reads dots
    as struct access.
    """
    safe = {c: f"f{i}" for i, c in enumerate(numeric)}
    d = df.select(*[F.col(f"`{c}`") for c in df.columns],
                  *[_q(c).alias(a) for c, a in safe.items()])
    scaled = scale_features(d, list(safe.values()))
    stages, inputs = [], [f"{a}_scaled" for a in safe.values()]
    cats = list(categorical)
    if cats:
        # One indexer and one encoder for all category columns: their labels
        # are learnt in a single pass over the rows.
        stages += [StringIndexer(inputCols=cats, outputCols=[f"{c}__idx" for c in cats],
                                 stringOrderType="alphabetAsc", handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                                 dropLast=False)]
        inputs += [f"{c}__vec" for c in cats]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output))
    return Pipeline(stages=stages).fit(scaled).transform(scaled)


def stable_order(df: DataFrame, key: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition on the key to a fixed count and sort within partitions.

    K-means initialisation samples by partition, so the same seed only gives
    the same clusters when rows sit in the same partitions in the same order.
    The count defaults to the session's shuffle partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key).sortWithinPartitions(*key)


def _kmeans(k: int, seed: int, features: str) -> KMeans:
    return KMeans(k=k, seed=seed, featuresCol=features, predictionCol="_c", maxIter=50)


def cluster_entities(df: DataFrame, k: int, seed: int = 1, key: Sequence[str] = ("tin", "TIME_FLAG"),
                     features: str = "features", partitions: int | None = None,
                     model: KMeansModel | None = None) -> DataFrame:
    """Assign each row to one of k clusters, with its Euclidean distance to the centre.

    Clusters are renumbered 0..k-1 in order of their smallest key, so the
    labels do not depend on the order k-means found the centres in. A model
    already fitted on the same rows (for example by ``fit_candidates``) is
    applied as it is instead of being fitted again.
    """
    if model is None:
        model = _kmeans(k, seed, features).fit(stable_order(df, key, partitions))
    centres = [c.tolist() for c in model.clusterCenters()]
    out = model.transform(df)
    centre = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]), F.col("_c") + 1)
    diff = F.zip_with(vector_to_array(features), centre, lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    out = out.withColumn("distance", dist)
    first_key = F.struct(*[F.col(c) for c in key])
    firsts = out.groupBy("_c").agg(F.min(first_key).alias("_first")).collect()
    order = sorted(firsts, key=lambda r: tuple(r["_first"]))
    relabel = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["_c"]), F.lit(i))])
    return out.withColumn("cluster", F.element_at(relabel, F.col("_c")).cast("int")).drop("_c")


def fit_candidates(df: DataFrame, candidates: Sequence[int], seed: int = 1, features: str = "features",
                   key: Sequence[str] = ("tin", "TIME_FLAG"), partitions: int | None = None,
                   parallelism: int = 4) -> tuple[DataFrame, dict[int, KMeansModel]]:
    """Fit k-means for each candidate k and score it by silhouette; return the scores and the models.

    The best k is marked, the smallest on ties. The input is checkpointed
    once (to the shared checkpoint folder) so the fits reuse it instead of
    recomputing its lineage, and up to ``parallelism`` fits run as
    concurrent Spark jobs, the way a cross-validator fits its candidates:
    each fit is a chain of small jobs over the same cached rows, so running
    them side by side keeps the cluster busy. A fit depends only on its k,
    the seed and the row layout, so the result does not depend on
    ``parallelism``.
    """
    data = stable_order(df.select(*key, features), key, partitions).checkpoint(eager=True)
    ev = ClusteringEvaluator(featuresCol=features, predictionCol="_c", metricName="silhouette")
    n = data.count()
    fit_ks = [int(k) for k in dict.fromkeys(candidates) if 2 <= k < n]

    def fit(k: int) -> tuple[int, KMeansModel, float]:
        model = _kmeans(k, seed, features).fit(data)
        return k, model, float(ev.evaluate(model.transform(data)))

    fitted = run_concurrently(df.sparkSession, [(lambda k=k: fit(k)) for k in fit_ks], parallelism)
    models = {k: m for k, m, _ in fitted}
    scores = {k: s for k, _, s in fitted}
    rows = [(int(k), scores.get(int(k))) for k in candidates]
    scored = [r for r in rows if r[1] is not None]
    best = max(scored, key=lambda r: (round(r[1], 12), -r[0]))[0] if scored else None
    table = df.sparkSession.createDataFrame([(k, s, k == best) for k, s in rows],
                                            "k int, silhouette double, is_best boolean")
    return table, models


def choose_k(df: DataFrame, candidates: Sequence[int], seed: int = 1, features: str = "features",
             key: Sequence[str] = ("tin", "TIME_FLAG"), partitions: int | None = None,
             parallelism: int = 4) -> DataFrame:
    """Silhouette of a k-means fit for each candidate k; the best is marked, smallest k on ties."""
    return fit_candidates(df, candidates, seed, features, key, partitions, parallelism)[0]


def cluster_profile(df: DataFrame, columns: Sequence[str], cluster_col: str = "cluster",
                    overall: str = "ALL") -> DataFrame:
    """Size, mean, median and sample deviation of each column per cluster and over all rows.

    Columns are unpivoted to ``(cluster, feature, value)``; counts, means and
    deviations come from one grouping-sets aggregation, and exact medians
    from a distributed ordering, so a cluster holding most rows is never
    buffered in one task.
    """
    long = df.select(F.col(cluster_col).cast("string").alias("cluster"),
                     F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _q(c).cast("double").alias("value"))
                                         for c in columns])).alias("kv")).select("cluster", "kv.*")
    agg = (long.groupingSets([["cluster", "feature"], ["feature"]], "cluster", "feature")
           .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("std"), F.grouping("cluster").alias("_g"))
           .select(F.when(F.col("_g") == 1, F.lit(overall)).otherwise(F.col("cluster")).alias("cluster"),
                   "feature", "n", "mean", "std"))
    both = long.unionByName(long.withColumn("cluster", F.lit(overall)))
    med = exact_medians(both, ["cluster", "feature"], "value")
    return (agg.join(med, ["cluster", "feature"], "left")
            .select("cluster", "feature", "n", "mean", "median", "std"))


def peer_deviation(df: DataFrame, target: str, cluster_col: str = "cluster", key: str = "tin") -> DataFrame:
    """Each row's z-score and percent rank on ``target`` within its cluster.

    z is NULL without spread or without a value; ranks are computed over
    the cluster's non-NULL values only (ties share the lowest rank). Ranks
    come from a distributed ordering rather than a window over the whole
    cluster.
    """
    x = _q(target).cast("double")
    stats = df.groupBy(cluster_col).agg(F.avg(x).alias("_m"), F.stddev_samp(x).alias("_s"))
    j = df.withColumn("_x", x).join(stats, cluster_col, "left")
    z = F.when(F.col("_s") > 0, (F.col("_x") - F.col("_m")) / F.col("_s"))
    ranked = positions_in_group(j.where(F.col("_x").isNotNull()), [cluster_col], "_x")
    m = F.col("_n")
    ranked = ranked.withColumn("pct_rank", F.when(m > 1, (F.col("_tie_pos") - 1) / (m - 1)).otherwise(F.lit(0.0)))
    ranked = ranked.drop("_pos", "_tie_pos", "_n")
    unranked = j.where(F.col("_x").isNull()).withColumn("pct_rank", F.lit(None).cast("double"))
    return ranked.unionByName(unranked).withColumn("z", z).drop("_m", "_s", "_x")


def histogram(df: DataFrame, column: str, bins: int = 20, by: Sequence[str] | None = None) -> DataFrame:
    """Equal-width histogram ``(bin, lo, hi, n)`` of a column; NULLs skipped, empty bins kept.

    The maximum falls in the last bin; a constant column gives a single bin
    with ``lo = hi``. Bounds come from one aggregate; bin counts from one
    grouped count, combined with the empty bins generated from a range.
    With ``by``, counts are per group (the group columns come first) and
    every group shares the same edges, so the bars of different groups line
    up; each group that has a value gets all its bins, empty ones as 0.
    """
    by = list(by or [])
    x = _q(column).cast("double")
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("k")).first()
    spark = df.sparkSession
    key_fields = [df.schema[c].simpleString().replace(":", " ", 1) for c in by]
    schema = ", ".join([*key_fields, "bin int, lo double, hi double, n long"])
    if st["k"] == 0:
        return spark.createDataFrame([], schema)
    lo0, hi0 = float(st["lo"]), float(st["hi"])
    present = df.where(x.isNotNull())
    if lo0 == hi0:
        if not by:
            return spark.createDataFrame([(1, lo0, hi0, int(st["k"]))], schema)
        return (present.groupBy(*by).agg(F.count("*").alias("n"))
                .select(*by, F.lit(1).alias("bin"), F.lit(lo0).alias("lo"), F.lit(hi0).alias("hi"), "n"))
    width = (hi0 - lo0) / bins
    b = F.least(F.floor((x - F.lit(lo0)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = present.groupBy(*by, b.alias("bin")).agg(F.count("*").alias("n"))
    if by:
        groups = present.select(*by).distinct()
        empty = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
                              F.lit(0).cast("long").alias("n"))
    else:
        empty = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"),
                                                F.lit(0).cast("long").alias("n"))
    allb = counts.unionByName(empty).groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    return allb.select(*by, "bin", (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                       (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"), F.col("n").cast("long").alias("n"))
