"""Clustering jobs: SQL agreement for the exact ones, small exact cases and model invariants."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from taxlens.operators import clustering as cl
from taxlens.plans import clustering
from tests.conftest import check_against_sql

CASES = [
    ("encode_categories", ["tin", "sector_slot", "region_slot", "n_sector_slots", "n_region_slots"]),
    ("scale_features", ["tin", "TIME_FLAG", "A41_scaled", "AVG_N_EMPLOYEES_scaled"]),
    ("cluster_profile", ["cluster", "feature", "n", "mean", "median", "std"]),
    ("peer_deviation", ["tin", "cluster", "productivity", "z", "pct_rank"]),
    ("histogram", ["bin", "lo", "hi", "n"]),
]


@pytest.mark.parametrize("name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(clustering, name)(spark, data_dir)
    rows = check_against_sql(spark, data_dir, df, getattr(clustering, name.upper() + "_SQL"), columns)
    if which == "sf001":
        assert rows


def test_scale_small_case(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", None, 5.0), ("c", 3.0, 5.0)], "tin string, x double, c double")
    got = {r["tin"]: (r["x_scaled"], r["c_scaled"]) for r in cl.scale_features(df, ["x", "c"]).collect()}
    assert got["a"][0] == pytest.approx(-1.0) and got["b"][0] == pytest.approx(0.0)
    assert got["c"][0] == pytest.approx(1.0) and all(v[1] == 0.0 for v in got.values())


def test_histogram_small_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    assert [r["n"] for r in cl.histogram(df, "x", 2).orderBy("bin").collect()] == [2, 3]
    same = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [tuple(r) for r in cl.histogram(same, "x", 2).collect()] == [(1, 7.0, 7.0, 2)]


def test_peer_deviation_small_case(spark):
    df = spark.createDataFrame([("a", "k", 1.0), ("b", "k", 2.0), ("c", "k", 3.0), ("d", "k", None)],
                               "tin string, cluster string, y double")
    got = {r["tin"]: (r["z"], r["pct_rank"]) for r in cl.peer_deviation(df, "y").collect()}
    assert got["a"] == pytest.approx((-1.0, 0.0)) and got["b"] == pytest.approx((0.0, 0.5))
    assert got["c"] == pytest.approx((1.0, 1.0)) and got["d"] == (None, None)


def _planted(spark):
    rnd = random.Random(3)
    rows = []
    for ci, (cx, cy) in enumerate([(0, 0), (10, 0), (0, 10)]):
        for i in range(20):
            rows.append((f"{ci}{i:02d}", "2023", ci, Vectors.dense([cx + rnd.uniform(-0.1, 0.1),
                                                                      cy + rnd.uniform(-0.1, 0.1)])))
    return spark.createDataFrame(rows, ["tin", "TIME_FLAG", "truth", "features"])


def test_planted_clusters_recovered(spark):
    df = _planted(spark)
    ks = {r["k"]: r["is_best"] for r in cl.choose_k(df, [2, 3, 4, 5]).collect()}
    assert ks[3]
    out = cl.cluster_entities(df, 3)
    pairs = out.select("truth", "cluster").distinct().collect()
    assert len(pairs) == 3 and len({r["cluster"] for r in pairs}) == 3
    assert out.agg(F.max("distance")).first()[0] < 0.3
    # clusters are numbered by their smallest key: "000" is in cluster 0
    assert out.where(F.col("tin") == "000").first()["cluster"] == 0


def test_run_clustering_reports_requested_tins(spark, sf001, tmp_path):
    df = clustering.run_clustering(spark, sf001, {"year": "2023", "TINs": {"7": {}}}, out=str(tmp_path / "c"))
    rows = df.collect()
    assert {r["tin"] for r in rows} <= {"00000007"}
    assert spark.read.parquet(str(tmp_path / "c" / "profiles")).count() > 0


def test_request_lists_choose_the_clustered_columns(spark, sf0001):
    p = clustering.clustering_params({"employee_columns": ["AVG_N_EMPLOYEES"], "product_columns": ["56.10"], "sector_columns": "sector"})
    vec, numeric, categorical = clustering.peer_features(spark, sf0001, "2023", columns=p["columns"])
    assert "AVG_N_EMPLOYEES" in numeric and "56.1" in numeric and "EMPLOYEE_CHANGE" not in vec.columns
    assert "sector" in categorical and "level1" not in categorical
    with pytest.raises(ValueError, match="employee_columns"):
        clustering.peer_features(spark, sf0001, "2023", columns={"employee_columns": ["no such column"]})


def test_histogram_by_group_shares_edges_and_matches_brute_force(spark):
    rows = [("a", float(v)) for v in range(10)] + [("b", 9.0), ("b", 9.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["bin"]): (r["lo"], r["hi"], r["n"]) for r in cl.histogram(df, "v", 5, by=["g"]).collect()}
    edges = [(i * 9 / 5, (i + 1) * 9 / 5) for i in range(5)]
    want = {}
    for g in ("a", "b"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for i, (lo, hi) in enumerate(edges):
            n = sum(1 for v in vals if (lo <= v < hi) or (i == 4 and v == 9.0))
            want[(g, i + 1)] = (lo, hi, n)
    assert set(got) == set(want)
    for k, (lo, hi, n) in want.items():
        assert abs(got[k][0] - lo) < 1e-9 and abs(got[k][1] - hi) < 1e-9 and got[k][2] == n, k
    whole = {r["bin"]: r["n"] for r in cl.histogram(df, "v", 5).collect()}
    assert whole == {b: sum(want[(g, b)][2] for g in ("a", "b")) for b in range(1, 6)}
