"""Audit jobs: SQL agreement, the metric definitions, ranking helpers, and model laws."""

import pytest
from pyspark.sql import functions as F

from taxlens.operators import audit as au
from taxlens.operators.ranking import global_row_number, running_sum_before, top_k_per_group
from taxlens.plans import audit
from tests.conftest import check_against_sql

CASES = [
    ("training_set", ["tin", "TIME_FLAG", "is_fraud", "audit_type", "n_report_months", "n_receipts"]),
    ("rank_audit_candidates", ["sector", "rank", "tin", "score"]),
    ("evaluate_risk", ["tp", "fp", "fn", "tn", "precision", "recall", "auc"]),
]


@pytest.mark.parametrize("name,columns", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, columns):
    data_dir = request.getfixturevalue(which)
    df = getattr(audit, name)(spark, data_dir)
    rows = check_against_sql(spark, data_dir, df, getattr(audit, name.upper() + "_SQL"), columns)
    if which == "sf001":
        assert rows


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.8, 0), (0.1, 0)], "score double, label int")
    r = au.evaluate_scores(df).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 0, 1) and r["auc"] == pytest.approx(0.875)


def test_ranking_helpers_match_windows(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") * 7919 % 101).alias("v"), (F.col("id") % 3).alias("g"))
    ranked = {r["id"]: r["rank"] for r in global_row_number(df, [F.col("v").desc(), F.col("id")], partitions=5).collect()}
    expect = sorted(df.collect(), key=lambda r: (-r["v"], r["id"]))
    assert [ranked[r["id"]] for r in expect] == list(range(1, 501))
    run = {r["id"]: r["before"] for r in running_sum_before(df, [F.col("id")], "v", "before", partitions=4).collect()}
    acc = 0
    for i in range(500):
        assert run[i] == acc
        acc += i * 7919 % 101
    top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, salt_key="id", salt_buckets=8)
    got = {(r["g"], r["rank"]): r["id"] for r in top.collect()}
    for g in range(3):
        exp = sorted([r for r in df.collect() if r["g"] == g], key=lambda r: (-r["v"], r["id"]))[:3]
        assert [got[(g, k)] for k in (1, 2, 3)] == [r["id"] for r in exp]


def test_run_audit_laws(spark, tmp_path):
    # the held-out year needs enough audits to measure ranking quality, so this runs on the larger tables
    from tests.conftest import data_root
    import os
    res = audit.run_audit(spark, os.path.join(data_root(), "sf0.1"), out=str(tmp_path / "a"))
    rows = res.collect()
    scored = [r for r in rows if r["status"] == "scored"]
    assert scored and all(0.0 <= r["risk"] <= 1.0 for r in scored)
    assert sorted(r["rank"] for r in scored) == list(range(1, len(scored) + 1))
    assert all(r["risk"] is None and r["rank"] is None for r in rows if r["status"] == "no_features")
    by_rank = sorted(scored, key=lambda r: r["rank"])
    assert all(a["risk"] >= b["risk"] for a, b in zip(by_rank, by_rank[1:]))
    metrics = spark.read.parquet(str(tmp_path / "a" / "metrics")).first()
    assert metrics["auc"] is not None and metrics["auc"] > 0.5


def test_risk_model_encodes_sector_and_region(spark, sf001):
    names = {r.feature for r in audit.train_risk_model(spark, sf001).collect()}
    assert "log_A41" in names and sum(n.startswith("sector=") for n in names) > 2 and sum(n.startswith("REGION_CODE=") for n in names) > 2


def test_scored_year_outcomes_do_not_leak(spark, sf001, tmp_path):
    from taxlens.operators.cleaning import with_tin
    from taxlens.sources.tables import Tables
    feats = audit.audit_features(spark, sf001, str(tmp_path / "f"))
    audits = with_tin(Tables(spark, sf001).audit_outcomes)
    flipped = audits.withColumn("is_fraud", F.when(F.col("time_flag") == "2024", 1 - F.col("is_fraud"))
                                .otherwise(F.col("is_fraud")))
    a = au.train_risk_model(au.training_pairs(feats, audits, "2024"))
    b = au.train_risk_model(au.training_pairs(feats, flipped, "2024"))
    target = feats.where(F.col("TIME_FLAG") == "2024")
    ra = {r["tin"]: r["risk"] for r in au.score_risk(a, target).collect()}
    rb = {r["tin"]: r["risk"] for r in au.score_risk(b, target).collect()}
    assert ra == rb


def test_score_audit_requests_shapes(spark, sf001, tmp_path):
    df = audit.score_audit_requests(spark, sf001, out=str(tmp_path / "s"))
    rows = df.collect()
    assert rows and all((r["status"], r["risk"] is None) in (("scored", False), ("no_model", False), ("no_features", True)) for r in rows)
    # The first audited year has no outcome before it to learn from.
    assert {r["time_flag"] for r in rows if r["status"] == "no_model"} == {"2022"} and all(r["status"] != "scored" for r in rows if r["time_flag"] == "2022")
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows if r["risk"] is not None)
    assert any(r["status"] == "scored" for r in rows)
    assert len({(r["request_id"], r["tin"]) for r in rows}) == len(rows)
