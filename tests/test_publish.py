"""Published analyses: one row per taxpayer and run, stamps, reruns and refused requests."""

import pytest

from taxlens.plans.publish import STANDING_RUNS, publish_analyses, publish_analysis
from taxlens.plans.sales import entities_trading
from taxlens.sources.sinks import read_published


def test_standing_dashboards_and_a_rerun(spark, sf001, tmp_path):
    dest = str(tmp_path / "dashboards")
    table = publish_analyses(spark, sf001, dest)
    assert table.columns == ["run_id", "tin", "cluster", "score", "dashboard_title", "usergroup_id", "added_by_user"]
    rows = table.collect()
    by_run = {run: {r.tin: r for r in rows if r.run_id == run} for run in STANDING_RUNS}
    assert sum(map(len, by_run.values())) == len(rows)
    assert all((r.dashboard_title, r.usergroup_id, r.added_by_user) == (r.run_id, "7", "analyst_001") for r in rows)
    for run in ("audit", "series"):
        assert set(by_run[run]) == {"00000001", "00000006", "00000007"} and all(r.cluster is None for r in by_run[run].values())
    assert all(r.score is None or 0 <= r.score <= 1 for r in by_run["audit"].values())
    assert any(r.score is not None for r in by_run["audit"].values())
    trading = {r.tin for r in entities_trading(spark, sf001, year="2024").collect()}
    assert set(by_run["peers"]) == trading
    clusters = {}
    for r in by_run["peers"].values():
        if r.score is not None:
            clusters.setdefault(r.cluster, []).append(r.score)
    assert clusters and all(abs(sum(z) / len(z)) < 1e-6 for z in clusters.values())

    model, request = STANDING_RUNS["audit"]
    scores = publish_analysis(spark, sf001, dest, "audit", model, {**request, "TIN": ["6"]})
    again = read_published(spark, dest, scores.schema).collect()
    assert [r.tin for r in again if r.run_id == "audit"] == ["00000006"]
    assert len(again) == len(rows) - 2


@pytest.mark.parametrize("run, change", [("series", {"target_col": "nonsense"}), ("peers", {"revenue_columns": ["nonsense"]}), ("peers", {"target_column": "nonsense"})])
def test_unknown_columns_are_refused(spark, sf001, tmp_path, run, change):
    model, request = STANDING_RUNS[run]
    with pytest.raises(ValueError, match="nonsense"):
        publish_analysis(spark, sf001, str(tmp_path), run, model, {**request, **change})
