"""Explained risks: contributions add up to the risk, and later outcomes change nothing. All taxpayers in the small cases are made up."""

import math

import numpy as np
import pytest

from taxlens.operators.audit import CATEGORICAL, NUMERIC
from taxlens.plans.explanations import explain_audit_risk, explain_years

FEATURES = "tin string, TIME_FLAG string, " + ", ".join(f"{c} double" for c in NUMERIC) + ", sector string, REGION_CODE string"
AUDITS = "tin string, time_flag string, is_fraud int, audit_type string"


def by_tin(found) -> dict[str, list]:
    out: dict[str, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.tin, r["rank"])):
        out.setdefault(r.tin, []).append(r)
    for own in out.values():
        assert 0 < own[0].risk < 1 and len({(r.base, r.risk) for r in own}) == 1
        assert own[0].base + sum(r.contribution for r in own) == pytest.approx(math.log(own[0].risk / (1 - own[0].risk)), abs=1e-6)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and own == sorted(own, key=lambda r: (-abs(r.contribution), r.feature))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contributions_add_up(spark, request, folder):
    found = by_tin(explain_audit_risk(spark, request.getfixturevalue(folder)))
    assert len(found) > 100 and len({tuple(sorted(r.feature for r in own)) for own in found.values()}) == 1


def cases(spark):
    """60 audited taxpayers; fraud goes with a high share of returns. Two of the scored ones are alike, one is far beyond all others."""
    rng = np.random.default_rng(1)
    past = [(f"{i}", "2023", 1.0 * i, *map(float, rng.normal(0, 1, 3)), float(i % 2 + rng.normal(0, 0.1)), 0.5, "Trade", "01") for i in range(60)]
    now = [("a", "2024", 5.0, 0.0, 0.0, None, 1.0, 0.5, "Trade", "01"), ("b", "2024", 5.0, 0.0, 0.0, None, 1.0, 0.5, "Trade", "01"),
           ("c", "2024", 1e12, 1e12, -1e12, 1e12, 1e12, 0.5, "Trade", "01"), ("d", "2024", 5.0, 0.0, 0.0, None, 0.0, 0.5, "Trade", "01")]
    return spark.createDataFrame(past + now, FEATURES), [(f"{i}", "2023", i % 2, "desk") for i in range(60)]


def test_without_outcomes_everyone_is_at_the_prior(spark):
    features, audits = cases(spark)
    found = by_tin(explain_years(features, spark.createDataFrame(audits[:1], AUDITS), "2024"))
    assert set(found) == set("abcd") and {r.risk for own in found.values() for r in own} == {0.5}
