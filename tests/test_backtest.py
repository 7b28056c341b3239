"""The quarterly backtest of risk models: what it may know, how it learns, and its AUC."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxlens.operators.boosting import boosted_margins
from taxlens.operators.cleaning import with_tin
from taxlens.plans.backtest import backtest, backtest_risk_model, chosen_trees, quarter_auc
from taxlens.sources.tables import Tables


def test_trees_learn_what_tells_cases_apart(spark):
    rows = [("a", int(i % 4 == 0), [str(i % 3), "x" if i % 4 == 0 else "y"]) for i in range(200)] + [("a", None, ["0", "x"]), ("a", None, ["0", "new"]), ("a", None, ["1", "y"])]
    rows += [("b", 1, ["0", "x"]), ("b", None, ["0", "x"])]
    got = boosted_margins(spark.createDataFrame(rows, "model string, label int, bins array<string>"), 5).where("label IS NULL").collect()
    margins = {(r.model, *r.bins): r.margins for r in got}
    assert margins["a", "0", "x"][-1] > 0.3 and margins["a", "1", "y"][-1] < -1.5 and all(len(m) == 6 for m in margins.values())
    assert margins["a", "0", "new"] == pytest.approx([margins["a", "0", "new"][0]] * 6) and set(margins["b", "0", "x"]) == {None}


def test_model_choice_uses_known_outcomes_alone(spark):
    first, second = dt.date(2023, 1, 1), dt.date(2023, 4, 1)
    good, bad = [0.0, 1.0, 2.0, 0.0, 5.0, 0.0, 0.0, 0.0, -5.0], [0.0] * 8 + [9.0]
    rows = [(first, dt.date(2023, 3, 1), 1, good), (first, dt.date(2023, 5, 1), 1, bad)]
    tested = spark.createDataFrame(rows, "quarter_day date, closed_on date, is_fraud int, margins array<double>")
    days = F.array(F.lit(first), F.lit(second), F.lit(dt.date(2023, 7, 1)))
    assert {r.quarter_day: r.trees for r in chosen_trees(tested, days).collect()} == {second: 4, dt.date(2023, 7, 1): 4}


def test_auc_of_each_quarter(spark):
    rows = [(1, 0.9, 1), (1, 0.5, 0), (1, 0.5, 1), (1, 0.1, 0), (2, 0.2, 1), (2, 0.8, 0), (2, 0.8, 0), (3, 0.5, 1), (4, None, 1)]
    got = {r.quarter_day: r.auc for r in quarter_auc(spark.createDataFrame(rows, "quarter_day int, risk double, is_fraud int")).collect()}
    assert got == {1: 0.875, 2: 0.0, 3: None}


def test_later_records_change_no_risk(spark, sf0001):
    t = Tables(spark, sf0001)
    audits = with_tin(t.audit_outcomes).checkpoint()
    day = dt.date(2024, 4, 1)

    class Earlier:
        """The tables without anything that came in on the day or after."""
        tax_reports = t.tax_reports.where(F.col("submitted_at") < F.lit(day))
        receipt_lines = t.receipt_lines.where(F.col("received_at") < F.lit(day))
        purchase_invoices = t.purchase_invoices.where(F.col("issued_at") < F.lit(day))
        taxpayer_registry = t.taxpayer_registry.where(F.col("recorded_at") < F.lit(day))

    turned = audits.withColumn("is_fraud", F.when(F.col("closed_on") >= F.lit(day), 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    full, early = ({r.audit_id: r.risk for r in backtest(a, tables).where(F.col("quarter_day") <= F.lit(day)).collect()} for a, tables in ((audits, t), (turned, Earlier)))
    assert full == pytest.approx(early) and any(full.values())


def test_every_decided_audit_has_a_row(spark, odd):
    found = backtest_risk_model(spark, odd)
    assert found.columns == ["audit_id", "tin", "time_flag", "quarter", "is_fraud", "n_train", "risk", "auc"]
    assert found.count() == with_tin(Tables(spark, odd).audit_outcomes).where("is_fraud IS NOT NULL").count()
    assert all(r.risk is None or 0 <= r.risk <= 1 for r in found.collect())
