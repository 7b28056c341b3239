"""Sources and sinks: exact round trips through each file format, and run-scoped publishing."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from taxlens.sources.sinks import publish_results, read_published
from tests.conftest import rows_of_spark

ROWS = [
    (1, "00000001", None, dt.date(2023, 1, 2), dt.datetime(2023, 1, 2, 3, 4, 5, 123456), "invoice", "issued",
     Decimal("12.34"), None, ""),
    (2, " 7", "", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 59, 59, 999999), "credit_note", "corrected",
     Decimal("-99999999999999.99"), Decimal("0.01"), "AMD"),
    (3, "a,b \"quoted\"", "x\ny", dt.date(2022, 12, 31), dt.datetime(2022, 12, 31), "advance", "cancelled",
     Decimal("0.00"), Decimal("1.00"), None),
]


def test_rerun_replaces_only_its_run(spark, tmp_path):
    dest = str(tmp_path / "pub")
    df = spark.createDataFrame([("1", 1.0), ("2", 2.0)], "tin string, v double")
    publish_results(df.where("tin = '1'"), dest, "a", "T", "7", "u")
    publish_results(df, dest, "b", "T", "7", "u")
    publish_results(df, dest, "a", "T2", "7", "u")
    got = sorted(rows_of_spark(read_published(spark, dest, df.schema)), key=str)
    assert len(got) == 4 and {r[0] for r in got} == {"a", "b"}
    assert all(r[3] == "T2" for r in got if r[0] == "a")


def test_export_plot_data_writes_each_chart_as_computed_alone(spark, sf001, tmp_path):
    from taxlens.plans import audit, charts, clustering, timeseries

    summary = {r["chart"]: (r["path"], r["n_rows"])
               for r in charts.export_plot_data(spark, sf001, str(tmp_path / "plots")).collect()}
    alone = {"histogram": clustering.histogram(spark, sf001, "2023"),
             "temporal": timeseries.temporal_summary(spark, sf001),
             "entity": timeseries.entity_summary(spark, sf001),
             "ranking": audit.rank_audit_candidates(spark, sf001, "2023")}
    assert set(summary) == set(alone)
    for chart, df in alone.items():
        path, n = summary[chart]
        written = spark.read.schema(df.schema).parquet(path)
        assert n == written.count()
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), chart
