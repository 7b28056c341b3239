"""Registry history: SQL agreement, interval laws and order-independent merging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxlens.operators import registry as reg
from taxlens.plans import registry
from tests.conftest import check_against_sql, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["registry_history", "merge_taxpayer_registry"])
def test_matches_sql(spark, request, which, name, tmp_path):
    data_dir = request.getfixturevalue(which)
    df = getattr(registry, name)(spark, data_dir, str(tmp_path / "hist"))
    rows = check_against_sql(spark, data_dir, df, getattr(registry, name.upper() + "_SQL"))
    if which == "sf001":
        assert rows


def test_intervals_do_not_overlap_or_leave_gaps(spark, sf001, tmp_path):
    h = registry.registry_history(spark, sf001, str(tmp_path / "h"))
    nxt = F.lead("valid_from").over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("tin").orderBy("valid_from"))
    bad = h.withColumn("n", nxt).where(
        (F.col("n").isNotNull() & (F.col("valid_to") != F.date_sub("n", 1))) |
        (F.col("n").isNull() & (F.col("valid_to").isNotNull() | ~F.col("is_current"))))
    assert bad.count() == 0


def test_merging_in_batches_equals_one_merge(spark, sf001, tmp_path):
    from taxlens.sources.tables import Tables
    rows = Tables(spark, sf001).taxpayer_registry
    cut = dt.datetime(2023, 1, 1)
    late, early = rows.where(F.col("recorded_at") >= cut), rows.where(F.col("recorded_at") < cut)
    # newer rows first, older rows second: the result must not depend on arrival order
    registry.merge_into_history(spark, str(tmp_path / "b"), late)
    batched = registry.merge_into_history(spark, str(tmp_path / "b"), early)
    once = registry.merge_into_history(spark, str(tmp_path / "o"), rows)
    assert sorted(rows_of_spark(batched), key=str) == sorted(rows_of_spark(once), key=str)
    # merging the same rows again adds nothing
    again = registry.merge_into_history(spark, str(tmp_path / "o"), rows)
    assert again.count() == once.count()


def test_one_taxpayers_rows_write_one_group_only(spark, sf0001, tmp_path):
    from taxlens.sources.tables import Tables
    rows = Tables(spark, sf0001).taxpayer_registry
    once = registry.merge_into_history(spark, str(tmp_path / "h"), rows)
    want = sorted(rows_of_spark(once), key=str)
    again = registry.merge_into_history(spark, str(tmp_path / "h"), rows.where(F.col("tin") == rows.first().tin))
    assert sorted(rows_of_spark(again), key=str) == want
    assert len(list((tmp_path / "h" / "v=1").glob("bucket=*"))) == 1
