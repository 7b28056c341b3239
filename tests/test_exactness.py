"""Small cases with answers worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code, time_bucket
from taxlens.operators.filters import canonical_codes
from taxlens.operators.ranking import positions_in_group
from taxlens.session import run_dir
from taxlens.sources.sinks import publish_results, read_published


def test_long_codes_stay_distinct_and_agree_with_the_filter(spark):
    codes = ["1.00000000001", "1", "123456789012345678901234567890", " 0702.10", "-0", "+5.", ".5", "n/a"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, code string")
    got = [r.c for r in df.select("i", normalize_product_code("code").alias("c")).orderBy("i").collect()]
    assert got == ["1.00000000001", "1.0", "123456789012345678901234567890.0", "702.1", "0.0", "5.0", "0.5", None]
    assert canonical_codes(codes[:3]) == sorted(got[:3])


def test_hours_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2023-03-26 02:30:00' AS t").select(
            *[time_bucket("t", g).cast("string").alias(g) for g in ("hour", "day", "week", "month")]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2023-03-26 02:00:00", "2023-03-26 00:00:00", "2023-03-20 00:00:00", "2023-03-01 00:00:00")


def test_null_is_a_group_of_its_own(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (1, 5.0)], "g int, v double")
    rows = positions_in_group(df, ["g"], "v").orderBy(F.col("g").asc_nulls_first(), "v").collect()
    assert [(r.g, r.v, r._pos, r._n) for r in rows] == [(None, 1.0, 1, 2), (None, 2.0, 2, 2), (1, 5.0, 1, 1)]


def test_an_empty_rerun_replaces_the_earlier_rows(spark):
    df, dest = spark.range(3), run_dir(spark, "test_publish")
    publish_results(df, dest, "run/1", "title")
    publish_results(df, dest, "run2")
    publish_results(df.limit(0), dest, "run/1")
    assert {r.run_id for r in read_published(spark, dest, df.schema).collect()} == {"run2"}
