"""Weeks in which a taxpayer's register sales move to a lasting new level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.cleaning import distinct_lines, with_tin
from taxlens.operators.levels import level_shifts
from taxlens.sources.tables import Tables


def weekly_values(lines: DataFrame) -> DataFrame:
    """(tin, first, values): each taxpayer's weekly sales from its first week to the last week of any taxpayer.

    Weeks without sales, and those in which returns exceed sales, count 0.
    Lines are summed before they are brought together, so a series has one
    number a week however many lines a taxpayer has.
    """
    week = F.to_date(F.date_trunc("week", "receipt_time"))
    sums = lines.groupBy("tin", week.alias("week")).agg(F.greatest(F.coalesce(F.sum("amount"), F.lit(0)), F.lit(0)).cast("double").alias("v")).checkpoint()
    last = F.lit(sums.agg(F.max("week")).first()[0]).cast("date")
    found = sums.groupBy("tin").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "v"))).alias("sales"))
    weeks = F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))
    return found.select("tin", "first", F.transform(weeks, lambda w: F.coalesce(F.try_element_at("sales", w), F.lit(0.0))).alias("values"))


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lasting change of a taxpayer's weekly sales: its first Monday, and the mean weekly sales before and after."""
    lines = with_tin(distinct_lines(Tables(spark, data_dir).receipt_lines, ["tin", "receipt_time", "amount"]))
    series = weekly_values(lines).checkpoint()
    return (level_shifts(series).join(series.select("tin", "first"), "tin")
            .select("tin", F.date_add("first", F.col("at") * 7).alias("week"), "before", "after"))
