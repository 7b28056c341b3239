"""Monthly revenue expected of each taxpayer in the coming year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.cleaning import latest_reports
from taxlens.operators.forecast import with_forecast
from taxlens.sources.tables import Tables

# Fewest months with a known revenue that a forecast is made from.
LEAST_MONTHS = 12


def revenue_forecast(reports: DataFrame, year: int) -> DataFrame:
    """Each month of `year` for every taxpayer that reported in the two years before.

    `expected` rests on those two years alone and is NULL if fewer than
    LEAST_MONTHS of their months have a revenue; a missing month is unknown,
    not zero. `actual` is what was reported for the month itself.
    """
    start, end, begin = dt.date(year - 2, 1, 1), dt.date(year + 1, 1, 1), dt.date(year, 1, 1)
    seen = reports.where((F.col("period_month") >= F.lit(start)) & (F.col("period_month") < F.lit(end)))
    monthly = latest_reports(seen.select("tin", F.trunc("period_month", "month").alias("period_month"), "revision", "submitted_at", "report_id", "revenue"))
    place = (F.year("period_month") - (year - 2)) * 12 + F.month("period_month") - 1
    # At most 36 numbers a taxpayer come together.
    found = (monthly.groupBy("tin").agg(F.min("period_month").alias("first"), F.map_from_entries(F.collect_list(F.struct(place, "revenue"))).alias("revenue"))
             .where(F.col("first") < F.lit(begin)))

    def months(first: int, last: int):
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda i: F.try_element_at("revenue", i))

    series = found.select("tin", months(0, 23).cast("array<double>").alias("values"), months(24, 35).alias("actual"))
    n = F.size(F.filter("values", lambda v: v.isNotNull())).cast("long")
    rows = with_forecast(series).select("tin", n.alias("n_history"), F.posexplode(F.arrays_zip("expected", "actual")))
    return rows.select("tin", F.add_months(F.lit(begin), F.col("pos")).alias("month"), "n_history",
                       F.when(F.col("n_history") >= LEAST_MONTHS, F.col("col.expected")).alias("expected"), F.col("col.actual").alias("actual"))


def forecast_revenue(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Revenue expected of each taxpayer in each month of a year, next to what it reported."""
    return revenue_forecast(Tables(spark, data_dir).tax_reports, year)
