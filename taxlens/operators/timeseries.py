"""Per-series time-series building blocks: bucketing, gap filling, seasonal baselines, anomaly scores.

A series is one ``(tin, product)`` pair. A slot is a seasonal position of a
bucket (hour of day, weekday, or a single slot for a flat baseline).

Nothing here materialises a dense grid of every series and every baseline
bucket: baseline statistics come from sums and sums of squares over the
non-empty buckets, with the number of buckets per slot taken from the
calendar, so empty buckets count as zeros without being stored. Only the
evaluation window, which a report shows bucket by bucket, is filled out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import day_after, time_bucket, to_ts

SERIES = ["tin", "product"]

_STEP = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS"}


def aggregate_series(lines: DataFrame, grain: str = "hour", time_col: str = "receipt_time",
                     product_col: str = "product_group", value_col: str = "quantity") -> DataFrame:
    """Sum a value per ``(tin, product, bucket)``; rows with a NULL product or value are skipped."""
    return (lines.where(F.col(product_col).isNotNull() & F.col(value_col).isNotNull())
            .groupBy(F.col("tin"), F.col(product_col).alias("product"),
                     time_bucket(time_col, grain).alias("bucket"))
            .agg(F.sum(value_col).alias("value")))



def bucket_calendar(start_date, end_date, grain: str) -> Column:
    """Array of every bucket start from ``start_date`` 00:00 to the last bucket of ``end_date``."""
    last = F.date_trunc(grain, day_after(end_date) - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    first = time_bucket(to_ts(start_date), grain)
    return F.sequence(first, last, F.expr(_STEP[grain]))


def _with_zeros(rows: DataFrame, keys: list[str], at: str, places: Column, values: list[str]) -> DataFrame:
    """``rows``, with a row of zeros for each of the ``places`` (of column ``at``) that a series lacks.

    ``rows`` has each series and place once. The zeros are added where the
    rows of a series have come together, so they are neither shuffled nor
    held in a hash table, however many there are.
    """
    held = rows.groupBy(*keys).agg(F.collect_list(F.struct(at, *values)).alias("held"))
    return _exploded(held, keys, at, places, {v: F.lit(0).cast(rows.schema[v].dataType) for v in values})


def _exploded(held: DataFrame, keys: list[str], at: str, places: Column, zeros: dict[str, Column]) -> DataFrame:
    lacking = F.transform(F.array_except(places, F.col(f"held.{at}")), lambda x: F.struct(x.alias(at), *[z.alias(v) for v, z in zeros.items()]))
    return held.select(*keys, F.explode(F.concat("held", lacking)).alias("_row")).select(*keys, "_row.*")


def fill_gaps(series: DataFrame, start_date, end_date, grain: str = "day",
              keys: list[str] | None = None) -> DataFrame:
    """Add a zero row for every bucket of ``[start_date, end_date]`` in which a series had nothing.

    Totals per series are unchanged.
    """
    keys = keys or SERIES
    lo, hi = to_ts(start_date), day_after(end_date)
    inside = series.where((F.col("bucket") >= lo) & (F.col("bucket") < hi)).groupBy(*keys, "bucket").agg(F.sum("value").alias("value"))
    return _with_zeros(inside, keys, "bucket", bucket_calendar(start_date, end_date, grain), ["value"])


def slot_of(bucket: Column, slot: str) -> Column:
    """Seasonal slot of a bucket: ``hour`` of day, ``weekday`` (Monday 0), ``month`` or ``none``."""
    if slot == "hour":
        return F.hour(bucket)
    if slot == "weekday":
        return F.weekday(bucket)
    if slot == "month":
        return F.month(bucket)
    if slot == "none":
        return F.lit(0)
    raise ValueError(f"unknown slot {slot!r}")


def slot_counts(start_date, end_date, grain: str, slot: str) -> dict[int, int]:
    """How many buckets of ``[start_date, end_date]`` fall in each slot, from the calendar alone."""
    s = _dt.datetime.fromisoformat(str(start_date))
    e = _dt.datetime.fromisoformat(str(end_date)) + _dt.timedelta(days=1)
    if grain == "week":
        s -= _dt.timedelta(days=s.weekday())
    step = {"hour": _dt.timedelta(hours=1), "day": _dt.timedelta(days=1),
            "week": _dt.timedelta(days=7)}[grain]
    pick = {"hour": lambda b: b.hour, "weekday": lambda b: b.weekday(),
            "month": lambda b: b.month, "none": lambda b: 0}[slot]
    out: dict[int, int] = {}
    b = s
    while b < e:
        out[pick(b)] = out.get(pick(b), 0) + 1
        b += step
    return out


def seasonal_baseline(series: DataFrame, start_date, end_date, grain: str = "hour",
                      slot: str = "hour", keys: list[str] | None = None) -> DataFrame:
    """Mean and sample deviation per series and slot over the baseline, empty buckets as 0.

    Returns ``(*keys, slot, n, mean, std)`` for every series with a bucket in
    the baseline and every slot of the baseline calendar. ``n`` is the
    calendar's bucket count for the slot; sums and sums of squares are kept
    in decimals, so the variance numerator is exact.
    """
    keys = keys or SERIES
    lo, hi = to_ts(start_date), day_after(end_date)
    base = series.where((F.col("bucket") >= lo) & (F.col("bucket") < hi))
    v = F.col("value")
    sums = base.groupBy(*keys, slot_of(F.col("bucket"), slot).alias("slot")).agg(
        F.sum(v).alias("s1"), F.sum(v * v).alias("s2"))
    ns = slot_counts(start_date, end_date, grain, slot)
    slots = sorted(ns)
    n_col = F.element_at(F.create_map(*[x for k in slots for x in (F.lit(k), F.lit(ns[k]))]), F.col("slot"))
    total = _with_zeros(sums, keys, "slot", F.array(*map(F.lit, slots)), ["s1", "s2"])
    n = n_col.cast("long")
    return total.select(*keys, F.col("slot").cast("int").alias("slot"), n.alias("n"), *_mean_and_std(n))


def _mean_and_std(n: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of ``n`` values from their sum ``s1`` and sum of squares ``s2``."""
    s1, s2 = F.col("s1"), F.col("s2")
    numer = s2 * n - s1 * s1
    var = F.when(n > 1, numer.cast("double") / (n * (n - 1)).cast("double"))
    return (s1.cast("double") / n.cast("double")).alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std")


def score_anomalies(series: DataFrame, baseline: DataFrame, range_start, range_end,
                    grain: str = "hour", slot: str = "hour", threshold: float = 3.0,
                    keys: list[str] | None = None, series_keys: DataFrame | None = None) -> DataFrame:
    """Score every bucket of the evaluation window of every series.

    ``actual`` is the bucket's value (0 when empty), ``expected`` and ``std``
    come from ``baseline`` for the bucket's slot (0 when the series had no
    baseline data), ``z = (actual - expected) / std`` is NULL without spread,
    and ``is_anomaly = abs(z) > threshold`` is NULL when ``z`` is.
    ``series_keys`` names the series to score; by default those with a bucket
    in the window or a baseline row.
    """
    keys = keys or SERIES
    lo, hi = to_ts(range_start), day_after(range_end)
    window = (series.where((F.col("bucket") >= lo) & (F.col("bucket") < hi))
              .groupBy(*keys, "bucket").agg(F.sum("value").alias("actual")))
    # Window, baseline and key of a series meet in one row before its empty buckets are filled in.
    chosen = F.lit(series_keys is None).alias("chosen")
    parts = (window.select(*keys, F.struct("bucket", "actual").alias("held"), chosen)
             .unionByName(baseline.select(*keys, F.struct("slot", F.struct("mean", "std").alias("stats")).alias("base"), chosen), allowMissingColumns=True))
    if series_keys is not None:
        parts = parts.unionByName(series_keys.select(*keys, F.lit(True).alias("chosen")), allowMissingColumns=True)
    found = (parts.groupBy(*keys).agg(F.collect_list("held").alias("held"), F.map_from_entries(F.collect_list("base")).alias("base"), F.bool_or("chosen").alias("chosen"))
             .where("chosen"))
    return _scored(found, window.schema["actual"].dataType, range_start, range_end, grain, slot, threshold, keys)


def score_against_baseline(series: DataFrame, baseline: tuple, evaluation: tuple, grain: str = "day", slot: str = "none",
                           threshold: float = 3.0, keys: list[str] | None = None) -> DataFrame:
    """Score the ``evaluation`` window of every series against its own ``baseline`` window.

    The same rows as ``score_anomalies`` with ``seasonal_baseline`` gives for
    all series, but ``series``, which must hold each bucket once, is worked
    out only once: its baseline sums and its window are taken side by side.
    """
    keys = keys or SERIES
    at, v = F.col("bucket"), F.col("value")

    def within(window):
        return (at >= to_ts(window[0])) & (at < day_after(window[1]))
    sums = series.groupBy(*keys, slot_of(at, slot).cast("int").alias("slot")).agg(
        F.sum(F.when(within(baseline), v)).alias("s1"), F.sum(F.when(within(baseline), v * v)).alias("s2"),
        F.collect_list(F.when(within(evaluation), F.struct("bucket", v.alias("actual")))).alias("held"))
    counts = slot_counts(*baseline, grain, slot)
    n = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("slot")).cast("long")
    found = sums.groupBy(*keys).agg(F.flatten(F.collect_list("held")).alias("held"),
                                    F.map_from_entries(F.collect_list(F.struct("slot", F.struct(*_mean_and_std(n))))).alias("base"))
    return _scored(found, series.schema["value"].dataType, *evaluation, grain, slot, threshold, keys)


def _scored(found: DataFrame, kind: T.DataType, range_start, range_end, grain: str, slot: str, threshold: float, keys: list[str]) -> DataFrame:
    """A row per bucket of the window from one row per series with its ``held`` buckets and its ``base`` by slot."""
    zero = F.lit(0).cast(kind)
    actual = _exploded(found, [*keys, "base"], "bucket", bucket_calendar(range_start, range_end, grain), {"actual": zero})
    stats = F.element_at("base", slot_of(F.col("bucket"), slot).cast("int"))
    scored = actual.withColumns({
        "expected": F.coalesce(stats["mean"], F.lit(0.0)),
        "std": F.coalesce(stats["std"], F.lit(0.0)),
    })
    z = F.when(F.col("std") > 0, (F.col("actual").cast("double") - F.col("expected")) / F.col("std"))
    return (scored.withColumn("z", z)
            .withColumn("is_anomaly", F.abs(F.col("z")) > F.lit(float(threshold)))
            .select(*keys, "bucket", "actual", "expected", "std", "z", "is_anomaly"))


def temporal_summary(scored: DataFrame, product_col: str = "product") -> DataFrame:
    """Per product and bucket: actual and expected totals and the number of unusual series."""
    return (scored.groupBy(product_col, "bucket")
            .agg(F.sum("actual").alias("actual_sum"), F.sum("expected").alias("expected_sum"),
                 F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("n_anomalies")))


def entity_summary(scored: DataFrame) -> DataFrame:
    """Per taxpayer: actual and expected totals, unusual buckets and the largest ``abs(z)``."""
    return (scored.groupBy("tin")
            .agg(F.sum("actual").alias("actual_sum"), F.sum("expected").alias("expected_sum"),
                 F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("n_anomalies"),
                 F.max(F.abs(F.col("z"))).alias("max_abs_z")))
