"""Forecasts of monthly series by exponential smoothing with level, trend and season.

The state starts from what two years have in common: the mean change from one
year to the next gives the trend, and what remains of each calendar month the
season. Both count only as far as the years bear them out, so a noisy series is
continued near its level, while a straight line or a repeated year is continued
exactly. Smoothing then moves the state towards the latest months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import types as T

YEAR = 12
# How far each month's surprise moves the level, the trend and the month's season.
LEVEL, TREND, SEASON = 0.05, 0.005, 0.1


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, and 0 where b is 0."""
    return np.divide(a, b, out=np.zeros_like(a), where=b != 0)


def smoothed_forecast(x: np.ndarray, horizon: int = YEAR) -> np.ndarray:
    """The next `horizon` months of each row of `x`, which holds two whole years; NaN marks an unknown month.

    A row without any known month gives 0.
    """
    known = ~np.isnan(x)
    t = np.arange(x.shape[1]) - (x.shape[1] - 1) / 2
    first, second = x[:, :YEAR], x[:, YEAR:]
    both = known[:, :YEAR] & known[:, YEAR:]
    pairs = both.sum(1).astype(float)
    change = np.where(both, second - first, 0)
    mean = _ratio(change.sum(1), pairs)
    noise = _ratio((np.where(both, change - mean[:, None], 0) ** 2).sum(1), pairs * np.maximum(pairs - 1, 1))
    # A change within its own noise does not count, and one that few months show counts less.
    trend = mean / YEAR * _ratio(np.maximum(mean ** 2 - 2 * noise, 0), mean ** 2) * pairs / YEAR
    rest = np.where(known, x - trend[:, None] * t, 0)
    level = _ratio(rest.sum(1), known.sum(1).astype(float))
    rest = np.where(known, rest - level[:, None], 0)
    a, b = np.where(both, rest[:, :YEAR], 0), np.where(both, rest[:, YEAR:], 0)
    alike = np.maximum(_ratio(2 * (a * b).sum(1), (a * a + b * b).sum(1)), 0)
    season = alike[:, None] * _ratio(rest[:, :YEAR] + rest[:, YEAR:], known[:, :YEAR].astype(float) + known[:, YEAR:])
    level = level + trend * (t[0] - 1)
    for month in range(x.shape[1]):
        level = level + trend
        surprise = np.where(known[:, month], x[:, month] - level - season[:, month % YEAR], 0)
        level = level + LEVEL * surprise
        trend = trend + TREND * surprise * pairs / YEAR
        season[:, month % YEAR] += SEASON * alike * surprise
    ahead = np.arange(horizon)
    return level[:, None] + trend[:, None] * (ahead + 1) + season[:, (x.shape[1] + ahead) % YEAR]


def _forecasts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            values = np.array([np.asarray(v, float) for v in batch["values"]])
            yield batch.assign(expected=list(np.maximum(smoothed_forecast(values), 0)))


def with_forecast(series: DataFrame) -> DataFrame:
    """`series` with `expected`, the year after the 24 months in `values` (NULL where unknown), never below 0."""
    schema = T.StructType([*series.schema.fields, T.StructField("expected", T.ArrayType(T.DoubleType()))])
    return series.mapInPandas(_forecasts, schema)
