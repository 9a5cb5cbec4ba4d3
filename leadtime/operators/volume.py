"""Forecasts of monthly order volumes by exponential smoothing with trend and yearly season."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import month_end
from leadtime.functions.joins import lookup

YEAR = 12
AHEAD = 6
TESTED = 6
# Weights of the newest month in the level, the trend and the season; the best-fitting ones are taken.
WEIGHTS = tuple(product((0.05, 0.2, 0.5, 0.8), (0.0, 0.05, 0.2), (0.0, 0.1, 0.4)))


def continue_series(series: np.ndarray, months: int) -> np.ndarray | None:
    """The next ``months`` values of a monthly series, or None with less than two years.

    Level, trend and season start from the first two years and follow each later month by fixed
    weights. The weights with the smallest squared one-month errors are used.
    """
    if len(series) < 2 * YEAR:
        return None
    first, second = series[:YEAR].mean(), series[YEAR : 2 * YEAR].mean()
    slope, middle = (second - first) / YEAR, (YEAR - 1) / 2
    line = first + slope * (np.arange(2 * YEAR) - middle)
    start = (series[: 2 * YEAR] - line).reshape(2, YEAR).mean(axis=0)
    # All weights are tried side by side.
    a, b, c = np.array(WEIGHTS).T
    level, trend = np.full(len(a), first - slope * (middle + 1)), np.full(len(a), slope)
    season, errors = np.tile(start, (len(a), 1)), np.zeros(len(a))
    for at, value in enumerate(series):
        own = season[:, at % YEAR]
        wrong = value - (level + trend + own)
        errors += wrong**2
        level, trend = level + trend + a * wrong, trend + a * b * wrong
        season[:, at % YEAR] = own + c * (1 - a) * wrong
    best = int(errors.argmin())
    ahead = np.arange(1, months + 1)
    return np.maximum(level[best] + ahead * trend[best] + season[best][(len(series) + ahead - 1) % YEAR], 0.0)


def _errors(series: np.ndarray) -> tuple[float | None, float | None]:
    """Mean absolute errors over the last months, of one-month forecasts and of last year's values."""
    if len(series) < 2 * YEAR + TESTED:
        return None, None
    last = range(len(series) - TESTED, len(series))
    forecast = np.mean([abs(series[at] - continue_series(series[:at], 1)[0]) for at in last])
    return float(forecast), float(np.mean([abs(series[at] - series[at - YEAR]) for at in last]))


def order_volume_forecast(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per customer state and each of the next six months: forecast, last year's orders, and how well either did lately.

    Orders are counted per state and month by Spark; what one task then continues is a
    state's series, one number a month.
    """
    located = lookup(purchases, buyers.select("customer_id", "customer_state"), "customer_id")
    counts = located.groupBy("customer_state", month_end("order_purchase_timestamp").alias("month_end")).agg(F.count(F.lit(1)).alias("orders"))
    span = purchases.agg(*(f(month_end("order_purchase_timestamp")).alias(n) for n, f in (("first", F.min), ("last", F.max)))).first()

    def forecast(state: pd.DataFrame) -> pd.DataFrame:
        months = pd.period_range(span["first"], span["last"], freq="M")
        by_month = pd.Series(state["orders"].to_numpy(float), pd.PeriodIndex(pd.to_datetime(state["month_end"]), freq="M"))
        series = by_month.reindex(months, fill_value=0.0).to_numpy()
        coming, (error, last_year_error) = continue_series(series, AHEAD), _errors(series)
        ago = [len(series) + i - YEAR for i in range(AHEAD)]
        return pd.DataFrame({
            "customer_state": state["customer_state"].iloc[0],
            "month_end": [(months[-1] + i).end_time.date() for i in range(1, AHEAD + 1)],
            "forecast_orders": [None] * AHEAD if coming is None else coming,
            "last_year_orders": pd.array([int(series[i]) if i >= 0 else None for i in ago], "Int64"),
            "forecast_error": error,
            "last_year_error": last_year_error,
        })

    columns = "customer_state string, month_end date, forecast_orders double, last_year_orders bigint, forecast_error double, last_year_error double"
    return counts.groupBy("customer_state").applyInPandas(forecast, columns)
