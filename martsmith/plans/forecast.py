"""Forecasts of delivered orders per country and month.

Orders are reduced to one count per country and month, and only these counts, a short
series per country, reach the model.  The model is a level or a straight line through
the last months; how many months it looks back is chosen per country, by how well each
choice would have forecast the months before from what was known then.

The last known months are forecast too, from earlier ones alone, next to their true
counts.  This shows how far to trust the forecasts of the coming months.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.orders import delivered
from martsmith.operators.joins import checked_broadcast

# Months forecast at a time, and known months that are held out as a test.
HORIZON = 3

# Months looked back on, by a level and by a straight line.
LEVELS = (1, 2, 3, 6, 12)
LINES = (6, 9, 12, 18, 24)

# Earlier forecasts by which the months to look back on are chosen.
TRIALS = 12


def monthly_orders(orders: DataFrame, countries: DataFrame, as_of: _dt.date) -> DataFrame:
    """(country_iso, month, orders): distinct delivered orders created before ``as_of``, for known country codes."""
    codes = checked_broadcast(countries.select(F.col("iso_code").alias("_code")).distinct())
    created = F.col("created_at")
    counted = orders.filter(delivered(F.col("status")) & (created < F.lit(as_of).cast("timestamp_ntz")))
    known = counted.join(codes, F.col("country_iso") == F.col("_code"), "left_semi")
    month = F.trunc(created.cast("date"), "month").alias("month")
    return known.select("country_iso", month, "id").distinct().groupBy("country_iso", "month").agg(F.count("id").alias("orders"))


def _projections(known: np.ndarray) -> np.ndarray:
    """The next HORIZON values by each choice of months to look back on (one row per choice)."""
    ahead = np.arange(1, HORIZON + 1)
    rows = [np.full(HORIZON, known[-n:].mean()) for n in LEVELS]
    for n in LINES:
        last = known[-n:]
        if len(last) < 3:
            rows.append(np.full(HORIZON, last.mean()))
            continue
        slope, level = np.polyfit(np.arange(len(last)) - len(last) + 1, last, 1)
        rows.append(level + slope * ahead)
    return np.maximum(rows, 0.0)


def forecast(known: np.ndarray) -> np.ndarray:
    """The next HORIZON values of a series; a mean of the choices weighted by how well they did before."""
    trials = range(max(1, len(known) - HORIZON - TRIALS + 1), len(known) - HORIZON + 1)
    errors = np.zeros(len(LEVELS) + len(LINES))
    for end in trials:
        errors += np.abs(_projections(known[:end]) - known[end : end + HORIZON]).sum(axis=1)
    weights = 1 / (errors + 1) ** 4
    return weights @ _projections(known) / weights.sum()


def _first_day(month: int) -> _dt.date:
    """Of a month counted from year 0."""
    return _dt.date(month // 12, month % 12 + 1, 1)


def country_order_forecast(orders: DataFrame, countries: DataFrame, as_of: _dt.date = _dt.date(2026, 1, 1)) -> DataFrame:
    """Six rows per country code: (country_iso, month, orders, forecast).

    The three months before ``as_of``, a first day of a month, have their true count and a forecast
    that earlier months alone give.  The three months from then on have a null count.  Codes without
    an order before the six months have no rows.
    """
    if as_of.day != 1:
        raise ValueError("as_of must be the first day of a month")
    place = as_of.year * 12 + as_of.month - 1
    counts = monthly_orders(orders, countries, as_of)

    def forecasts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for code, months, found in zip(batch["country_iso"], batch["months"], batch["orders"]):
                # Months without orders count as none.
                back = place - np.asarray(months, np.int64)
                known = np.zeros(back.max())
                known[len(known) - back] = found
                if len(known) <= HORIZON:
                    continue
                test = known[-HORIZON:]
                yield pd.DataFrame({
                    "country_iso": code,
                    "month": [_first_day(m) for m in range(place - HORIZON, place + HORIZON)],
                    "orders": pd.array([*test.astype(int), *[None] * HORIZON], "Int64"),
                    "forecast": np.concatenate([forecast(known[:-HORIZON]), forecast(known)]),
                })

    number = F.year("month") * 12 + F.month("month") - 1
    # At most one number per month and country.
    pairs = F.sort_array(F.collect_list(F.struct(number.alias("month"), "orders")))
    series = counts.groupBy("country_iso").agg(pairs.alias("s")).select(
        "country_iso", F.col("s.month").alias("months"), F.col("s.orders").alias("orders")
    )
    return series.mapInPandas(forecasts, "country_iso string, month date, orders long, forecast double")
