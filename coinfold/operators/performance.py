"""Return and risk of the portfolio, from daily prices of what it holds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.functions.timeutil import date_literal, ntz_literal
from coinfold.schemas import AMOUNT

# Money flows are summed per hour, with the first moments of their distance from its start. Within the
# rates looked at, (1 + rate) ** hours has a Taylor series of which this many terms leave no visible error.
MOMENTS = 5
HOUR_YEARS = 1 / (24 * 365)
LOWEST_RATE, HIGHEST_RATE = -0.9999, 1000.0
GRID = 4_000


def is_price(price: Column) -> Column:
    """Finite and above 0; NULL and NaN are not."""
    return F.coalesce((price > 0) & (price < float("inf")), F.lit(False))


def day_pairs(prices: DataFrame) -> DataFrame:
    """``(symbol, date, previous, price)`` for every price of ``(symbol, date, price)`` with one on the calendar day before."""
    by_day = Window.partitionBy("symbol").orderBy("date")
    pairs = prices.select(
        "symbol", "date", "price", F.lag("price").over(by_day).alias("previous"), F.lag("date").over(by_day).alias("_before"))
    return pairs.where(F.datediff("date", "_before") == 1).select("symbol", "date", "previous", "price")


def mapped_prices(history: DataFrame, snapshot: DataFrame, mappings: DataFrame, today: dt.date) -> DataFrame:
    """Stored prices of other days, and for ``today`` the live price of the very coin that each ticker maps to.

    Unlike a price by symbol alone, today's then belongs to the same coin as yesterday's.
    """
    live = mappings.join(snapshot.select("id", F.col("current_price").alias("price")), "id")
    past = history.where(F.col("date") != date_literal(today)).select("symbol", "date", "price")
    return past.unionByName(live.select("symbol", date_literal(today).alias("date"), "price"))


def time_weighted_return(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """``(date, positions, start_value, end_value, return, growth)``: each day's return on what was held the day before.

    ``positions`` is ``(date, coin, quantity, ...)``. Both values of a day are of
    the same quantities, so trades, deposits and withdrawals leave its return
    alone; a coin without a price on either day counts in neither value.
    ``growth`` chains the returns up to that day.
    """
    usable = day_pairs(prices).where(is_price(F.col("previous")) & is_price(F.col("price")))
    held = positions.select(F.lower("coin").alias("symbol"), F.date_add("date", 1).alias("date"), F.col("quantity").cast("double").alias("quantity"))
    days = held.join(usable, ["symbol", "date"]).groupBy("date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.col("quantity") * F.col("previous")).alias("start_value"),
        F.sum(F.col("quantity") * F.col("price")).alias("end_value"),
    )
    ratio = F.col("end_value") / F.col("start_value")
    # One row per day, so a single task can chain them.
    return days.select("*", (ratio - 1).alias("return"), F.product(ratio).over(Window.orderBy("date")).alias("growth"))


def value_at_risk(portfolio: DataFrame, history: DataFrame, tails: dict[float, int]) -> DataFrame:
    """``(confidence, scenarios, value_at_risk, expected_shortfall)`` of ``portfolio (coin, value, ...)``.

    Every stored day is a scenario: its price moves are applied to today's
    positions, and one without a move that day stays as it is. ``tails`` maps
    a confidence to the percentage of worst days it looks at: the mildest of
    these gives the value at risk, their mean the expected shortfall.
    """
    held = portfolio.where(is_price(F.col("value"))).groupBy(F.lower("coin").alias("symbol")).agg(F.sum("value").alias("value"))
    moves = day_pairs(history.select("symbol", "date", "price")).where(
        is_price(F.col("previous")) & (F.abs("price") < float("inf")))
    results = held.join(moves, "symbol").groupBy("date").agg(
        F.sum(F.col("value") * (F.col("price") / F.col("previous") - 1)).alias("result"))
    # One row per stored day from here on.
    ranked = results.select(
        "result", F.row_number().over(Window.orderBy("result")).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("scenarios"))
    levels = F.array(*[F.struct(F.lit(c).alias("confidence"), F.lit(t).alias("tail")) for c, t in tails.items()])
    worst = ranked.select("*", F.inline(levels)).where(F.col("place") <= F.ceil(F.col("scenarios") * F.col("tail") / 100))
    return worst.groupBy("confidence").agg(
        F.max("scenarios").alias("scenarios"),
        (0.0 - F.max("result")).alias("value_at_risk"),
        (0.0 - F.avg("result")).alias("expected_shortfall"),
    )


def yearly_rate(years: np.ndarray, moments: np.ndarray, value: float) -> float | None:
    """The rate at which the flows, each grown to the end, and ``value`` add up to 0; of several, the one nearest 0.

    ``moments[i, j]`` is the sum of ``flow * (later part of its years) ** j / j!``
    over the flows with about ``years[i]`` to go.
    """
    def balance(growth: np.ndarray) -> np.ndarray:
        """Final balance for each logarithm of 1 + rate."""
        terms = moments @ (growth[None, :] ** np.arange(MOMENTS)[:, None])
        return (np.exp(np.outer(years, growth)) * terms).sum(axis=0) + value

    grid = np.linspace(np.log1p(LOWEST_RATE), np.log1p(HIGHEST_RATE), GRID)
    sign = np.sign(np.concatenate([balance(part) for part in np.array_split(grid, 40)]))
    roots = list(grid[sign == 0])
    cut = np.flatnonzero(sign[:-1] * sign[1:] < 0)
    low, high, below = grid[cut], grid[cut + 1], sign[cut]
    for _ in range(60 if len(cut) else 0):
        middle = (low + high) / 2
        left = np.sign(balance(middle)) == below
        low, high = np.where(left, middle, low), np.where(left, high, middle)
    rates = np.expm1([*roots, *((low + high) / 2)])
    return float(rates[np.abs(rates).argmin()]) if len(rates) else None


def money_weighted_return(portfolio: DataFrame, ledger: DataFrame, end: dt.datetime) -> DataFrame:
    """``(coin, flows, net_flow, value, rate)`` of each holding of ``portfolio (coin, value, ...)`` and, with a NULL coin, of all.

    Purchases are money paid in, sales money taken out. ``rate`` is the yearly
    interest that would have turned these flows into today's value, NULL if
    none from -99.99 % to 100,000 % does. A task receives one row per hour with
    trades of a holding, however many trades there were.
    """
    none = F.lit(0).cast(AMOUNT)
    sold = F.coalesce("sent_cost_basis", none) + F.coalesce("realized_return", none)
    legs = F.array(
        F.struct(F.col("received_currency").alias("coin"), (-F.coalesce("received_cost_basis", none)).cast(AMOUNT).alias("flow")),
        F.struct(F.col("sent_currency").alias("coin"), sold.cast(AMOUNT).alias("flow")),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("date"), ntz_literal(end))
    hours = F.floor(micros / 3_600_000_000)
    flows = ledger.where(F.col("date") <= ntz_literal(end)).select(
        hours.alias("hours"), ((micros / 3_600_000_000 - hours) * HOUR_YEARS).alias("rest"), F.inline(legs)).join(portfolio.select("coin"), "coin")
    moments = [F.sum(F.col("flow").cast("double") * F.pow("rest", F.lit(j)) / math.factorial(j)).alias(f"m{j}") for j in range(MOMENTS)]
    hourly = flows.groupBy("coin", "hours").agg(F.count(F.lit(1)).alias("flows"), F.sum("flow").cast(AMOUNT).alias("net_flow"), *moments)
    # Every hour counts for its coin and for the whole; a coin's value comes as a row without flows.
    values = portfolio.select("coin", F.lit(0).cast("long").alias("hours"), "value")
    rows = hourly.unionByName(values, allowMissingColumns=True).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("whole"))
    summed = rows.groupBy("whole", F.when(~F.col("whole"), F.col("coin")).alias("coin"), "hours").agg(
        F.coalesce(F.sum("flows"), F.lit(0)).alias("flows"), F.coalesce(F.sum("net_flow"), none).cast(AMOUNT).alias("net_flow"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"), *[F.coalesce(F.sum(f"m{j}"), F.lit(0.0)).alias(f"m{j}") for j in range(MOMENTS)])

    def solved(hourly: pd.DataFrame) -> pd.DataFrame:
        moments = hourly[[f"m{j}" for j in range(MOMENTS)]].to_numpy()
        rate = yearly_rate(hourly["hours"].to_numpy() * HOUR_YEARS, moments, hourly["value"].sum())
        return pd.DataFrame({"coin": hourly["coin"].head(1), "flows": hourly["flows"].sum(), "net_flow": hourly["net_flow"].sum(),
                             "value": hourly["value"].sum(), "rate": rate})

    return summed.groupBy("whole", "coin").applyInPandas(solved, "coin string, flows long, net_flow decimal(38,18), value double, rate double")
