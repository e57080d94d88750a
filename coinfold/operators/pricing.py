"""Prices and valuation of positions.

The live price of a ticker is the snapshot's ``current_price`` of one coin:
when several coins share a symbol, the lowest ``market_cap_rank`` wins (NULL
ranks last), then the smallest id. A position on ``today`` is priced only from
the snapshot; on any other day only from stored history for that exact date.
There is no forward fill: an unpriced position is worth 0 and is dropped.
Pricing is by lower-cased ticker, so ``BTC`` and ``btc`` share one price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.functions.timeutil import date_literal


def snapshot_pick_order() -> Column:
    """Ordering key choosing one snapshot row among coins sharing a symbol."""
    return F.struct(
        F.col("market_cap_rank").isNull().alias("rank_missing"),
        F.col("market_cap_rank").alias("rank"),
        F.col("id").alias("id"),
    )


def live_prices(snapshot: DataFrame) -> DataFrame:
    """One row per non-NULL snapshot symbol: ``(symbol, id, market_cap_rank, price)``.

    An aggregate rather than a window, so it combines map-side.
    """
    picked = (
        snapshot.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.min_by(
                F.struct("id", "market_cap_rank", F.col("current_price").alias("price")),
                snapshot_pick_order(),
            ).alias("pick")
        )
    )
    return picked.select("symbol", "pick.id", "pick.market_cap_rank", "pick.price")


def price_table(history: DataFrame, snapshot: DataFrame, today: dt.date) -> DataFrame:
    """``(symbol, date, price)``: stored history for other days plus live prices dated ``today``."""
    past = history.where(F.col("date") != date_literal(today)).select("symbol", "date", "price")
    live = live_prices(snapshot).select("symbol", date_literal(today).alias("date"), "price")
    return past.unionByName(live)


def value_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach ``price`` and ``value`` to ``(date, coin, quantity, ...)`` rows.

    ``value`` is price times quantity as a double, 0 when there is no price.
    Rows keep every position; callers filter on ``value``.
    """
    priced = positions.join(
        prices.select(F.col("symbol").alias("_symbol"), F.col("date").alias("_date"), "price"),
        (F.lower(positions["coin"]) == F.col("_symbol")) & (positions["date"] == F.col("_date")),
        "left",
    ).drop("_symbol", "_date")
    return priced.withColumn(
        "value", F.coalesce(F.col("price") * F.col("quantity").cast("double"), F.lit(0.0))
    )


def priced_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Open positions with ``value > 0``: ``(date, coin, quantity, value, cost_basis)``."""
    return (
        value_positions(positions, prices)
        .where(F.col("value") > 0)
        .select("date", "coin", "quantity", "value", "cost_basis")
    )


def unpriced_positions(positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions the valuation drops, with reason ``no_price`` or ``not_positive``."""
    return (
        value_positions(positions, prices)
        .where(~(F.col("value") > 0))
        .select(
            "date",
            "coin",
            "quantity",
            "cost_basis",
            F.when(F.col("price").isNull(), "no_price").otherwise("not_positive").alias("reason"),
        )
    )


def daily_totals(portfolio: DataFrame) -> DataFrame:
    """``(date, value, cost_basis)`` summed over priced positions per date."""
    return portfolio.groupBy("date").agg(
        F.sum("value").alias("value"),
        F.sum("cost_basis").cast("decimal(38,18)").alias("cost_basis"),
    )


def history_gaps(positions: DataFrame, history: DataFrame, mappings: DataFrame, today: dt.date) -> DataFrame:
    """Per mapped ticker: past days with an open position but no positive stored price.

    These are the days a new chart download for the mapped coin would fill.
    Today is left out, as it is priced from the snapshot. Spellings of one
    ticker (``BTC``, ``btc``) count a day once. Returns ``(symbol, id,
    gap_days, no_price_days, first_gap, last_gap)``; ``no_price_days`` are
    the gap days with no stored price at all rather than a zero one.
    """
    past = positions.where(F.col("date") < date_literal(today))
    per_day = (
        unpriced_positions(past, history.select("symbol", "date", "price"))
        .groupBy(F.lower("coin").alias("symbol"), "date")
        .agg(F.max(F.col("reason") == "no_price").alias("_no_price"))
    )
    mapped = mappings.where(F.col("id").isNotNull()).select("symbol", "id")
    return (
        per_day.join(mapped, "symbol")
        .groupBy("symbol", "id")
        .agg(
            F.count(F.lit(1)).alias("gap_days"),
            F.count(F.when(F.col("_no_price"), 1)).alias("no_price_days"),
            F.min("date").alias("first_gap"),
            F.max("date").alias("last_gap"),
        )
    )
