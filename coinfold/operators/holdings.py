"""Net positions from the ledger: at one cutoff, at a list of cutoffs, or daily.

A ledger row carries an optional received leg and an optional sent leg (fees,
type and returns do not move holdings). Received legs add quantity and cost
basis to their currency, sent legs subtract them; a leg with no currency is
dropped and a NULL amount adds nothing. Currencies are compared exactly, so
``BTC`` and ``btc`` are two positions. A position is open when its net
quantity is > 0 and its net cost basis is > 1, both strict.

The daily form replaces one ledger aggregation per cutoff with one pass:
each leg is tagged with the first cutoff that includes it, legs are summed per
(currency, cutoff), a running sum per currency gives the balance after every
cutoff that had activity, and each open balance is spread over the cutoffs it
holds for. A currency then has at most one row per cutoff before the window,
so a heavily traded currency cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.functions.timeutil import date_literal, ntz_literal, time_of_day
from coinfold.schemas import AMOUNT

MIN_QUANTITY = 0
MIN_COST_BASIS = 1


def _zero() -> Column:
    return F.lit(0).cast(AMOUNT)


def ledger_legs(ledger: DataFrame) -> DataFrame:
    """Signed legs ``(date, coin, quantity, cost_basis)``: received positive, sent negative."""
    legs = F.array(
        F.struct(
            F.col("received_currency").alias("coin"),
            F.coalesce(F.col("received_quantity"), _zero()).alias("quantity"),
            F.coalesce(F.col("received_cost_basis"), _zero()).alias("cost_basis"),
        ),
        F.struct(
            F.col("sent_currency").alias("coin"),
            (-F.coalesce(F.col("sent_quantity"), _zero())).cast(AMOUNT).alias("quantity"),
            (-F.coalesce(F.col("sent_cost_basis"), _zero())).cast(AMOUNT).alias("cost_basis"),
        ),
    )
    return (
        ledger.select("date", F.inline(legs))
        .where(F.col("coin").isNotNull())
    )


def is_open(quantity: Column, cost_basis: Column) -> Column:
    return (quantity > F.lit(MIN_QUANTITY)) & (cost_basis > F.lit(MIN_COST_BASIS))


def received_totals(ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Received quantity and basis per received currency up to an inclusive cutoff."""
    return (
        ledger.where((F.col("date") <= ntz_literal(cutoff)) & F.col("received_currency").isNotNull())
        .groupBy(F.col("received_currency").alias("symbol"))
        .agg(
            F.sum("received_quantity").cast(AMOUNT).alias("quantity"),
            F.sum("received_cost_basis").cast(AMOUNT).alias("cost_basis"),
        )
    )


def sent_totals(ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Sent quantity and basis per sent currency up to an inclusive cutoff, as stored (positive)."""
    return (
        ledger.where((F.col("date") <= ntz_literal(cutoff)) & F.col("sent_currency").isNotNull())
        .groupBy(F.col("sent_currency").alias("symbol"))
        .agg(
            F.sum("sent_quantity").cast(AMOUNT).alias("quantity"),
            F.sum("sent_cost_basis").cast(AMOUNT).alias("cost_basis"),
        )
    )


def holdings_as_of(ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Open positions ``(coin, quantity, cost_basis)`` at one inclusive cutoff instant."""
    return (
        ledger_legs(ledger.where(F.col("date") <= ntz_literal(cutoff)))
        .groupBy("coin")
        .agg(
            F.sum("quantity").cast(AMOUNT).alias("quantity"),
            F.sum("cost_basis").cast(AMOUNT).alias("cost_basis"),
        )
        .where(is_open(F.col("quantity"), F.col("cost_basis")))
    )


def spine(end: dt.datetime, days: int) -> list[dt.datetime]:
    """``days`` cutoffs one day apart ending at ``end``, keeping its time of day."""
    return [end - dt.timedelta(days=days - 1 - i) for i in range(max(days, 0))]


def date_spine(spark, end: dt.datetime, days: int) -> DataFrame:
    """The spine as a DataFrame ``(cutoff TIMESTAMP_NTZ, date DATE)``; empty when ``days <= 0``."""
    if days <= 0:
        return spark.createDataFrame([], "cutoff timestamp_ntz, date date")
    start = end - dt.timedelta(days=days - 1)
    cutoffs = F.sequence(ntz_literal(start), ntz_literal(end), F.make_dt_interval(F.lit(1)))
    return spark.range(1).select(F.explode(cutoffs).alias("cutoff")).select("cutoff", F.to_date("cutoff").alias("date"))


def _balances(legs: DataFrame, n_cutoffs: int) -> DataFrame:
    """Spread running balances over cutoff numbers.

    ``legs`` has ``(coin, k, quantity, cost_basis)`` where ``k`` is the number
    of the first cutoff (0-based) that includes the leg. Returns open
    positions ``(k, coin, quantity, cost_basis)`` for every cutoff number.
    """
    per_cutoff = legs.groupBy("coin", "k").agg(
        F.sum("quantity").alias("dq"),
        F.sum("cost_basis").alias("db"),
    )
    by_coin = Window.partitionBy("coin").orderBy("k")
    running = by_coin.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = per_cutoff.select(
        "coin",
        "k",
        F.sum("dq").over(running).cast(AMOUNT).alias("quantity"),
        F.sum("db").over(running).cast(AMOUNT).alias("cost_basis"),
        F.lead("k", 1, n_cutoffs).over(by_coin).alias("k_next"),
    )
    return (
        balances.where(is_open(F.col("quantity"), F.col("cost_basis")))
        .select(
            F.explode(F.sequence(F.col("k"), F.col("k_next") - 1)).alias("k"),
            "coin",
            "quantity",
            "cost_basis",
        )
    )


def daily_holdings(ledger: DataFrame, end: dt.datetime, days: int) -> DataFrame:
    """Open positions ``(date, coin, quantity, cost_basis)`` at each cutoff of a daily spine.

    Cutoffs are ``days`` instants one day apart ending at ``end``; ``date`` is
    the cutoff's calendar day. A trade later in the day than the cutoff's
    time of day counts from the next cutoff; trades before the first cutoff
    form the opening balance.
    """
    if days <= 0:
        return ledger.sparkSession.createDataFrame(
            [], "date date, coin string, quantity decimal(38,18), cost_basis decimal(38,18)"
        )
    start = end - dt.timedelta(days=days - 1)
    start_day = date_literal(start.date())
    leg_day = F.to_date(F.col("date"))
    cutoff_same_day = leg_day.cast("timestamp_ntz") + time_of_day(end)
    k = F.datediff(leg_day, start_day) + F.when(F.col("date") > cutoff_same_day, 1).otherwise(0)
    legs = ledger_legs(ledger.where(F.col("date") <= ntz_literal(end))).select(
        "coin", F.greatest(k, F.lit(0)).alias("k"), "quantity", "cost_basis"
    )
    return _balances(legs, days).select(
        F.date_add(start_day, F.col("k")).alias("date"), "coin", "quantity", "cost_basis"
    )


def _cutoffs_before(date: Column, ordered: list[dt.datetime]) -> Column:
    """Number of sorted cutoffs strictly before ``date``: the first cutoff that includes it."""
    bounds = F.array(*[ntz_literal(c) for c in ordered])
    return F.size(F.filter(bounds, lambda c: c < date))


def holdings_at_cutoffs(ledger: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """Open positions ``(date, coin, quantity, cost_basis)`` at an irregular list of cutoffs.

    ``date`` is a cutoff's calendar day. When several cutoffs share a day, per
    coin the one latest in the list wins; a coin open only at another of them
    keeps that row.
    """
    spark = ledger.sparkSession
    if not cutoffs:
        return spark.createDataFrame(
            [], "date date, coin string, quantity decimal(38,18), cost_basis decimal(38,18)"
        )
    ordered = sorted(set(cutoffs))
    # The list is the caller's parameter, so this lookup is bounded by its length.
    last_position = {c: max(i for i, x in enumerate(cutoffs) if x == c) for c in ordered}
    lookup = spark.createDataFrame(
        [(k, c.date(), last_position[c]) for k, c in enumerate(ordered)],
        "k int, date date, list_position int",
    )
    k = _cutoffs_before(F.col("date"), ordered)
    legs = ledger_legs(ledger.where(F.col("date") <= ntz_literal(ordered[-1]))).select(
        "coin", k.alias("k"), "quantity", "cost_basis"
    )
    positions = _balances(legs, len(ordered)).join(F.broadcast(lookup), "k")
    return positions.groupBy("date", "coin").agg(
        F.max_by(F.struct("quantity", "cost_basis"), F.col("list_position")).alias("p")
    ).select("date", "coin", "p.quantity", "p.cost_basis")
