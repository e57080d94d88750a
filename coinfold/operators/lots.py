"""Oldest-first (FIFO) lot matching, open lots, realized gains and loss harvesting.

Per exact currency, received legs with quantity > 0 are lots and sent legs
with quantity > 0 are sales, ordered by time with lots first at equal times.
Laid end to end, lot ``l`` covers ``[R_l - q_l, R_l)`` of the cumulative
received quantity. A sale may only use quantity received at or before it,
and oversold quantity never consumes later lots: with ``S`` the cumulative
sold quantity, the unmatched excess after each event is
``D = max(0, running max of (S - R))``, so sale ``k`` covers
``[S_k - s_k - D_before, S_k - D_k)`` of the same axis. A (lot, sale) pair
matches the overlap of the two intervals.

Both running sums and the running maximum are computed per hour and carried from
hour to hour, so a currency holding most of the ledger is still spread over many
tasks. The overlaps are found with the blocked scan of
``coinfold.operators.scan``. They come from one ordered pass over
interval starts (lots and sales merged by position): at each start, the
latest lot and the latest sale seen so far are the only pair that can begin
to overlap there, so every matching pair is emitted exactly once and no
pair of a currency is ever formed by a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.functions.timeutil import ntz_epoch_micros, ntz_literal
from coinfold.operators.scan import BLOCK, block_count, carry_last, range_blocks
from coinfold.schemas import AMOUNT
from coinfold.sinks.scratch import stored

LOT = 0
SALE = 1
HEADROOM = "decimal(37,18)"
SPAN_MICROS = 3_600_000_000


def _amount(c: Column) -> Column:
    return c.cast(AMOUNT)


def _plus(*terms: Column) -> Column:
    """Exact sum of amounts: with one digit of headroom each, Spark keeps all 18 decimals."""
    total = terms[0]
    for term in terms[1:]:
        total = _amount(total.cast(HEADROOM) + term.cast(HEADROOM))
    return total


def _minus(a: Column, b: Column) -> Column:
    """Exact difference of two amounts."""
    return _amount(a.cast(HEADROOM) - b.cast(HEADROOM))


def lot_events(ledger: DataFrame) -> DataFrame:
    """``(currency, date, kind, qty, basis, realized)``: lots (kind 0) and sales (kind 1).

    Both legs of a ledger row come out of one scan as a two-element array.
    """
    legs = F.array(
        F.struct(
            F.col("received_currency").alias("currency"),
            F.col("date"),
            F.lit(LOT).alias("kind"),
            _amount(F.col("received_quantity")).alias("qty"),
            _amount(F.col("received_cost_basis")).alias("basis"),
            F.lit(None).cast(AMOUNT).alias("realized"),
        ),
        F.struct(
            F.col("sent_currency").alias("currency"),
            F.col("date"),
            F.lit(SALE).alias("kind"),
            _amount(F.col("sent_quantity")).alias("qty"),
            _amount(F.col("sent_cost_basis")).alias("basis"),
            _amount(F.col("realized_return")).alias("realized"),
        ),
    )
    return ledger.select(F.inline(legs)).where(F.col("currency").isNotNull() & (F.col("qty") > 0))


def fifo_positions(events: DataFrame) -> DataFrame:
    """Events with their interval ``[start, end)`` on the cumulative-quantity axis.

    Running sums are taken inside each hour of a currency, written once, and
    then lifted by what its earlier hours carry in. So one busy currency is
    spread over as many tasks as it has hours with trades.
    """
    order = ["date", "kind"]
    zero = F.lit(0).cast(AMOUNT)
    inside = Window.partitionBy("currency", BLOCK).orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    received = F.when(F.col("kind") == LOT, F.col("qty")).otherwise(zero)
    sold = F.when(F.col("kind") == SALE, F.col("qty")).otherwise(zero)
    local = events.withColumn(BLOCK, F.floor(ntz_epoch_micros(F.col("date")) / SPAN_MICROS)).select(
        "*",
        _amount(F.sum(received).over(upto)).alias("r_loc"),
        _amount(F.sum(sold).over(upto)).alias("s_loc"),
    ).withColumn("g_loc", _minus(F.col("s_loc"), F.col("r_loc")))
    local = local.withColumn("m_loc", F.max("g_loc").over(upto))
    local = stored(local.withColumn("m_prev", F.lag("m_loc").over(inside)), "running-sums")
    # What every hour inherits from the hours of the same currency before it.
    before = Window.partitionBy("currency").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = local.groupBy("currency", BLOCK).agg(
        F.max("r_loc").alias("r_tot"), F.max("s_loc").alias("s_tot"), F.max("m_loc").alias("m_max"))
    summary = summary.select(
        "currency",
        BLOCK,
        "m_max",
        _amount(F.coalesce(F.sum("r_tot").over(before), zero)).alias("r_off"),
        _amount(F.coalesce(F.sum("s_tot").over(before), zero)).alias("s_off"),
    ).withColumn("g_blk", _plus(_minus(F.col("s_off"), F.col("r_off")), F.col("m_max")))
    summary = summary.withColumn("d_off", _amount(F.greatest(F.coalesce(F.max("g_blk").over(before), zero), zero)))
    joined = local.join(summary.drop("m_max", "g_blk"), ["currency", BLOCK])
    lift = _minus(F.col("s_off"), F.col("r_off"))
    cum_r = _plus(F.col("r_off"), F.col("r_loc"))
    cum_s = _plus(F.col("s_off"), F.col("s_loc"))
    excess = _amount(F.greatest(F.col("d_off"), _plus(lift, F.col("m_loc")), zero))
    excess_before = _amount(F.greatest(F.col("d_off"), F.coalesce(_plus(lift, F.col("m_prev")), F.col("d_off")), zero))
    start = F.when(F.col("kind") == LOT, _minus(cum_r, F.col("qty"))).otherwise(_minus(_minus(cum_s, F.col("qty")), excess_before))
    end = F.when(F.col("kind") == LOT, cum_r).otherwise(_minus(cum_s, excess))
    return joined.select(
        "currency", "date", "kind", "qty", "basis", "realized", _amount(start).alias("start"), _amount(end).alias("end")
    )


def fifo_matches(positions: DataFrame, blocks: int) -> DataFrame:
    """One row per matching (lot, sale): ``(currency, quantity, lot, sale)``."""
    is_lot = F.col("kind") == LOT
    starts = positions.where(is_lot | (F.col("end") > F.col("start"))).select(
        "currency",
        F.col("start").alias("pos"),
        "kind",
        F.when(is_lot, F.struct("date", "end", "qty", "basis")).alias("lot"),
        F.when(~is_lot, F.struct("date", "end", "qty", "basis", "realized")).alias("sale"),
    )
    blocked = range_blocks(starts, ["currency", "pos", "kind"], blocks)
    current = carry_last(blocked, "currency", ["pos", "kind"], ["lot", "sale"], blocks)
    overlap = _minus(F.least(F.col("lot.end"), F.col("sale.end")), F.col("pos"))
    return current.where(F.col("lot").isNotNull() & F.col("sale").isNotNull()).select(
        "currency", overlap.alias("quantity"), "lot", "sale"
    ).where(F.col("quantity") > 0)


def _as_double(c: Column) -> Column:
    return c.cast("double")


def lot_disposals(ledger: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Sales matched to earlier lots: quantity, dates, basis, proceeds, return and term."""
    # A ledger row gives at most two events.
    blocks = block_count(ledger, rows_per_block and max(rows_per_block // 2, 1))
    matches = fifo_matches(fifo_positions(lot_events(ledger)), blocks)
    quantity = _as_double(F.col("quantity"))
    proceeds = _as_double(_plus(F.col("sale.basis"), F.col("sale.realized"))) * quantity / _as_double(F.col("sale.qty"))
    cost_basis = _as_double(F.col("lot.basis")) * quantity / _as_double(F.col("lot.qty"))
    long_term = F.col("sale.date") > F.col("lot.date") + F.make_ym_interval(F.lit(1), F.lit(0))
    return matches.select(
        "currency",
        "quantity",
        F.col("lot.date").alias("date_acquired"),
        F.col("sale.date").alias("date_sold"),
        proceeds.alias("proceeds"),
        cost_basis.alias("cost_basis"),
        (proceeds - cost_basis).alias("return"),
        F.when(long_term, "long").otherwise("short").alias("term"),
    )


def open_lots(ledger: DataFrame) -> DataFrame:
    """What remains of each lot after all sales: ``(date, currency, price, quantity, cost_basis)``.

    Sales consume the received axis from 0 up to the currency's total
    matched quantity, so a lot keeps ``end - max(start, matched)``; no pair
    join is needed.
    """
    positions = fifo_positions(lot_events(ledger))
    matched = positions.where(F.col("kind") == SALE).groupBy("currency").agg(F.max("end").alias("matched"))
    lots = positions.where(F.col("kind") == LOT).join(matched, "currency", "left")
    remaining = _minus(F.col("end"), F.greatest(F.col("start"), F.coalesce(F.col("matched"), F.lit(0).cast(AMOUNT))))
    unit = _as_double(F.col("basis")) / _as_double(F.col("qty"))
    return (
        lots.select("date", "currency", unit.alias("price"), remaining.alias("quantity"))
        .where(F.col("quantity") > 0)
        .select("date", "currency", "price", "quantity", (_as_double(F.col("quantity")) * F.col("price")).alias("cost_basis"))
    )


def realized_gains_by_year(disposals: DataFrame) -> DataFrame:
    """Disposals, proceeds, basis and return per year of sale and holding term."""
    return disposals.groupBy(F.year("date_sold").alias("year"), "term").agg(
        F.count(F.lit(1)).alias("disposals"),
        F.sum("proceeds").alias("proceeds"),
        F.sum("cost_basis").alias("cost_basis"),
        F.sum("return").alias("return"),
    )


def loss_harvesting(lots: DataFrame, live: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open lots worth less than their remaining basis at the live price."""
    priced = lots.join(
        live.select(F.col("symbol").alias("_symbol"), F.col("price").alias("current_price")),
        F.lower(lots["currency"]) == F.col("_symbol"),
    ).where(F.col("current_price") > 0)
    proceeds = _as_double(F.col("quantity")) * F.col("current_price")
    return (
        priced.select(
            F.col("quantity").alias("quantity_sold"),
            "currency",
            F.col("date").alias("date_acquired"),
            ntz_literal(as_of).alias("date_sold"),
            proceeds.alias("proceeds"),
            "cost_basis",
            (F.col("cost_basis") - proceeds).alias("loss"),
        ).where(F.col("loss") > 0)
    )


def unrealized_by_term(lots: DataFrame, live: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open lots at the live price, per currency and holding term at ``as_of``.

    A lot held more than twelve months at ``as_of`` is ``long``, otherwise
    ``short``; lots without a positive live price are left out.
    """
    priced = lots.join(
        live.select(F.col("symbol").alias("_symbol"), F.col("price").alias("current_price")),
        F.lower(lots["currency"]) == F.col("_symbol"),
    ).where(F.col("current_price") > 0)
    long_term = ntz_literal(as_of) > F.col("date") + F.make_ym_interval(F.lit(1), F.lit(0))
    value = _as_double(F.col("quantity")) * F.col("current_price")
    per_term = priced.groupBy("currency", F.when(long_term, "long").otherwise("short").alias("term")).agg(
        F.count(F.lit(1)).alias("lots"),
        _amount(F.sum("quantity")).alias("quantity"),
        F.sum("cost_basis").alias("cost_basis"),
        F.sum(value).alias("value"),
    )
    return per_term.withColumn("unrealized", F.col("value") - F.col("cost_basis"))


def coin_summary(ledger: DataFrame, live: DataFrame) -> DataFrame:
    """Per currency: bought, sold and current quantity and basis, realized return, price and value."""
    zero = F.lit(0).cast(AMOUNT)
    legs = F.array(
        F.struct(
            F.col("received_currency").alias("coin"),
            F.coalesce("received_quantity", zero).alias("qb"),
            F.coalesce("received_cost_basis", zero).alias("cb"),
            zero.alias("qs"),
            zero.alias("cs"),
            zero.alias("rr"),
        ),
        F.struct(
            F.col("sent_currency").alias("coin"),
            zero.alias("qb"),
            zero.alias("cb"),
            F.coalesce("sent_quantity", zero).alias("qs"),
            F.coalesce("sent_cost_basis", zero).alias("cs"),
            F.coalesce("realized_return", zero).alias("rr"),
        ),
    )
    totals = (
        ledger.select(F.inline(legs))
        .where(F.col("coin").isNotNull())
        .groupBy("coin")
        .agg(
            _amount(F.sum("qb")).alias("quantity_bought"),
            _amount(F.sum("qs")).alias("quantity_sold"),
            _amount(F.sum("cb")).alias("cost_basis_bought"),
            _amount(F.sum("cs")).alias("cost_basis_sold"),
            _amount(F.sum("rr")).alias("realized_return"),
        )
    )
    priced = totals.join(
        live.select(F.col("symbol").alias("_symbol"), "price"), F.lower(totals["coin"]) == F.col("_symbol"), "left"
    )
    current_quantity = _minus(F.col("quantity_bought"), F.col("quantity_sold"))
    current_basis = _minus(F.col("cost_basis_bought"), F.col("cost_basis_sold"))
    value = F.col("price") * _as_double(current_quantity)
    return priced.select(
        "coin",
        "quantity_bought",
        "quantity_sold",
        current_quantity.alias("current_quantity"),
        "cost_basis_bought",
        "cost_basis_sold",
        current_basis.alias("current_cost_basis"),
        "realized_return",
        "price",
        value.alias("value"),
        (value - _as_double(current_basis)).alias("unrealized_return"),
    )


def unmatched_sales(ledger: DataFrame) -> DataFrame:
    """Sales of more than was received before them, with the part that no lot covers.

    ``(currency, date_sold, quantity, matched_quantity, unmatched_quantity, proceeds)``;
    proceeds are those of the unmatched part. The money of account, USD in any
    letter case, is no holding and gives no rows.
    """
    sales = fifo_positions(lot_events(ledger)).where((F.col("kind") == SALE) & (F.lower("currency") != "usd"))
    matched = _minus(F.col("end"), F.col("start"))
    unmatched = _minus(F.col("qty"), matched)
    share = _as_double(unmatched) / _as_double(F.col("qty"))
    return sales.where(unmatched > 0).select(
        "currency",
        F.col("date").alias("date_sold"),
        F.col("qty").alias("quantity"),
        matched.alias("matched_quantity"),
        unmatched.alias("unmatched_quantity"),
        (_as_double(_plus(F.col("basis"), F.col("realized"))) * share).alias("proceeds"),
    )
