"""Properties: one-pass daily holdings equal per-cutoff holdings, lot matching equals a queue,
upserts are idempotent, approximate answers stay within their bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinfold.operators import history_stats, holdings, ledger_reports, lots
from coinfold.schemas import LEDGER
from coinfold.sinks.store import keyed_upsert
from coinfold.sources.tables import read_ledger, read_price_history
from coinfold.jobs import valuation as valuation_jobs


def _as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_holdings_equal_holdings_at_each_cutoff(spark, data_root, scale):
    ledger = read_ledger(spark, f"{data_root}/{scale}")
    end = dt.datetime(2025, 1, 1, 12)
    daily = holdings.daily_holdings(ledger, end, 365).cache()
    try:
        for back in (364, 200, 37, 1, 0):
            cutoff = end - dt.timedelta(days=back)
            one = holdings.holdings_as_of(ledger, cutoff)
            at = daily.where(F.col("date") == F.lit(cutoff.date())).select("coin", "quantity", "cost_basis")
            assert _as_set(at) == _as_set(one), cutoff
    finally:
        # Later tests inspect plans; a leftover cache entry would be substituted into them.
        daily.unpersist()


def test_cutoff_list_later_entry_wins_a_shared_day(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/odd")
    cutoffs = [dt.datetime(2024, 6, 30, 18), dt.datetime(2024, 6, 30, 9), dt.datetime(2024, 3, 1)]
    got = _as_set(holdings.holdings_at_cutoffs(ledger, cutoffs))
    late = {("2024-06-30",) + r for r in _as_set(holdings.holdings_as_of(ledger, cutoffs[1]))}
    early = {("2024-06-30",) + r for r in _as_set(holdings.holdings_as_of(ledger, cutoffs[0]))}
    march = {("2024-03-01",) + r for r in _as_set(holdings.holdings_as_of(ledger, cutoffs[2]))}
    late_coins = {r[1] for r in late}
    want = late | {r for r in early if r[1] not in late_coins} | march
    assert {(r[0].isoformat(),) + r[1:] for r in got} == want


def _queue_matches(rows):
    """Plain FIFO matching with explicit queues, one currency at a time."""
    events = []
    for r in rows:
        if r["received_currency"] is not None and (r["received_quantity"] or 0) > 0:
            events.append((r["received_currency"], r["date"], 0, r["received_quantity"]))
        if r["sent_currency"] is not None and (r["sent_quantity"] or 0) > 0:
            events.append((r["sent_currency"], r["date"], 1, r["sent_quantity"]))
    queues = defaultdict(deque)
    matched = []
    for currency, date, kind, qty in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        if kind == 0:
            queues[currency].append([date, qty])
            continue
        left = qty
        while left > 0 and queues[currency]:
            lot = queues[currency][0]
            take = min(lot[1], left)
            matched.append((currency, take, lot[0], date))
            lot[1] -= take
            left -= take
            if lot[1] == 0:
                queues[currency].popleft()
    remaining = {(c, lot[0]): lot[1] for c, q in queues.items() for lot in q if lot[1] > 0}
    return matched, remaining


def _made_up_ledger(spark):
    """A made-up ledger with oversold sales, same-time lot and sale, tiny and zero legs."""
    t = dt.datetime(2024, 1, 1)
    rows = []
    plan = [
        (0, "A", "10", None, None),
        (1, None, None, "A", "4"),
        (2, None, None, "A", "9"),  # oversold by 3: must not eat the next lot
        (3, "A", "5", "A", "2"),  # lot and sale at the same time: lot first
        (4, "A", "0", None, None),
        (5, None, None, "A", "1"),
        (6, "B", "1", None, None),
        (7, "B", "1", None, None),
        (8, None, None, "B", "1.5"),
        (9, "a", "3", None, None),
    ]
    for minute, rc, rq, sc, sq in plan:
        rows.append(
            (t + dt.timedelta(minutes=25 * minute), "x", None if rq is None else Decimal(rq), rc, Decimal("10") if rc else None,
             None if sq is None else Decimal(sq), sc, Decimal("7") if sc else None, None, None, None, Decimal("1") if sc else None, None)
        )
    return spark.createDataFrame(rows, LEDGER)


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_lot_matching_equals_a_queue(spark, rows_per_block):
    ledger = _made_up_ledger(spark)
    want_matches, want_open = _queue_matches([r.asDict() for r in ledger.collect()])
    got = lots.lot_disposals(ledger, rows_per_block).collect()
    assert sorted((r.currency, r.quantity, r.date_acquired, r.date_sold) for r in got) == sorted(
        (c, Decimal(q).quantize(Decimal("1e-18")), a, s) for c, q, a, s in want_matches
    )
    open_rows = lots.open_lots(ledger).collect()
    assert {(r.currency, r.date): r.quantity for r in open_rows} == {
        k: Decimal(v).quantize(Decimal("1e-18")) for k, v in want_open.items()
    }


def test_only_the_oversold_part_is_unmatched(spark):
    (row,) = lots.unmatched_sales(_made_up_ledger(spark)).collect()
    assert (row.currency, row.date_sold, *map(float, row[2:5])) == ("A", dt.datetime(2024, 1, 1, 0, 50), 9, 6, 3)
    assert row.proceeds == pytest.approx(8 / 3)


def test_matched_plus_open_equals_received(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/odd")
    disposals = lots.lot_disposals(ledger, rows_per_block=400)
    matched = disposals.groupBy("currency", F.col("date_acquired").alias("date")).agg(F.sum("quantity").alias("m"))
    remaining = lots.open_lots(ledger).select("currency", "date", F.col("quantity").alias("o"))
    received = ledger.where((F.col("received_quantity") > 0) & F.col("received_currency").isNotNull()).select(
        F.col("received_currency").alias("currency"), "date", F.col("received_quantity").alias("q")
    )
    check = received.join(matched, ["currency", "date"], "left").join(remaining, ["currency", "date"], "left")
    bad = check.where(F.coalesce("m", F.lit(0)) + F.coalesce("o", F.lit(0)) != F.col("q"))
    assert bad.count() == 0


def test_upsert_is_idempotent(spark):
    old = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("c", 3, None)], "k string, d int, v double")
    new = spark.createDataFrame([("b", 2, None), ("d", 4, 4.0)], "k string, d int, v double")
    once = keyed_upsert(old, new, ["k", "d"])
    twice = keyed_upsert(once, new, ["k", "d"])
    assert _as_set(once) == _as_set(twice) == {("a", 1, 1.0), ("b", 2, None), ("c", 3, None), ("d", 4, 4.0)}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.001")
    end = dt.datetime(2025, 1, 1, 12)
    base = _as_set(holdings.daily_holdings(ledger, end, 365))
    spread = _as_set(holdings.daily_holdings(ledger.repartition(13), end, 365))
    assert base == spread


def test_approx_distinct_tickers_within_bounds(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.01")
    approx = {r.day: (r.rows, r.tickers) for r in ledger_reports.approx_distinct_tickers_daily(ledger).collect()}
    legs = ledger.select(F.to_date("date").alias("day"), F.inline(F.array(
        F.struct(F.col("received_currency").alias("c")), F.struct(F.col("sent_currency").alias("c")))))
    exact_t = {r.day: r.n for r in legs.groupBy("day").agg(F.count_distinct("c").alias("n")).collect()}
    exact_r = {r.day: r.n for r in ledger.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact_r)
    for day, (rows, tickers) in approx.items():
        assert rows == exact_r[day]
        true = exact_t.get(day, 0)
        if true <= 10:
            assert tickers == true
        else:
            assert abs(tickers - true) <= 0.05 * true


def test_approx_value_quantiles_within_rank_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    values = sorted(r.value for r in valuation_jobs.priced_portfolio(spark, base).collect())
    n = len(values)
    got = valuation_jobs.approx_position_value_quantiles(spark, base).collect()
    assert sorted(r.quantile for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert r.positions == n
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("rows_per_block", [1, 2, 1000])
def test_candidate_numbering_is_the_same_in_any_number_of_blocks(spark, rows_per_block):
    from coinfold.operators import resolution

    # Made-up catalog: one symbol shared by many coins, one by two, one unique.
    catalog = spark.createDataFrame(
        [(f"hot-{i:03d}", "hot", f"H{i}") for i in range(40)] + [("pair-b", "pair", "P2"), ("pair-a", "pair", "P1"),
                                                                  ("solo", "solo", "S")],
        "id string, symbol string, name string",
    )
    symbols = spark.createDataFrame([("hot",), ("pair",), ("solo",)], "symbol string")
    mappings = spark.createDataFrame([], "symbol string, id string")
    got = resolution.ambiguous_candidates(symbols, mappings, catalog, rows_per_block).collect()
    want = [("hot", i + 1, f"hot-{i:03d}") for i in range(40)] + [("pair", 1, "pair-a"), ("pair", 2, "pair-b")]
    assert sorted((r.symbol, r.choice, r.id) for r in got) == sorted(want)


@pytest.mark.parametrize("block_size", [1, 3])
def test_correlation_does_not_depend_on_the_number_of_blocks(spark, data_root, block_size):
    history = read_price_history(spark, f"{data_root}/sf0.001")
    returns = history_stats.daily_returns(history)

    def pairs(df):
        return {
            (r["symbol_a"], r["symbol_b"]): (r["days"], round(r["correlation"], 9) if r["correlation"] is not None else None)
            for r in df.collect()
        }

    one_block = pairs(history_stats.price_correlation(returns, min_days=30, block_size=10_000))
    many_blocks = pairs(history_stats.price_correlation(returns, min_days=30, block_size=block_size))
    assert one_block and many_blocks == one_block
