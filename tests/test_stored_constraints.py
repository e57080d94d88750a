"""Constraint checks, the ledger quarantine and correlations, worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa

from coinfold.operators import constraints, history_stats
from coinfold.schemas import LEDGER, MARKET_SNAPSHOT, PRICE_HISTORY, SYMBOL_TO_ID

DAY = dt.datetime(2024, 3, 1, 12)
FITS, LONG = "é" * 80, "é" * 81


def _frame(spark, schema, rows):
    """Rows given as the columns that are not NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _ledger(spark):
    return _frame(spark, LEDGER, [
        {"date": DAY, "type": "buy"},
        {"date": DAY, "type": "sell"},
        {"type": "buy"},
        {"type": "sell", "sent_currency": LONG},
        {"date": DAY + dt.timedelta(days=1), "type": LONG, "fee_currency": LONG},
        {"date": DAY + dt.timedelta(days=2), "type": FITS, "received_currency": " Btc "},
    ])


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_each_broken_ledger_rule_is_reported_per_column(spark):
    at = DAY.strftime("%Y-%m-%d %H:%M:%S.000000")
    late = DAY + dt.timedelta(days=1)
    assert _sorted(constraints.ledger_violations(_ledger(spark))) == sorted([
        (DAY, "duplicate_key", "date", at),
        (DAY, "duplicate_key", "date", at),
        (None, "null_key", "date", None),
        (None, "null_key", "date", None),
        (None, "too_long", "sent_currency", LONG),
        (late, "too_long", "type", LONG),
        (late, "too_long", "fee_currency", LONG),
    ], key=repr)


def test_bad_ledger_rows_are_set_aside_with_a_reason(spark):
    ledger = _ledger(spark)
    good, bad = constraints.split_ledger(ledger)
    assert good.schema == ledger.schema
    assert sorted(r.type for r in good.collect()) == ["buy", "sell", FITS]
    assert " Btc " in {r.received_currency for r in good.collect()}
    assert sorted(r.reason for r in bad.collect()) == ["null_date", "null_date", "too_long:type"]


def test_stored_tables_are_checked_key_column_by_key_column(spark):
    day = DAY.date()
    mappings = spark.createDataFrame([("btc", "bitcoin"), ("btc", "other"), (None, LONG), ("eth", None)], SYMBOL_TO_ID)
    history = _frame(spark, PRICE_HISTORY, [
        {"symbol": "btc", "date": day}, {"symbol": "btc", "date": day}, {"symbol": "eth", "date": day},
        {"price": 1.0}, {"price": 1.0}, {"symbol": "btc"},
    ])
    snapshot = _frame(spark, MARKET_SNAPSHOT, [
        {"id": "a", "symbol": "s" * 10, "name": "n" * 100}, {"id": "b", "symbol": "s" * 11, "name": "n" * 101}, {"image": "i" * 256},
    ])
    assert _sorted(constraints.stored_table_violations(mappings, history, snapshot)) == sorted([
        ("user_coins", "btc", "duplicate_key", "symbol"),
        ("user_coins", "btc", "duplicate_key", "symbol"),
        ("user_coins", "", "null_key", "symbol"),
        ("user_coins", "", "too_long", "id"),
        ("price_history", "btc|2024-03-01", "duplicate_key", "symbol"),
        ("price_history", "btc|2024-03-01", "duplicate_key", "symbol"),
        *[("price_history", "", "null_key", c) for c in ("symbol", "date") for _ in range(2)],
        ("price_history", "btc", "null_key", "date"),
        ("market_snapshot", "b", "too_long", "symbol"),
        ("market_snapshot", "b", "too_long", "name"),
        ("market_snapshot", "", "null_key", "id"),
        ("market_snapshot", "", "too_long", "image"),
    ], key=repr)


def test_correlation_over_common_days(spark):
    moves = {"a": [1, 2, 3, 4], "b": [2, 4, 6, 8], "c": [4, 3, 2, 1], "d": [5, 5, 5, 5], "e": [1, 3, 2], "f": [7, 8]}
    first = dt.date(2024, 1, 1)
    rows = [(s, first + dt.timedelta(days=i), float(v)) for s, values in moves.items() for i, v in enumerate(values)]
    returns = spark.createDataFrame(rows, "symbol string, date date, return double")
    got = {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 9))
           for r in history_stats.price_correlation(returns, min_days=3).collect()}
    assert got == {
        ("a", "b"): (4, 1.0), ("a", "c"): (4, -1.0), ("b", "c"): (4, -1.0),
        ("a", "d"): (4, None), ("b", "d"): (4, None), ("c", "d"): (4, None), ("d", "e"): (3, None),
        ("a", "e"): (3, 0.5), ("b", "e"): (3, 0.5), ("c", "e"): (3, -0.5),
    }


def test_pairs_of_two_blocks_leave_in_strips():
    moves = np.random.default_rng(4).normal(size=(310, 40))
    names = [f"c{i:03}" for i in range(310)]
    rows = pa.table({
        "side": [0] * 300 + [1] * 10, "symbol": names[5:305] + names[:5] + names[305:],
        "days": [list(range(40))] * 310, "moves": [*moves[5:305].tolist(), *moves[:5].tolist(), *moves[305:].tolist()]})
    run = history_stats._block_pair_correlations(30)
    batches = list(run((pa.scalar(0), pa.scalar(1)), iter(rows.to_batches())))
    assert [b.num_rows for b in batches] == [1280, 1280, 440]
    want = np.corrcoef(moves)
    found = {(a, b): c for batch in batches for a, b, _, c in zip(*(column.to_pylist() for column in batch.columns))}
    assert set(found) == {tuple(sorted((a, b))) for a in names[5:305] for b in names[:5] + names[305:]}
    assert all(abs(c - want[int(a[1:]), int(b[1:])]) < 1e-9 for (a, b), c in found.items())
