"""Repeated-trade detection against a brute-force pairwise check.

All ledger rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coinfold.operators.ledger_reports import repeated_trades
from coinfold.schemas import LEDGER

D = Decimal
HOUR = 3600


def _row(date, quantity="1", currency="BTC", basis="100", fee=None):
    fee_amount, fee_currency = fee if fee else (None, None)
    return (
        dt.datetime.fromisoformat(date),
        "buy",
        D(quantity),
        currency,
        D(basis),
        D(basis),
        "USD",
        D(basis),
        None if fee_amount is None else D(fee_amount),
        fee_currency,
        None,
        None,
        None,
    )


ROWS = [
    # One bucket, 59:59 apart.
    _row("2024-05-01 10:00:00"),
    _row("2024-05-01 10:59:59"),
    # Neighbouring buckets, exactly one hour apart: still a repeat.
    _row("2024-05-02 10:30:00", quantity="2"),
    _row("2024-05-02 11:30:00", quantity="2"),
    # One microsecond more than an hour apart: not a repeat.
    _row("2024-05-03 12:30:00", quantity="3"),
    _row("2024-05-03 13:30:00.000001", quantity="3"),
    # NULL fee columns compare equal.
    _row("2024-05-04 08:00:00", quantity="4", fee=("0.1", None)),
    _row("2024-05-04 08:05:00", quantity="4", fee=("0.1", None)),
    # One column differs.
    _row("2024-05-05 08:00:00", quantity="5"),
    _row("2024-05-05 08:01:00", quantity="5.000000000000000001"),
    # Two buckets apart.
    _row("2024-05-06 08:00:00", quantity="6"),
    _row("2024-05-06 11:00:00", quantity="6"),
    # A chain: each row is within an hour of the next.
    _row("2024-05-07 20:00:00", quantity="7"),
    _row("2024-05-07 20:50:00", quantity="7"),
    _row("2024-05-07 21:40:00", quantity="7"),
    # A whole row repeated, date included.
    _row("2024-05-08 09:00:00", quantity="8", currency="ETH"),
    _row("2024-05-08 09:00:00", quantity="8", currency="ETH"),
    # Before 1970, across the bucket edge at the epoch.
    _row("1969-12-31 23:30:00", quantity="10"),
    _row("1970-01-01 00:20:00", quantity="10"),
    # Alone.
    _row("2024-05-09 09:00:00", quantity="9"),
]


def _brute_force(rows, window_seconds):
    flagged = []
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and a[1:] == b[1:] and abs((a[0] - b[0]).total_seconds()) <= window_seconds:
                flagged.append(a)
                break
    return sorted(flagged, key=repr)


def _found(spark, rows, window_seconds=HOUR):
    found = repeated_trades(spark.createDataFrame(rows, LEDGER), window_seconds).collect()
    return sorted((tuple(r) for r in found), key=repr)


def test_repeated_trades_match_pairwise_check(spark):
    expected = _brute_force(ROWS, HOUR)
    assert _found(spark, ROWS) == expected
    assert len(expected) == 13


def test_repeated_trades_other_window(spark):
    assert _found(spark, ROWS, 4 * HOUR) == _brute_force(ROWS, 4 * HOUR)


def test_one_trade_repeated_many_times(spark):
    start = dt.datetime(2024, 1, 1)
    apart = [_row(str(start + dt.timedelta(hours=2 * i))) for i in range(3000)]
    close = [_row(str(start + dt.timedelta(minutes=30 * i)), quantity="2") for i in range(3000)]
    assert _found(spark, apart) == []
    assert len(_found(spark, close)) == 3000
