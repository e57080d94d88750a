"""Small hand-computed cases: valuation over a four-day spine, a chart, snapshot fields, resolution.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from coinfold.operators import ingest, lots, pricing, resolution
from coinfold.plans import valuation
from coinfold.schemas import CHART_RESPONSES, LEDGER, PAGED_RESPONSES

D = Decimal


def _ledger(spark, rows):
    full = []
    for date, rq, rc, rb, sq, sc, sb, *fee in rows:
        fee_amount, fee_currency, fee_basis = fee if fee else (None, None, None)
        full.append(
            (
                dt.datetime.fromisoformat(date),
                "trade",
                None if rq is None else D(rq),
                rc,
                None if rb is None else D(rb),
                None if sq is None else D(sq),
                sc,
                None if sb is None else D(sb),
                None if fee_amount is None else D(fee_amount),
                fee_currency,
                None if fee_basis is None else D(fee_basis),
                None,
                None,
            )
        )
    return spark.createDataFrame(full, LEDGER)


VALUATION_LEDGER = [
    ("2024-02-20 09:00:00", "2", "BTC", "200", "200", "USD", "200"),
    ("2024-03-01 12:00:00", "10", "ETH", "100", None, None, None),
    ("2024-03-01 12:00:01", "5", "ETH", "60", None, None, None),
    ("2024-03-02 08:00:00", "4", "SOL", "50", "0.5", "BTC", "50", "0.01", "BTC", "5"),
    ("2024-03-02 09:00:00", "100", "DUST", "1", None, None, None),
    ("2024-03-03 10:00:00", None, None, None, "15", "ETH", "160"),
    ("2024-03-03 11:00:00", "1", "btc", "110", None, None, None),
    ("2024-03-03 11:30:00", "1", "SOL", None, None, None, None),
    ("2024-03-04 13:00:00", "1", "BTC", "130", None, None, None),
]

HISTORY = [
    ("btc", "2024-03-01", 100.0),
    ("btc", "2024-03-02", 110.0),
    ("btc", "2024-03-03", 120.0),
    ("btc", "2024-03-04", 125.0),
    ("eth", "2024-03-01", 10.0),
    ("eth", "2024-03-03", 12.0),
    ("sol", "2024-03-02", 15.0),
    ("sol", "2024-03-03", 16.0),
    ("sol", "2024-03-04", 17.0),
    ("dust", "2024-03-02", 1.0),
    ("dust", "2024-03-03", 1.0),
]

SNAPSHOT = [("bitcoin", "btc", 1, 130.0), ("ether", "eth", 2, 13.0), ("solar", "sol", 3, 0.0), ("dust", "dust", 4, 1.0)]


def test_four_day_valuation(spark):
    ledger = _ledger(spark, VALUATION_LEDGER)
    history = spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), p, None, None) for s, d, p in HISTORY],
        "symbol string, date date, price double, market_cap double, total_volume double",
    )
    snapshot = spark.createDataFrame(SNAPSHOT, "id string, symbol string, market_cap_rank int, current_price double")
    end = dt.datetime(2024, 3, 4, 12)
    rows = valuation.portfolio_history(ledger, history, snapshot, end, 4, dt.date(2024, 3, 4)).collect()
    got = sorted((r.date.isoformat(), r.coin, float(r.quantity), r.value, float(r.cost_basis)) for r in rows)
    assert got == sorted(
        [
            ("2024-03-01", "BTC", 2.0, 200.0, 200.0),
            ("2024-03-01", "ETH", 10.0, 100.0, 100.0),
            ("2024-03-02", "BTC", 1.5, 165.0, 150.0),
            ("2024-03-02", "SOL", 4.0, 60.0, 50.0),
            ("2024-03-03", "BTC", 1.5, 180.0, 150.0),
            ("2024-03-03", "SOL", 5.0, 80.0, 50.0),
            ("2024-03-03", "btc", 1.0, 120.0, 110.0),
            ("2024-03-04", "BTC", 1.5, 195.0, 150.0),
            ("2024-03-04", "btc", 1.0, 130.0, 110.0),
        ]
    )
    totals = pricing.daily_totals(spark.createDataFrame(rows)).collect()
    assert sorted((t.date.isoformat(), t.value, float(t.cost_basis)) for t in totals) == [
        ("2024-03-01", 300.0, 300.0),
        ("2024-03-02", 225.0, 200.0),
        ("2024-03-03", 380.0, 310.0),
        ("2024-03-04", 325.0, 260.0),
    ]


def test_zero_day_spine_is_empty(spark):
    ledger = _ledger(spark, VALUATION_LEDGER)
    from coinfold.operators.holdings import daily_holdings

    assert daily_holdings(ledger, dt.datetime(2024, 3, 4, 12), 0).count() == 0


def _charts(spark, bodies):
    rows = [
        (i + 1, "coin-x", dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), status, body)
        for i, (status, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, CHART_RESPONSES)


def test_chart_points_align_by_position(spark):
    body = json.dumps(
        {
            "prices": [[1709251200000, 100], [1709337600000, 110], [1709380800000, 111], [1709424000000, 120]],
            "market_caps": [[0, 1000], [0, 1100], [0, 1110]],
            "total_volumes": [[0, 5], [0, 6]],
        }
    )
    charts = _charts(spark, [(200, body), (200, "{}"), (429, '{"error": "slow down"}'), (200, '{"prices": [[1,')])
    mappings = spark.createDataFrame([("xx", "coin-x")], "symbol string, id string")
    got = sorted(tuple(r) for r in ingest.history_from_responses(charts, mappings).collect())
    assert got == [
        ("xx", dt.date(2024, 3, 1), 100.0, 1000.0, 5.0),
        ("xx", dt.date(2024, 3, 2), 111.0, 1110.0, None),
        ("xx", dt.date(2024, 3, 3), 120.0, None, None),
    ]
    empty = spark.createDataFrame([], "response_id bigint, fetched_at timestamp, status int, page int, body string")
    rejects = ingest.payload_rejects(empty, empty, charts).collect()
    assert sorted((r.response_id, r.reason) for r in rejects) == [(3, "status"), (4, "unparseable")]


def _market_page(spark, coins):
    rows = [(1, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 200, 1, json.dumps(coins))]
    return spark.createDataFrame(rows, PAGED_RESPONSES)


def test_snapshot_field_conversions(spark):
    base = {"symbol": "abc", "name": "Abc", "image": "x", "market_cap_rank": 1}
    coins = [
        dict(base, id="a", current_price=None, market_cap=2.5, roi=None, ath_date="2021-11-10T14:24:11.849Z"),
        dict(base, id="b", current_price="12.5", roi={}, ath_date=None),
        dict(base, id="c", current_price=1.0, roi={"percentage": 7.5}),
        dict(base, id="d", current_price="n/a"),
        dict(base, id="e", ath_date=""),
        dict(base, id="f", symbol="abcdefghijk"),
        dict(base, symbol="noid"),
    ]
    page = _market_page(spark, coins)
    snap = {r.id: r for r in ingest.snapshot_from_responses(page).collect()}
    assert sorted(snap) == ["a", "b", "c"]
    assert snap["a"].current_price == 0.0 and snap["a"].market_cap == 3 and snap["a"].roi is None
    assert snap["a"].ath_date.astimezone(dt.timezone.utc) == dt.datetime(2021, 11, 10, 14, 24, 11, 849000, dt.timezone.utc)
    assert snap["b"].current_price == 12.5 and snap["b"].roi == 0.0 and snap["b"].ath_date is None
    assert snap["c"].roi == 7.5
    assert snap["a"].price_change_percentage_24h_in_currency is None
    rejects = sorted((r.position, r.id, r.reason) for r in ingest.snapshot_rejects(page).collect())
    assert rejects == [(3, "d", "bad_number"), (4, "e", "bad_timestamp"), (5, "f", "too_long"), (6, None, "no_id")]


def test_ticker_resolution_statuses(spark):
    ledger = _ledger(
        spark,
        [
            ("2024-01-01 00:00:01", "1", "BTC", "1", None, None, None),
            ("2024-01-01 00:00:02", "1", "ETH", "1", None, None, None),
            ("2024-01-01 00:00:03", "1", "UNI", "1", None, None, None),
            ("2024-01-01 00:00:04", "1", "ONE", "1", None, None, None),
            ("2024-01-01 00:00:05", "1", "ZZZ", "1", None, None, None),
            ("2024-01-01 00:00:06", None, None, None, "1", "ZZZ", "1"),
        ],
    )
    stored = spark.createDataFrame([("btc", "old-btc")], "symbol string, id string")
    catalog = spark.createDataFrame(
        [("bitcoin", "btc", "B"), ("ethereum", "eth", "E"), ("uni-a", "uni", "U"), ("uni-b", "uni", "U2"),
         ("one-a", "one", "O"), ("one-b", "one", "O2")],
        "id string, symbol string, name string",
    )
    overrides = spark.createDataFrame([("uni", "uni-b"), ("one", "other")], "symbol string, id string")
    got = resolution.resolve_symbols(resolution.ledger_symbols(ledger), stored, catalog, overrides).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [
            ("btc", "old-btc", "cached"),
            ("eth", "ethereum", "unique"),
            ("uni", "uni-b", "override"),
            ("one", None, "ambiguous"),
            ("zzz", None, "unknown"),
        ]
    )
    report = resolution.ambiguous_candidates(resolution.ledger_symbols(ledger), stored, catalog).collect()
    assert sorted(tuple(r) for r in report) == [
        ("one", 1, "one-a", "O"), ("one", 2, "one-b", "O2"), ("uni", 1, "uni-a", "U"), ("uni", 2, "uni-b", "U2")
    ]


def test_chart_day_in_another_zone(spark):
    body = json.dumps({"prices": [[1709251200000, 100]], "market_caps": [], "total_volumes": []})
    charts = _charts(spark, [(200, body)])
    mappings = spark.createDataFrame([("xx", "coin-x")], "symbol string, id string")
    got = ingest.history_from_responses(charts, mappings, tz="America/New_York").collect()
    assert [(r.date, r.price) for r in got] == [(dt.date(2024, 2, 29), 100.0)]


def test_date_spine_keeps_time_of_day(spark):
    from coinfold.operators.holdings import date_spine

    rows = date_spine(spark, dt.datetime(2024, 3, 4, 12), 4).collect()
    assert [r.cutoff for r in rows] == [dt.datetime(2024, 3, d, 12) for d in (1, 2, 3, 4)]
    assert date_spine(spark, dt.datetime(2024, 3, 4, 12), 0).count() == 0


def test_gains_losses_and_summary_of_one_coin(spark):
    # Three of four units are sold for 360: two held for over a year (bought at 50 each), one for three months (at 200).
    ledger = _ledger(spark, [
        ("2022-01-10 10:00:00", "2", "ETH", "100", None, None, None),
        ("2023-03-01 10:00:00", "2", "ETH", "400", None, None, None),
        ("2023-06-01 10:00:00", None, None, None, "3", "ETH", "300"),
    ]).withColumn("realized_return", F.expr("CASE WHEN sent_currency = 'ETH' THEN CAST(60 AS DECIMAL(38,18)) END"))
    live = spark.createDataFrame([("eth", 150.0)], "symbol string, price double")

    gains = lots.realized_gains_by_year(lots.lot_disposals(ledger)).orderBy("term").collect()
    assert [tuple(r) for r in gains] == [(2023, "long", 1, 240.0, 100.0, 140.0), (2023, "short", 1, 120.0, 200.0, -80.0)]

    left = lots.open_lots(ledger)
    loss = lots.loss_harvesting(left, live, dt.datetime(2023, 7, 1)).select("quantity_sold", "date_acquired", "proceeds", "cost_basis", "loss")
    assert [tuple(r) for r in loss.collect()] == [(D(1), dt.datetime(2023, 3, 1, 10), 150.0, 200.0, 50.0)]
    terms = [lots.unrealized_by_term(left, live, dt.datetime(year, 7, 1)).first().term for year in (2023, 2024)]
    assert terms == ["short", "long"]

    summary = lots.coin_summary(ledger, live).where("coin = 'ETH'").first().asDict()
    assert summary == {
        "coin": "ETH", "quantity_bought": D(4), "quantity_sold": D(3), "current_quantity": D(1), "cost_basis_bought": D(500),
        "cost_basis_sold": D(300), "current_cost_basis": D(200), "realized_return": D(60), "price": 150.0, "value": 150.0,
        "unrealized_return": -50.0}
