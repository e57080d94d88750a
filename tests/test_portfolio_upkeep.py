"""Hand-worked returns, risk and catalog versions; statements and streams that continue from stored state.

All trades, prices and coins here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinfold.jobs import performance as performance_jobs
from coinfold.operators import ingest, performance
from coinfold.plans import restatement
from coinfold.plans.statements import close_months, statement_table
from coinfold.schemas import LEDGER, PRICE_HISTORY, TABLE_SCHEMAS
from coinfold.sinks.store import TableStore
from coinfold.sources.tables import read_ledger, read_price_history, read_table
from coinfold.streaming import streams

DAY = dt.date(2024, 3, 1)
POSITIONS = "date date, coin string, quantity decimal(38,18)"
PRICES = "symbol string, date date, price double"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_return_ignores_trades_and_chains_days(spark):
    positions = spark.createDataFrame(
        [(day(0), "BTC", Decimal(1)), (day(0), "eth", Decimal(10)), (day(1), "BTC", Decimal(5)), (day(1), "eth", Decimal(10)), (day(2), "BTC", Decimal(5)),
         (day(3), "BTC", Decimal(1))], POSITIONS)
    prices = spark.createDataFrame(
        [("btc", day(0), 100.0), ("btc", day(1), 110.0), ("btc", day(2), 99.0), ("btc", day(4), 50.0), ("eth", day(0), 10.0), ("eth", day(1), 9.0),
         ("eth", day(2), 0.0)], PRICES)
    got = [tuple(r) for r in performance.time_weighted_return(positions, prices).orderBy("date").collect()]
    # Day 1: 200 becomes 110 + 90. Day 2: four more BTC were bought, eth has no price; 550 becomes 495. Later days lack a price.
    assert [r[:4] for r in got] == [(day(1), 2, 200.0, 200.0), (day(2), 1, 550.0, 495.0)]
    assert [r[4:] for r in got] == [pytest.approx((0.0, 1.0)), pytest.approx((-0.1, 0.9))]


def test_value_at_risk_takes_the_worst_days(spark):
    portfolio = spark.createDataFrame([("BTC", 1000.0), ("btc", 1000.0), ("eth", 500.0), ("nan", float("nan"))], "coin string, value double")
    btc = [100.0]
    for n in range(30):
        btc.append(btc[-1] * (1 - (n + 1) / 100 if n % 2 else 1.01))
    history = [("btc", day(n), p) for n, p in enumerate(btc)] + [("eth", day(29), 10.0), ("eth", day(30), 5.0), ("eth", day(40), 1.0)]
    rows = spark.createDataFrame(history, PRICES)
    got = {r[0]: tuple(r)[1:] for r in performance.value_at_risk(portfolio, rows, {0.95: 5, 0.99: 1}).collect()}
    # 30 scenarios: the worst loses 30 % of 2,000 and half of 500, the second 28 % of 2,000.
    assert got == {0.95: pytest.approx((30, 560.0, 705.0)), 0.99: pytest.approx((30, 850.0, 850.0))}
    assert performance.value_at_risk(portfolio.limit(0), rows, {0.95: 5}).collect() == []


def test_catalog_versions_are_unbroken_runs(spark):
    def page(n, *coins):
        return (n, dt.datetime(2024, 1, n), 200, 1, json.dumps([dict(zip(("id", "symbol", "name"), c)) for c in coins]))

    landed = [page(1, ("a", "a", "A"), ("b", "b", "B")), page(2, ("a", "a", "A")), page(3, ("a", "a ", "A"), ("b", "b", "B")), page(4, ("a", "a", "A"), ("a", "a", "Last"))]
    responses = spark.createDataFrame([landed[i] for i in (3, 0, 2, 1, 2)], TABLE_SCHEMAS["catalog_responses"])
    at = {n: dt.datetime(2024, 1, n) for n in range(1, 5)}
    assert sorted(map(tuple, ingest.catalog_versions(responses).collect()), key=lambda r: (r[0], r[3])) == [
        ("a", "a", "A", at[1], at[3]), ("a", "a ", "A", at[3], at[4]), ("a", "a", "Last", at[4], None), ("b", "b", "B", at[1], None)]


def trade(date, received=(None, None, None), sent=(None, None, None), realized=None):
    amount = lambda x: None if x is None else Decimal(x)
    row = dict.fromkeys(LEDGER.fieldNames())
    row |= {"date": date, "received_currency": received[0], "received_quantity": amount(received[1]), "received_cost_basis": amount(received[2]),
            "sent_currency": sent[0], "sent_quantity": amount(sent[1]), "sent_cost_basis": amount(sent[2]), "realized_return": amount(realized)}
    return tuple(row.values())


def test_monthly_statement_by_hand(spark):
    ledger = spark.createDataFrame(
        [trade(dt.datetime(2024, 1, 5), ("BTC", 2, 100)), trade(dt.datetime(2024, 3, 31, 23, 59), ("BTC", None, 5), ("BTC", 1, 50), 30),
         trade(dt.datetime(2024, 4, 1), ("BTC", 9, 9))], LEDGER)
    prices = spark.createDataFrame([("btc", dt.date(2024, 1, 31), 60.0, None, None), ("btc", dt.date(2024, 2, 29), 70.0, None, None),
                                    ("btc", dt.date(2024, 3, 31), 90.0, None, None), ("btc", dt.date(2024, 3, 30), 1.0, None, None)], PRICE_HISTORY)
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-"))
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    assert close_months(store, ledger, prices, months[-1]) == months
    rows = statement_table(store).read().orderBy("month").collect()
    assert [(r.month, *map(float, r[1:8])) for r in rows] == [
        (months[0], 0, 2, 0, 2, 100, 120, 20), (months[1], 2, 0, 0, 2, 100, 140, 20), (months[2], 2, 0, 1, 1, 55, 90, 25)]


def test_statements_continue_from_stored_balances(spark, data_root):
    base = f"{data_root}/sf0.001"
    ledger, prices = read_ledger(spark, base), read_price_history(spark, base)
    last, middle, late = dt.date(2024, 12, 1), dt.date(2024, 5, 1), dt.date(2024, 3, 9)
    whole, steps = (TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-")) for _ in range(2))
    rows = lambda store: sorted(map(str, statement_table(store).read().collect()))
    close_months(whole, ledger, prices, last)
    # Trades of one day are entered late, after the months up to May were closed without them.
    in_time = ledger.where(F.to_date("date") != F.lit(late))
    assert in_time.count() < ledger.count()
    close_months(steps, in_time, prices, middle)
    # Rows before June are spoilt, to show that the next run does not read them.
    unread = F.when(F.col("date") < F.lit("2024-06-01").cast("timestamp_ntz"), None).otherwise(F.col("received_currency"))
    assert close_months(steps, in_time.withColumn("received_currency", unread), prices, last)[0] == dt.date(2024, 6, 1)
    assert rows(steps) != rows(whole)
    assert close_months(steps, ledger, prices, last) == []
    assert close_months(steps, ledger, prices, last, since=late.replace(day=1))[0] == dt.date(2024, 3, 1)
    assert rows(steps) == rows(whole)


def land(spark, folder: str, table: str, rows: list) -> None:
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_two_streams_keep_the_portfolio_valued(spark):
    landing = tempfile.mkdtemp(prefix="coinfold-stream-in-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-stream-store-"))

    def page(n, price):
        return (n, dt.datetime(2024, 1, n), 200, 1, json.dumps([{"id": "bitcoin", "symbol": "btc", "name": "B", "current_price": price}]))

    def valued():
        ledger, pages = (streams.read_stream(spark, landing, name) for name in ("ledger", "market_responses"))
        for query in streams.value_portfolio(ledger, pages, store, f"{store.root}/_checkpoints"):
            query.awaitTermination()
        return [(r.coin, float(r.quantity), r.price, r.value) for r in store.read("stream_portfolio", streams.VALUED).collect()]

    land(spark, landing, "ledger", [trade(dt.datetime(2024, 1, 5), ("BTC", 2, 100)), trade(dt.datetime(2024, 1, 6), ("eth", 2, 100))])
    land(spark, landing, "market_responses", [page(5, 10.0)])
    assert valued() == [("BTC", 2.0, 10.0, 20.0)]
    versions = store.folders(f"{store.root}/stream_portfolio")
    assert valued() == [("BTC", 2.0, 10.0, 20.0)] and store.folders(f"{store.root}/stream_portfolio") == versions
    # A newer price counts without a trade, an older one that lands late does not.
    land(spark, landing, "market_responses", [page(7, 12.0), page(3, 1.0)])
    assert valued() == [("BTC", 2.0, 12.0, 24.0)]
    land(spark, landing, "ledger", [trade(dt.datetime(2024, 1, 1), ("BTC", 1, 1))])
    assert valued() == [("BTC", 3.0, 12.0, 36.0)]
    state = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.root}/_checkpoints/holdings/state/0/0")
    names = [s.getPath().getName() for s in state.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(state)]
    # Snapshots of the disk-backed state store are archives.
    assert any(name.endswith((".zip", ".changelog")) for name in names)


def test_money_weighted_return_by_hand(spark):
    end = dt.datetime(2024, 12, 31, 12)
    year = dt.timedelta(days=365)
    ledger = spark.createDataFrame(
        [trade(end - year, ("a", 1, 100)), trade(end - 2 * year, ("b", 1, 100)), trade(end - year, sent=("b", 1, 40), realized=10), trade(end, ("b", 1, 7)),
         trade(end - year / 3, ("gift", 1, None)), trade(end + year, ("a", 1, 5)), trade(end - year / 7, ("other", 1, 5))], LEDGER)
    portfolio = spark.createDataFrame([("a", 110.0), ("b", 78.0), ("gift", 5.0)], "coin string, value double")
    got = {r.coin: r for r in performance.money_weighted_return(portfolio, ledger, end).collect()}
    assert {c: (r.flows, float(r.net_flow), r.value) for c, r in got.items()} == {
        "a": (1, -100, 110), "b": (3, -57, 78), "gift": (1, 0, 5), None: (5, -157, 193)}
    assert got["a"].rate == pytest.approx(0.1, abs=1e-12) and got["gift"].rate is None
    # 100 g^2 - 50 g - 71 = 0 for b; all together 100 g^2 + 50 g - 186 = 0.
    assert got["b"].rate == pytest.approx((50 + (2500 + 4 * 7100) ** 0.5) / 200 - 1, abs=1e-12)
    assert got[None].rate == pytest.approx((-50 + (2500 + 4 * 18600) ** 0.5) / 200 - 1, abs=1e-12)


def test_rates_equal_the_plain_sum_of_single_flows(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = {r.coin: r for r in performance_jobs.money_weighted_return(spark, base).collect()}
    end, flows = dt.datetime(2025, 1, 1, 12), defaultdict(list)
    for r in read_ledger(spark, base).where(F.col("date") <= F.lit(str(end)).cast("timestamp_ntz")).collect():
        years = (end - r.date).total_seconds() / 86400 / 365
        if r.received_currency in rows:
            flows[r.received_currency].append((years, -float(r.received_cost_basis or 0)))
        if r.sent_currency in rows:
            flows[r.sent_currency].append((years, float((r.sent_cost_basis or 0) + (r.realized_return or 0))))
    flows[None] = [f for coin in rows if coin is not None for f in flows[coin]]
    assert sum(r.rate is not None for r in rows.values()) > len(rows) / 2
    for coin, r in rows.items():
        assert r.flows == len(flows[coin])
        if r.rate is not None:
            terms = [amount * (1 + r.rate) ** years for years, amount in flows[coin]] + [r.value]
            assert abs(sum(terms)) <= 1e-7 * sum(map(abs, terms))


def test_a_second_restatement_finds_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-"), seed_dir=base)
    run = lambda: restatement.restate(store, read_ledger(spark, base), read_table(spark, base, "chart_responses"), dt.datetime(2025, 1, 1, 12), 90, dt.date(2025, 1, 1))
    first = run().agg(F.sum("added"), F.sum("repriced")).first()
    assert sum(first) > 0
    assert run().where("added + dropped + repriced > 0 OR old_value <> new_value").count() == 0
