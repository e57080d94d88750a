"""Odd input that a load must survive: made-up responses, 18-decimal amounts and both table layouts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from coinfold.operators import ingest, lots
from coinfold.schemas import LEDGER

NOW = dt.datetime(2024, 12, 31, 12)
PAGE = "response_id long, fetched_at timestamp, status int, page int, body string"
CHART = "response_id long, coin_id string, fetched_at timestamp, status int, body string"


def pages(spark, *bodies):
    return spark.createDataFrame([(i, NOW, 200, 1, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)], PAGE)


def coin(**fields):
    return {"id": "a", "symbol": "a", "name": "A", "current_price": 1.5, **fields}


def test_odd_elements_do_not_cost_their_page(spark):
    good = {"id": "ok", "symbol": "ok", "name": "Ok", "platforms": {}}
    found = pages(spark, [good, 7, "a", None, {"id": 5, "symbol": "s", "name": "n"}], '[{"id": "x"}] <html>')
    assert [tuple(r) for r in ingest.catalog_from_responses(found).collect()] == [("ok", "ok", "Ok")]
    rejects = sorted(map(tuple, ingest.catalog_rejects(found).select("response_id", "position", "reason").collect()), key=str)
    assert rejects == [(0, p, "missing_field") for p in (1, 2, 3, 4)] + [(1, None, "unparseable")]


@pytest.mark.parametrize("fields,reason", [
    ({"market_cap": 1e20}, "bad_number"), ({"market_cap": "Infinity"}, "bad_number"), ({"current_price": "NaN"}, "bad_number"),
    ({"current_price": "1d"}, "bad_number"), ({"last_updated": "12:30"}, "bad_timestamp"), ({"id": 5}, "no_id"),
])
def test_bad_values_refuse_one_coin(spark, fields, reason):
    found = pages(spark, [coin(**fields), coin(id="b", current_price="2.5e-7", market_cap=10.5)])
    assert [(r.position, r.reason) for r in ingest.snapshot_rejects(found).collect()] == [(0, reason)]
    assert [(r.id, r.current_price, r.market_cap) for r in ingest.snapshot_from_responses(found).collect()] == [("b", 2.5e-7, 11)]


def test_text_points_and_trailing_text_in_charts(spark):
    day = 1704067200000
    bodies = [json.dumps({"prices": [[day, "n/a"], [day + 86400000, "3.5"], [day + 2 * 86400000, 4]]}), '{"prices": []} <html>']
    charts = spark.createDataFrame([(i, "a", NOW, 200, b) for i, b in enumerate(bodies)], CHART)
    assert [r.price for r in ingest.chart_points(charts).orderBy("date").collect()] == [None, 3.5, 4.0]
    assert [(r.response_id, r.reason) for r in ingest.chart_rejects(charts).collect()] == [(1, "unparseable")]


def test_charts_with_odd_arrays_keep_their_good_points(spark):
    day = 1704067200000
    prices = [[day, 1.5], 7, [day + 86400000, 2.5], None, "n/a"]
    bodies = [{"prices": prices, "total_volumes": [7, 8, [day, 9]]}, {"prices": prices, "market_caps": "none", "total_volumes": None},
              {"prices": "n/a"}, {"prices": {"a": 1}}, [1]]
    charts = spark.createDataFrame([(i, f"c{i}", NOW, 200, json.dumps(b)) for i, b in enumerate(bodies)], CHART)
    points = ingest.chart_points(charts).orderBy("coin_id", "position").collect()
    assert [(r.coin_id, r.position, r.price, r.market_cap, r.total_volume) for r in points] == [
        ("c0", 0, 1.5, None, None), ("c0", 2, 2.5, None, 9.0), ("c1", 0, 1.5, None, None), ("c1", 2, 2.5, None, None)]
    assert [(r.response_id, r.reason) for r in ingest.chart_rejects(charts).collect()] == [(4, "unparseable")]


def ledger(spark, legs):
    empty = dict.fromkeys(LEDGER.fieldNames())
    rows = [{**empty, "date": dt.datetime(2024, 1, 1 + i), f"{side}_quantity": Decimal(q), f"{side}_currency": "X",
             f"{side}_cost_basis": Decimal(b), "realized_return": Decimal(r)} for i, (side, q, b, r) in enumerate(legs)]
    return spark.createDataFrame([tuple(r[c] for c in LEDGER.fieldNames()) for r in rows], LEDGER)


@pytest.mark.parametrize("rows_per_block", [None, 2, 1000])
def test_lots_keep_all_decimals(spark, rows_per_block):
    """Two lots at 10 and 20 a unit; the sale takes the first whole and part of the second."""
    book = ledger(spark, [("received", "3.000000000000000001", "30", "0"), ("received", "1.000000000000000003", "20", "0"),
                          ("sent", "3.500000000000000002", "40", "30")])
    left = lots.open_lots(book).collect()
    assert [r.quantity for r in left] == [Decimal("0.500000000000000002")]
    sold = sorted(lots.lot_disposals(book, rows_per_block).collect(), key=lambda r: r.date_acquired)
    assert [r.quantity for r in sold] == [Decimal("3.000000000000000001"), Decimal("0.500000000000000001")]
    assert [r.cost_basis for r in sold] == pytest.approx([30, 10]) and [r.proceeds for r in sold] == pytest.approx([60, 10])
    assert [r.term for r in sold] == ["short", "short"]
