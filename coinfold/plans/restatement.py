"""Loading new charts into the stored history and showing how far earlier valuations move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinfold.plans import market_refresh, valuation
from coinfold.plans.steps import run_steps
from coinfold.schemas import MARKET_SNAPSHOT, SYMBOL_TO_ID
from coinfold.sinks.store import TableStore

VALUED = T.StructType([*valuation.POSITIONS.fields, T.StructField("price", T.DoubleType())])
RESTATEMENT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("old_value", T.DoubleType()),
        T.StructField("new_value", T.DoubleType()),
        T.StructField("added", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("repriced", T.LongType()),
    ]
)


def differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per date: both total values, and how many coins came in, fell out or have another price."""
    both = old.select("date", "coin", F.struct("price", "value").alias("o")).join(
        new.select("date", "coin", F.struct("price", "value").alias("n")), ["date", "coin"], "full_outer")
    kept = F.col("o").isNotNull() & F.col("n").isNotNull()
    return both.groupBy("date").agg(
        F.sum("o.value").alias("old_value"),
        F.sum("n.value").alias("new_value"),
        F.count_if(F.col("o").isNull()).alias("added"),
        F.count_if(F.col("n").isNull()).alias("dropped"),
        F.count_if(kept & (F.col("o.price") != F.col("n.price"))).alias("repriced"),
    )


def restate(store: TableStore, ledger: DataFrame, chart_responses: DataFrame, end: dt.datetime, days: int, today: dt.date) -> DataFrame:
    """Upsert the charts' points, value the portfolio anew and return ``(date, old_value, new_value, added, dropped, repriced)``.

    The old valuation is stored before the history changes, so a run stopped
    in between still compares with the prices from before it.
    """

    def value_as(name: str) -> None:
        history = market_refresh.history_table(store).read()
        snapshot = store.read("market_snapshot", MARKET_SNAPSHOT)
        rows = valuation.valued_history(ledger, history, snapshot, end, days, today)
        store.replace(name, rows.select(*VALUED.fieldNames()))

    positions = lambda: store.read("portfolio", valuation.POSITIONS)
    run_steps(store, "restatement", [
        ("old", lambda: value_as("valued_before")),
        ("history", lambda: market_refresh.upsert_history(store, chart_responses, store.read("user_coins", SYMBOL_TO_ID))),
        ("new", lambda: value_as("valued_after")),
        ("positions", lambda: valuation.write_positions(store, store.read("valued_after", VALUED))),
        ("value", lambda: valuation.upsert_value(store, positions())),
        ("cost_basis", lambda: valuation.upsert_cost_basis(store, positions())),
        ("differences", lambda: store.replace(
            "restatement", differences(store.read("valued_before", VALUED), store.read("valued_after", VALUED)))),
    ])
    return store.read("restatement", RESTATEMENT)
