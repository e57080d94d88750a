"""The valuation pipeline: spine, priced positions, then daily value and cost basis.

One lazy plan builds every day's positions from one ledger scan
(``holdings.daily_holdings``), prices them against one price table (stored
history for past days, the live snapshot for today) and sums them per day.
The number of Spark jobs does not grow with the number of days or coins.

Positions are replaced on every run; the daily totals are upserted by date,
so totals of dates outside this run's spine keep their stored rows. Totals
are computed from the positions as written, like the stored tables they feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinfold.operators.holdings import daily_holdings
from coinfold.operators.pricing import daily_totals, price_table, value_positions
from coinfold.schemas import AMOUNT
from coinfold.sinks.store import TableStore

POSITIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("coin", T.StringType()),
        T.StructField("quantity", AMOUNT),
        T.StructField("value", T.DoubleType()),
        T.StructField("cost_basis", AMOUNT),
    ]
)
VALUE = T.StructType([T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType())])
COST_BASIS = T.StructType([T.StructField("date", T.DateType()), T.StructField("cost_basis", AMOUNT)])


def valued_history(
    ledger: DataFrame, history: DataFrame, snapshot: DataFrame, end: dt.datetime, days: int, today: dt.date
) -> DataFrame:
    """Open positions worth more than 0 on every spine day, with their ``price`` and ``value``."""
    positions = daily_holdings(ledger, end, days)
    first_day = (end - dt.timedelta(days=max(days, 1) - 1)).date()
    # Only prices inside the spine can match; the range filter reaches the scan.
    prices = price_table(
        history.where((F.col("date") >= F.lit(first_day)) & (F.col("date") <= F.lit(end.date()))),
        snapshot,
        today,
    )
    return value_positions(positions, prices).where(F.col("value") > 0)


def portfolio_history(
    ledger: DataFrame, history: DataFrame, snapshot: DataFrame, end: dt.datetime, days: int, today: dt.date
) -> DataFrame:
    """Priced open positions ``(date, coin, quantity, value, cost_basis)`` for every spine day."""
    return valued_history(ledger, history, snapshot, end, days, today).select(*POSITIONS.fieldNames())


def write_positions(store: TableStore, positions: DataFrame) -> DataFrame:
    """Replace the stored positions table; returns the rows as written."""
    store.replace("portfolio", positions.select(*POSITIONS.fieldNames()))
    return store.read("portfolio", POSITIONS)


def upsert_value(store: TableStore, positions: DataFrame) -> DataFrame:
    totals = daily_totals(positions).select("date", "value")
    store.upsert("value", totals, ["date"], VALUE)
    # At most one row per day, so ordering the stored totals is cheap.
    return store.read("value", VALUE).orderBy("date")


def upsert_cost_basis(store: TableStore, positions: DataFrame) -> DataFrame:
    totals = daily_totals(positions).select("date", "cost_basis")
    store.upsert("cost_basis", totals, ["date"], COST_BASIS)
    return store.read("cost_basis", COST_BASIS).orderBy("date")


def valuation_refresh(
    store: TableStore,
    ledger: DataFrame,
    history: DataFrame,
    snapshot: DataFrame,
    end: dt.datetime,
    days: int,
    today: dt.date,
) -> DataFrame:
    """Replace positions, upsert both daily totals; returns ``(date, value, cost_basis)`` as stored."""
    written = write_positions(store, portfolio_history(ledger, history, snapshot, end, days, today))
    value = upsert_value(store, written)
    cost_basis = upsert_cost_basis(store, written)
    return value.join(cost_basis, "date", "full_outer").select("date", "value", "cost_basis").orderBy("date")
