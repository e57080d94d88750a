"""The whole daily run: the market job on what has landed, then the valuation of what it stored.

All steps, from the catalog to the daily totals, form one run that continues
after a stop (``coinfold.plans.steps``). The valuation reads the price history
and the snapshot that the market steps have written, so a ticker first mapped
by this run is priced by it as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from coinfold.plans import market_refresh, valuation
from coinfold.plans.steps import Step, run_steps
from coinfold.schemas import MARKET_SNAPSHOT
from coinfold.sinks.store import TableStore


def valuation_steps(store: TableStore, ledger: DataFrame, end: dt.datetime, days: int, today: dt.date) -> list[Step]:
    """Positions, then both daily totals, from the stored history and snapshot."""

    def positions() -> None:
        first, last = (end - dt.timedelta(days=max(days, 1) - 1)).date(), end.date()
        history = market_refresh.history_table(store).read(market_refresh.months_between(first, last))
        snapshot = store.read("market_snapshot", MARKET_SNAPSHOT)
        valuation.write_positions(store, valuation.portfolio_history(ledger, history, snapshot, end, days, today))

    return [
        ("positions", positions),
        ("value", lambda: valuation.upsert_value(store, store.read("portfolio", valuation.POSITIONS))),
        ("cost_basis", lambda: valuation.upsert_cost_basis(store, store.read("portfolio", valuation.POSITIONS))),
    ]


def daily_refresh(
    store: TableStore,
    catalog_responses: DataFrame,
    market_responses: DataFrame,
    chart_responses: DataFrame,
    ledger: DataFrame,
    overrides: DataFrame,
    end: dt.datetime,
    days: int,
    today: dt.date,
    cap: int | None = 250,
) -> DataFrame:
    """Run or continue all steps; returns the positions as stored."""
    market = market_refresh.market_steps(store, catalog_responses, market_responses, chart_responses, ledger, overrides, cap)
    run_steps(store, "daily_refresh", market + valuation_steps(store, ledger, end, days, today))
    return store.read("portfolio", valuation.POSITIONS)
