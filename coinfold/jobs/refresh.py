"""Jobs that write stored tables: snapshot for tracked coins, history upsert, the market job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinfold.jobs.common import SNAPSHOT_CAP, SPINE_DAYS, SPINE_END, TODAY, run_store
from coinfold.jobs.holdings import DAILY_POSITIONS_SQL
from coinfold.jobs.ingest import CHART_POINTS_SQL, MARKET_ELEMENTS_SQL, history_ingest
from coinfold.jobs.resolution import RESOLUTION_ROWS_SQL, resolve_ledger_tickers
from coinfold.operators import ingest, resolution
from coinfold.plans import daily_refresh as daily
from coinfold.plans import market_refresh as plan
from coinfold.sources.tables import read_ledger, read_overrides, read_table

SNAPSHOT_FOR_TRACKED_SQL = f"""
WITH {RESOLUTION_ROWS_SQL},
{MARKET_ELEMENTS_SQL}
SELECT id, symbol, current_price, market_cap, market_cap_rank FROM snapshot
WHERE id IN (SELECT id FROM resolution WHERE id IS NOT NULL)
ORDER BY market_cap DESC, id ASC LIMIT 250
"""

# Stored history with the new points replacing old rows of the same (symbol, date).
HISTORY_UPSERT_ROWS_SQL = f"""
{CHART_POINTS_SQL},
upserted AS (
    SELECT symbol, date, price, market_cap, total_volume FROM price_history h
    WHERE NOT EXISTS (SELECT 1 FROM new_history n WHERE n.symbol = h.symbol AND n.date = h.date)
    UNION ALL
    SELECT symbol, date, price, market_cap, total_volume FROM new_history
)"""

HISTORY_UPSERT_SQL = f"""
WITH {HISTORY_UPSERT_ROWS_SQL}
SELECT * FROM upserted
"""

HISTORY_PARTITIONED_STORE_SQL = f"""
WITH {HISTORY_UPSERT_ROWS_SQL}
SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM upserted
"""

# History upserted with charts of every coin mapped after this run's inserts.
REFRESHED_HISTORY_SQL = f"""
{RESOLUTION_ROWS_SQL},
updated_coins AS (
    SELECT symbol, id FROM user_coins
    UNION ALL
    SELECT symbol, id FROM resolution
    WHERE status IN ('unique', 'override') AND symbol NOT IN (SELECT symbol FROM user_coins)
),
{CHART_POINTS_SQL.replace("JOIN user_coins u", "JOIN updated_coins u")},
refreshed AS (
    SELECT symbol, date, price, market_cap, total_volume FROM price_history h
    WHERE NOT EXISTS (SELECT 1 FROM new_history n WHERE n.symbol = h.symbol AND n.date = h.date)
    UNION ALL
    SELECT symbol, date, price, market_cap, total_volume FROM new_history
)"""

MARKET_REFRESH_SQL = f"""
WITH {REFRESHED_HISTORY_SQL}
SELECT symbol, date, price, market_cap, total_volume FROM refreshed
"""

# Positions of every spine day, priced with the refreshed history and, today, with the new snapshot.
DAILY_REFRESH_SQL = f"""
WITH {REFRESHED_HISTORY_SQL},
{MARKET_ELEMENTS_SQL},
new_snapshot AS (
    SELECT id, symbol, current_price, market_cap_rank FROM (
        SELECT * FROM snapshot WHERE id IN (SELECT id FROM resolution WHERE id IS NOT NULL)
        ORDER BY market_cap DESC, id ASC LIMIT 250)
    UNION ALL
    SELECT id, symbol, current_price, market_cap_rank FROM market_snapshot WHERE NOT EXISTS (SELECT 1 FROM snapshot)
),
prices AS (
    SELECT symbol, date, price FROM refreshed WHERE date <> DATE '2025-01-01'
    UNION ALL
    SELECT symbol, DATE '2025-01-01', current_price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY market_cap_rank ASC NULLS LAST, id ASC) AS rn FROM new_snapshot)
    WHERE rn = 1
),
{DAILY_POSITIONS_SQL}
SELECT p.date, p.coin, p.quantity, pr.price * CAST(p.quantity AS DOUBLE) AS value, p.cost_basis
FROM positions p JOIN prices pr ON pr.symbol = lower(p.coin) AND pr.date = p.date
WHERE pr.price * CAST(p.quantity AS DOUBLE) > 0
"""


def snapshot_for_tracked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingested snapshot rows of tracked coins, the 250 largest by market cap."""
    tracked = resolution.tracked_ids(resolve_ledger_tickers(spark, base_dir))
    rows = plan.snapshot_for_tracked(
        ingest.snapshot_from_responses(read_table(spark, base_dir, "market_responses")), tracked, SNAPSHOT_CAP)
    return rows.select("id", "symbol", "current_price", "market_cap", "market_cap_rank")


def history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newly ingested daily points upserted into the stored price history."""
    return history_partitioned_store(spark, base_dir).drop("month")


def history_partitioned_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upserted history as stored, in months and sorted by ticker and date within files."""
    table = plan.history_table(run_store(spark, base_dir, "history"))
    table.upsert(history_ingest(spark, base_dir))
    return table.read()


def market_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market job end to end; returns the price history after the upsert."""
    store = run_store(spark, base_dir, "market_refresh")
    return plan.market_refresh(
        store,
        read_table(spark, base_dir, "catalog_responses"),
        read_table(spark, base_dir, "market_responses"),
        read_table(spark, base_dir, "chart_responses"),
        read_ledger(spark, base_dir),
        read_overrides(spark, base_dir),
        SNAPSHOT_CAP,
    )


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily run over everything landed; returns the new positions."""
    return daily.daily_refresh(
        run_store(spark, base_dir, "daily_refresh"),
        read_table(spark, base_dir, "catalog_responses"),
        read_table(spark, base_dir, "market_responses"),
        read_table(spark, base_dir, "chart_responses"),
        read_ledger(spark, base_dir),
        read_overrides(spark, base_dir),
        SPINE_END,
        SPINE_DAYS,
        TODAY,
        SNAPSHOT_CAP,
    )
