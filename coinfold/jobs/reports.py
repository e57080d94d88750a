"""Report jobs over stored prices, the market snapshot and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.jobs.common import SPINE_DAYS, SPINE_END, TODAY, run_store
from coinfold.jobs.holdings import DAILY_POSITIONS_SQL
from coinfold.jobs.valuation import LIVE_PRICES_SQL
from coinfold.operators import constraints, history_stats, holdings, ledger_reports, market_reports, pricing
from coinfold.sources.tables import read_ledger, read_market_snapshot, read_price_history, read_user_coins

# Returns from consecutive calendar days with non-NULL prices, the earlier one > 0.
DAILY_RETURNS_ROWS_SQL = """
returns AS (
    SELECT c.symbol, c.date, c.price, p.price AS previous_price, c.price / p.price - 1 AS return
    FROM price_history c JOIN price_history p ON p.symbol = c.symbol AND p.date = c.date - 1
    WHERE c.price IS NOT NULL AND p.price IS NOT NULL AND p.price > 0
)"""

DAILY_RETURNS_SQL = f"""
WITH {DAILY_RETURNS_ROWS_SQL}
SELECT symbol, date, price, previous_price, return FROM returns
"""

COIN_VOLATILITY_SQL = f"""
WITH {DAILY_RETURNS_ROWS_SQL}
SELECT symbol, count(*) AS returns, avg(return) AS mean_return, stddev_samp(return) AS stdev_return
FROM returns GROUP BY symbol
"""

PRICE_CORRELATION_SQL = f"""
WITH {DAILY_RETURNS_ROWS_SQL}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN var_samp(a.return) = 0 OR var_samp(b.return) = 0 THEN NULL
            ELSE corr(a.return, b.return) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""

PRICE_GAPS_SQL = """
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE price IS NULL) AS null_prices
FROM price_history GROUP BY symbol
"""

LATEST_STORED_PRICES_ROWS_SQL = """
latest AS (
    SELECT symbol, date, price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
        FROM price_history WHERE price IS NOT NULL)
    WHERE rn = 1
)"""

LATEST_STORED_PRICES_SQL = f"""
WITH {LATEST_STORED_PRICES_ROWS_SQL}
SELECT symbol, date, price, CAST(date_diff('day', date, DATE '2025-01-01') AS INTEGER) AS days_stale FROM latest
"""

SNAPSHOT_HISTORY_DIVERGENCE_SQL = f"""
WITH {LATEST_STORED_PRICES_ROWS_SQL},
live AS ({LIVE_PRICES_SQL})
SELECT l.symbol, l.price AS live_price, s.price AS stored_price, s.date AS stored_date,
       l.price / s.price AS ratio
FROM live l JOIN latest s ON s.symbol = l.symbol
WHERE l.price > 0 AND s.price > 0 AND (l.price / s.price > 2 OR l.price / s.price < 0.5)
"""

MARKET_MOVERS_SQL = """
WITH moves AS (SELECT id, symbol, coalesce(price_change_percentage_24h, 0) AS change FROM market_snapshot)
(SELECT 'gainer' AS direction,
        CAST(row_number() OVER (ORDER BY change DESC, id ASC) AS INTEGER) AS rank, id, symbol, change
 FROM moves ORDER BY change DESC, id ASC LIMIT 10)
UNION ALL
(SELECT 'loser', CAST(row_number() OVER (ORDER BY change ASC, id ASC) AS INTEGER), id, symbol, change
 FROM moves ORDER BY change ASC, id ASC LIMIT 10)
"""

MARKET_DOMINANCE_SQL = """
WITH total AS (SELECT sum(market_cap) AS t FROM market_snapshot)
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, id ASC) AS INTEGER) AS position, id, symbol, market_cap,
       CASE WHEN (SELECT t FROM total) <> 0 THEN market_cap / (SELECT t FROM total) END AS share
FROM market_snapshot ORDER BY market_cap DESC, id ASC LIMIT 20
"""

STALE_SNAPSHOT_ROWS_SQL = """
WITH latest AS (SELECT max(last_updated) AS t FROM market_snapshot)
SELECT id, symbol, last_updated,
       CAST(floor((epoch_us((SELECT t FROM latest)) - epoch_us(last_updated)) / 1000000) AS BIGINT) AS age_seconds
FROM market_snapshot
WHERE last_updated IS NULL OR epoch_us((SELECT t FROM latest)) - epoch_us(last_updated) > 3600000000
"""

LEDGER_CURRENCY_ACTIVITY_SQL = """
WITH legs AS (
    SELECT date, received_currency AS currency, 'received' AS kind FROM ledger WHERE received_currency IS NOT NULL
    UNION ALL SELECT date, sent_currency, 'sent' FROM ledger WHERE sent_currency IS NOT NULL
    UNION ALL SELECT date, fee_currency, 'fee' FROM ledger WHERE fee_currency IS NOT NULL
)
SELECT currency,
       count(*) FILTER (WHERE kind = 'received') AS received_rows,
       count(*) FILTER (WHERE kind = 'sent') AS sent_rows,
       count(*) FILTER (WHERE kind = 'fee') AS fee_rows,
       min(date) AS first_date, max(date) AS last_date
FROM legs GROUP BY currency
"""

FEE_TOTALS_SQL = """
SELECT fee_currency, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS fee_rows,
       CAST(sum(fee_amount) AS DECIMAL(38,18)) AS fee_amount,
       CAST(sum(fee_cost_basis) AS DECIMAL(38,18)) AS fee_cost_basis
FROM ledger WHERE fee_currency IS NOT NULL GROUP BY 1, 2
"""

TRANSACTION_TYPE_SUMMARY_SQL = """
WITH typed AS (
    SELECT *, lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS t FROM ledger
)
SELECT CASE WHEN t IS NULL OR t = '' THEN 'unknown' ELSE t END AS type,
       CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
       CAST(sum(received_cost_basis) AS DECIMAL(38,18)) AS received_cost_basis,
       CAST(sum(sent_cost_basis) AS DECIMAL(38,18)) AS sent_cost_basis
FROM typed GROUP BY 1, 2
"""

LEDGER_CONSTRAINT_VIOLATIONS_SQL = """
SELECT date, 'null_key' AS rule, 'date' AS column, CAST(NULL AS VARCHAR) AS value FROM ledger WHERE date IS NULL
UNION ALL
SELECT date, 'duplicate_key', 'date', strftime(date, '%Y-%m-%d %H:%M:%S.%f') FROM ledger
WHERE date IN (SELECT date FROM ledger WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)
UNION ALL SELECT date, 'too_long', 'type', type FROM ledger WHERE length(type) > 80
UNION ALL SELECT date, 'too_long', 'received_currency', received_currency FROM ledger WHERE length(received_currency) > 80
UNION ALL SELECT date, 'too_long', 'sent_currency', sent_currency FROM ledger WHERE length(sent_currency) > 80
UNION ALL SELECT date, 'too_long', 'fee_currency', fee_currency FROM ledger WHERE length(fee_currency) > 80
"""

LEDGER_LOAD_SQL = """
SELECT * FROM ledger
WHERE date IS NOT NULL
  AND coalesce(length(type), 0) <= 80 AND coalesce(length(received_currency), 0) <= 80
  AND coalesce(length(sent_currency), 0) <= 80 AND coalesce(length(fee_currency), 0) <= 80
"""

STORED_TABLE_VIOLATIONS_SQL = """
SELECT 'user_coins' AS "table", concat_ws('|', symbol) AS key, 'null_key' AS rule, 'symbol' AS column
FROM user_coins WHERE symbol IS NULL
UNION ALL
SELECT 'user_coins', concat_ws('|', symbol), 'duplicate_key', 'symbol' FROM user_coins
WHERE symbol IN (SELECT symbol FROM user_coins WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)
UNION ALL SELECT 'user_coins', concat_ws('|', symbol), 'too_long', 'symbol' FROM user_coins WHERE length(symbol) > 80
UNION ALL SELECT 'user_coins', concat_ws('|', symbol), 'too_long', 'id' FROM user_coins WHERE length(id) > 80
UNION ALL
SELECT 'price_history', concat_ws('|', symbol, CAST(date AS VARCHAR)), 'null_key', 'symbol'
FROM price_history WHERE symbol IS NULL
UNION ALL
SELECT 'price_history', concat_ws('|', symbol, CAST(date AS VARCHAR)), 'null_key', 'date'
FROM price_history WHERE date IS NULL
UNION ALL
SELECT 'price_history', concat_ws('|', symbol, CAST(date AS VARCHAR)), 'duplicate_key', 'symbol'
FROM price_history WHERE (symbol, date) IN (
    SELECT (symbol, date) FROM price_history WHERE symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY symbol, date HAVING count(*) > 1)
UNION ALL
SELECT 'market_snapshot', concat_ws('|', id), 'null_key', 'id' FROM market_snapshot WHERE id IS NULL
UNION ALL
SELECT 'market_snapshot', concat_ws('|', id), 'duplicate_key', 'id' FROM market_snapshot
WHERE id IN (SELECT id FROM market_snapshot WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'market_snapshot', concat_ws('|', id), 'too_long', 'id' FROM market_snapshot WHERE length(id) > 50
UNION ALL SELECT 'market_snapshot', concat_ws('|', id), 'too_long', 'symbol' FROM market_snapshot WHERE length(symbol) > 10
UNION ALL SELECT 'market_snapshot', concat_ws('|', id), 'too_long', 'name' FROM market_snapshot WHERE length(name) > 100
UNION ALL SELECT 'market_snapshot', concat_ws('|', id), 'too_long', 'image' FROM market_snapshot WHERE length(image) > 255
"""


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day price return per ticker from stored daily prices."""
    return history_stats.daily_returns(read_price_history(spark, base_dir))


def coin_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of daily returns per ticker."""
    return history_stats.return_volatility(history_stats.daily_returns(read_price_history(spark, base_dir)))


def price_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise correlation of daily returns over common days (at least 30)."""
    return history_stats.price_correlation(history_stats.daily_returns(read_price_history(spark, base_dir)))


def price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, missing days and NULL prices of the stored history per ticker."""
    return history_stats.price_gaps(read_price_history(spark, base_dir))


def latest_stored_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last non-NULL stored price per ticker and how stale it is."""
    return history_stats.latest_stored_prices(read_price_history(spark, base_dir), TODAY)


def snapshot_history_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers whose live price is over twice or under half their last stored price."""
    live = pricing.live_prices(read_market_snapshot(spark, base_dir))
    stored = history_stats.latest_stored_prices(read_price_history(spark, base_dir), TODAY)
    return market_reports.snapshot_history_divergence(live, stored)


def market_movers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten biggest 24-hour gainers and losers in the stored snapshot."""
    return market_reports.market_movers(read_market_snapshot(spark, base_dir))


def market_dominance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-cap share of the twenty largest coins."""
    return market_reports.market_dominance(read_market_snapshot(spark, base_dir))

# Ledger rows repeating another row in every column but date, at most an hour apart.
REPEAT_WINDOW_SECONDS = 3600

LEDGER_DUPLICATE_TRADES_SQL = f"""
WITH n AS (SELECT *, row_number() OVER () AS rid, epoch_us(date) AS t FROM ledger)
SELECT date, type, received_quantity, received_currency, received_cost_basis, sent_quantity,
       sent_currency, sent_cost_basis, fee_amount, fee_currency, fee_cost_basis,
       realized_return, fee_realized_return
FROM n l
WHERE EXISTS (
    SELECT 1 FROM n o
    WHERE o.rid <> l.rid AND abs(o.t - l.t) <= {REPEAT_WINDOW_SECONDS} * 1000000
      AND o.type IS NOT DISTINCT FROM l.type
      AND o.received_quantity IS NOT DISTINCT FROM l.received_quantity
      AND o.received_currency IS NOT DISTINCT FROM l.received_currency
      AND o.received_cost_basis IS NOT DISTINCT FROM l.received_cost_basis
      AND o.sent_quantity IS NOT DISTINCT FROM l.sent_quantity
      AND o.sent_currency IS NOT DISTINCT FROM l.sent_currency
      AND o.sent_cost_basis IS NOT DISTINCT FROM l.sent_cost_basis
      AND o.fee_amount IS NOT DISTINCT FROM l.fee_amount
      AND o.fee_currency IS NOT DISTINCT FROM l.fee_currency
      AND o.fee_cost_basis IS NOT DISTINCT FROM l.fee_cost_basis
      AND o.realized_return IS NOT DISTINCT FROM l.realized_return
      AND o.fee_realized_return IS NOT DISTINCT FROM l.fee_realized_return)
"""

# Past spine days with an open position on a mapped ticker and no positive stored price.
HISTORY_BACKFILL_COVERAGE_SQL = f"""
WITH {DAILY_POSITIONS_SQL},
gaps AS (
    SELECT lower(p.coin) AS symbol, p.date, bool_or(h.price IS NULL) AS no_price
    FROM positions p LEFT JOIN price_history h ON h.symbol = lower(p.coin) AND h.date = p.date
    WHERE p.date < DATE '2025-01-01' AND NOT coalesce(h.price * CAST(p.quantity AS DOUBLE), 0) > 0
    GROUP BY 1, 2
)
SELECT g.symbol, u.id, count(*) AS gap_days, count(*) FILTER (WHERE g.no_price) AS no_price_days,
       min(g.date) AS first_gap, max(g.date) AS last_gap
FROM gaps g JOIN user_coins u ON u.symbol = g.symbol AND u.id IS NOT NULL
GROUP BY 1, 2
"""


def stale_snapshot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot coins updated more than an hour before the newest one."""
    return market_reports.stale_snapshot_rows(read_market_snapshot(spark, base_dir))


def ledger_currency_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and when each currency spelling was received, sent or paid as fee."""
    return ledger_reports.currency_activity(read_ledger(spark, base_dir))


def fee_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fees per fee currency and month."""
    return ledger_reports.fee_totals(read_ledger(spark, base_dir))


def transaction_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly activity per normalized transaction type."""
    return ledger_reports.transaction_type_summary(read_ledger(spark, base_dir))


def approx_distinct_tickers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct currencies traded per ledger day."""
    return ledger_reports.approx_distinct_tickers_daily(read_ledger(spark, base_dir))


def ledger_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows breaking the stored table's key, NULL or length rules."""
    return constraints.ledger_violations(read_ledger(spark, base_dir))


def ledger_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows fit to store; the others are written to a quarantine table with a reason."""
    good, bad = constraints.split_ledger(read_ledger(spark, base_dir))
    store = run_store(spark, base_dir, "ledger_load")
    store.replace("ledger_quarantine", bad)
    return good


def stored_table_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, NULL and length violations of the mapping, history and snapshot tables."""
    return constraints.stored_table_violations(
        read_user_coins(spark, base_dir), read_price_history(spark, base_dir), read_market_snapshot(spark, base_dir)
    )


def ledger_duplicate_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows that look like one trade imported twice: same columns, at most an hour apart."""
    return ledger_reports.repeated_trades(read_ledger(spark, base_dir), REPEAT_WINDOW_SECONDS)


def history_backfill_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mapped ticker, the past spine days a chart refetch would price."""
    positions = holdings.daily_holdings(read_ledger(spark, base_dir), SPINE_END, SPINE_DAYS)
    first_day = (SPINE_END - dt.timedelta(days=SPINE_DAYS - 1)).date()
    history = read_price_history(spark, base_dir).where(
        (F.col("date") >= F.lit(first_day)) & (F.col("date") < F.lit(TODAY))
    )
    return pricing.history_gaps(positions, history, read_user_coins(spark, base_dir), TODAY)
