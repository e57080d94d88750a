"""Jobs that measure the portfolio's return and risk, and check its amounts against market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinfold.jobs.common import SPINE_DAYS, SPINE_END, TODAY, run_store
from coinfold.jobs.holdings import DAILY_POSITIONS_SQL, daily_holdings
from coinfold.jobs.ingest import CATALOG_ENTRIES_SQL, CHART_POINTS_SQL
from coinfold.jobs.refresh import HISTORY_UPSERT_ROWS_SQL
from coinfold.jobs.resolution import catalog
from coinfold.jobs.valuation import PORTFOLIO_ROWS_SQL, PRICE_TABLE_SQL, TODAY_ROWS_SQL, portfolio_today, price_table
from coinfold.operators import audit, performance
from coinfold.plans import restatement
from coinfold.sources.tables import read_ledger, read_market_snapshot, read_price_history, read_table, read_user_coins

# Percentage of worst days behind each confidence.
TAILS = {0.95: 5, 0.99: 1}

TIME_WEIGHTED_RETURN_SQL = f"""
WITH {DAILY_POSITIONS_SQL},
prices AS (
    SELECT symbol, date, price FROM price_history WHERE date <> DATE '2025-01-01'
    UNION ALL
    SELECT u.symbol, DATE '2025-01-01', m.current_price FROM user_coins u JOIN market_snapshot m ON m.id = u.id
),
usable AS (SELECT * FROM prices WHERE price > 0 AND isfinite(price)),
days AS (
    SELECT n.date, count(*) AS positions,
           sum(CAST(p.quantity AS DOUBLE) * o.price) AS start_value, sum(CAST(p.quantity AS DOUBLE) * n.price) AS end_value
    FROM positions p
    JOIN usable o ON o.symbol = lower(p.coin) AND o.date = p.date
    JOIN usable n ON n.symbol = lower(p.coin) AND n.date = p.date + 1
    GROUP BY n.date
)
SELECT date, positions, start_value, end_value, end_value / start_value - 1 AS return,
       product(end_value / start_value) OVER (ORDER BY date) AS growth
FROM days
"""

PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH {TODAY_ROWS_SQL},
results AS (
    SELECT n.date, sum(t.value * (n.price / o.price - 1)) AS result
    FROM today t
    JOIN price_history n ON n.symbol = lower(t.coin)
    JOIN price_history o ON o.symbol = n.symbol AND o.date = n.date - 1
    WHERE t.value > 0 AND isfinite(t.value) AND isfinite(n.price) AND isfinite(o.price) AND o.price > 0
    GROUP BY n.date
),
ranked AS (SELECT result, row_number() OVER (ORDER BY result) AS place, count(*) OVER () AS scenarios FROM results)
SELECT confidence, max(scenarios) AS scenarios, 0 - max(result) AS value_at_risk, 0 - avg(result) AS expected_shortfall
FROM ranked, (VALUES (CAST(0.95 AS DOUBLE), 5), (CAST(0.99 AS DOUBLE), 1)) AS levels(confidence, tail)
WHERE place <= (scenarios * tail + 99) // 100
GROUP BY confidence
"""


VALUATION_RESTATEMENT_SQL = f"""
WITH {PORTFOLIO_ROWS_SQL},
{HISTORY_UPSERT_ROWS_SQL},
new_prices AS (
    SELECT symbol, date, price FROM upserted WHERE date <> DATE '2025-01-01'
    UNION ALL
    SELECT symbol, date, price FROM prices WHERE date = DATE '2025-01-01'
),
old AS (SELECT date, coin, price, value FROM valued WHERE value > 0),
new AS (
    SELECT p.date, p.coin, n.price, n.price * CAST(p.quantity AS DOUBLE) AS value
    FROM positions p JOIN new_prices n ON n.symbol = lower(p.coin) AND n.date = p.date
    WHERE n.price * CAST(p.quantity AS DOUBLE) > 0
)
SELECT date, sum(old.value) AS old_value, sum(new.value) AS new_value,
       count(*) FILTER (old.value IS NULL) AS added, count(*) FILTER (new.value IS NULL) AS dropped,
       count(*) FILTER (old.price <> new.price) AS repriced
FROM old FULL JOIN new USING (date, coin) GROUP BY date
"""

LEDGER_PRICE_AUDIT_SQL = f"""
WITH prices AS ({PRICE_TABLE_SQL}),
legs AS (
    SELECT date, 'received' AS leg, received_currency AS currency, received_quantity AS quantity, received_cost_basis AS stated_value
    FROM ledger
    UNION ALL
    SELECT date, 'sent', sent_currency, sent_quantity, CAST(sent_cost_basis + realized_return AS DECIMAL(38,18)) FROM ledger
),
checked AS (
    SELECT l.*, CAST(l.quantity AS DOUBLE) * p.price AS market_value, CAST(stated_value AS DOUBLE) AS stated
    FROM legs l JOIN prices p ON p.symbol = lower(l.currency) AND p.date = CAST(l.date AS DATE)
    WHERE l.quantity > 0 AND lower(l.currency) <> 'usd' AND isfinite(p.price) AND p.price > 0
)
SELECT date, leg, currency, quantity, stated_value, market_value,
       CASE WHEN stated IS NULL THEN 'missing' WHEN stated > 2 * market_value THEN 'high' ELSE 'low' END AS finding
FROM checked
WHERE stated IS NULL OR stated > 2 * market_value OR (stated < market_value / 2 AND NOT (leg = 'received' AND stated_value = 0))
"""

TICKER_PRICE_FIT_SQL = f"""
WITH {CATALOG_ENTRIES_SQL},
{CHART_POINTS_SQL},
candidates AS (
    SELECT symbol, id, name FROM catalog
    WHERE symbol IN (SELECT symbol FROM catalog GROUP BY symbol HAVING count(*) > 1)
      AND symbol IN (SELECT lower(received_currency) FROM ledger WHERE received_currency IS NOT NULL)
),
points AS (
    SELECT coin_id, date, price FROM (SELECT *, row_number() OVER (
        PARTITION BY coin_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn FROM cpoints WHERE date IS NOT NULL)
    WHERE rn = 1
),
fits AS (
    SELECT c.id, greatest(t.paid, p.price) / least(t.paid, p.price) AS misfit
    FROM candidates c
    JOIN (SELECT lower(received_currency) AS symbol, CAST(date AS DATE) AS day,
                 CAST(received_cost_basis AS DOUBLE) / CAST(received_quantity AS DOUBLE) AS paid
          FROM ledger WHERE received_quantity > 0 AND received_cost_basis > 0) t ON t.symbol = c.symbol
    JOIN points p ON p.coin_id = c.id AND p.date = t.day
    WHERE p.price > 0
)
SELECT c.symbol, c.id, any_value(c.name) AS name, coalesce(bool_or(u.id = c.id), false) AS stored,
       count(f.misfit) AS trades, median(f.misfit) AS misfit
FROM candidates c LEFT JOIN user_coins u ON u.symbol = c.symbol LEFT JOIN fits f ON f.id = c.id
GROUP BY c.symbol, c.id
"""


def time_weighted_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and cumulative return over the spine, free of the effect of trades and deposits."""
    prices = performance.mapped_prices(
        read_price_history(spark, base_dir), read_market_snapshot(spark, base_dir), read_user_coins(spark, base_dir), TODAY)
    return performance.time_weighted_return(daily_holdings(spark, base_dir), prices)


def portfolio_value_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-day loss that today's portfolio should rarely exceed, from every stored day of price moves."""
    return performance.value_at_risk(portfolio_today(spark, base_dir), read_price_history(spark, base_dir), TAILS)


def money_weighted_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly return on the money put into each holding, and into all of them together."""
    return performance.money_weighted_return(portfolio_today(spark, base_dir), read_ledger(spark, base_dir), SPINE_END)


def valuation_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each past day's portfolio value moves when newly landed charts enter the stored history."""
    return restatement.restate(
        run_store(spark, base_dir, "valuation_restatement"),
        read_ledger(spark, base_dir),
        read_table(spark, base_dir, "chart_responses"),
        SPINE_END,
        SPINE_DAYS,
        TODAY,
    )


def ledger_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger amounts whose stated value is missing or far from that day's market price."""
    return audit.ledger_price_audit(read_ledger(spark, base_dir), price_table(spark, base_dir))


def ticker_price_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For tickers that several coins share, how well each coin's prices fit what was paid."""
    return audit.ticker_price_fit(
        read_ledger(spark, base_dir), catalog(spark, base_dir), read_table(spark, base_dir, "chart_responses"), read_user_coins(spark, base_dir))
