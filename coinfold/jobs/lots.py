"""Jobs over oldest-first lot matching, and the per-currency summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coinfold.jobs.common import SPINE_END
from coinfold.jobs.valuation import LIVE_PRICES_SQL
from coinfold.operators import lots, pricing
from coinfold.sources.tables import read_ledger, read_market_snapshot

HARVEST_AS_OF = SPINE_END

# Lots and sales on the cumulative-quantity axis, and their overlaps, as plain SQL.
FIFO_ROWS_SQL = """
events AS (
    SELECT received_currency AS currency, date, 0 AS kind, received_quantity AS qty,
           received_cost_basis AS basis, CAST(NULL AS DECIMAL(38,18)) AS realized
    FROM ledger WHERE received_currency IS NOT NULL AND received_quantity > 0
    UNION ALL
    SELECT sent_currency, date, 1, sent_quantity, sent_cost_basis, realized_return
    FROM ledger WHERE sent_currency IS NOT NULL AND sent_quantity > 0
),
running AS (
    SELECT *,
        sum(CASE WHEN kind = 0 THEN qty ELSE 0 END) OVER w AS cum_r,
        sum(CASE WHEN kind = 1 THEN qty ELSE 0 END) OVER w AS cum_s
    FROM events
    WINDOW w AS (PARTITION BY currency ORDER BY date, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
excess AS (
    SELECT *,
        greatest(0, max(cum_s - cum_r) OVER w) AS d,
        greatest(0, coalesce(max(cum_s - cum_r) OVER wp, 0)) AS d_prev
    FROM running
    WINDOW w AS (PARTITION BY currency ORDER BY date, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wp AS (PARTITION BY currency ORDER BY date, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lot_spans AS (SELECT currency, date, qty, basis, cum_r - qty AS s0, cum_r AS e0 FROM excess WHERE kind = 0),
sale_spans AS (
    SELECT currency, date, qty, basis, realized, cum_s - qty - d_prev AS s0, cum_s - d AS e0
    FROM excess WHERE kind = 1
),
matches AS (
    SELECT l.currency, CAST(least(l.e0, s.e0) - greatest(l.s0, s.s0) AS DECIMAL(38,18)) AS quantity,
           l.date AS date_acquired, s.date AS date_sold,
           l.qty AS lot_qty, l.basis AS lot_basis, s.qty AS sale_qty, s.basis AS sale_basis, s.realized
    FROM lot_spans l JOIN sale_spans s ON s.currency = l.currency AND l.s0 < s.e0 AND s.s0 < l.e0
),
disposals AS (
    SELECT currency, quantity, date_acquired, date_sold,
        CAST(sale_basis + realized AS DOUBLE) * CAST(quantity AS DOUBLE) / CAST(sale_qty AS DOUBLE) AS proceeds,
        CAST(lot_basis AS DOUBLE) * CAST(quantity AS DOUBLE) / CAST(lot_qty AS DOUBLE) AS cost_basis,
        CASE WHEN date_sold > date_acquired + INTERVAL 12 MONTH THEN 'long' ELSE 'short' END AS term
    FROM matches
),
open AS (
    SELECT l.date, l.currency, CAST(l.basis AS DOUBLE) / CAST(l.qty AS DOUBLE) AS price,
           CAST(l.e0 - greatest(l.s0, coalesce(m.matched, 0)) AS DECIMAL(38,18)) AS quantity
    FROM lot_spans l LEFT JOIN (SELECT currency, max(e0) AS matched FROM sale_spans GROUP BY currency) m
      ON m.currency = l.currency
)"""

LOT_DISPOSALS_SQL = f"""
WITH {FIFO_ROWS_SQL}
SELECT currency, quantity, date_acquired, date_sold, proceeds, cost_basis, proceeds - cost_basis AS return, term
FROM disposals
"""

OPEN_LOTS_SQL = f"""
WITH {FIFO_ROWS_SQL}
SELECT date, currency, price, quantity, CAST(quantity AS DOUBLE) * price AS cost_basis
FROM open WHERE quantity > 0
"""

REALIZED_GAINS_BY_YEAR_SQL = f"""
WITH {FIFO_ROWS_SQL}
SELECT CAST(year(date_sold) AS INTEGER) AS year, term, count(*) AS disposals,
       sum(proceeds) AS proceeds, sum(cost_basis) AS cost_basis, sum(proceeds - cost_basis) AS return
FROM disposals GROUP BY 1, 2
"""

LOSS_HARVESTING_SQL = f"""
WITH {FIFO_ROWS_SQL},
live AS ({LIVE_PRICES_SQL}),
priced AS (
    SELECT o.quantity, o.currency, o.date, CAST(o.quantity AS DOUBLE) * o.price AS cost_basis,
           CAST(o.quantity AS DOUBLE) * l.price AS proceeds
    FROM open o JOIN live l ON l.symbol = lower(o.currency)
    WHERE o.quantity > 0 AND l.price > 0
)
SELECT quantity AS quantity_sold, currency, date AS date_acquired,
       TIMESTAMP '2025-01-01 12:00:00' AS date_sold, proceeds, cost_basis, cost_basis - proceeds AS loss
FROM priced WHERE cost_basis - proceeds > 0
"""

UNREALIZED_BY_TERM_SQL = f"""
WITH {FIFO_ROWS_SQL},
live AS ({LIVE_PRICES_SQL})
SELECT o.currency,
       CASE WHEN TIMESTAMP '2025-01-01 12:00:00' > o.date + INTERVAL 12 MONTH THEN 'long' ELSE 'short' END AS term,
       count(*) AS lots, CAST(sum(o.quantity) AS DECIMAL(38,18)) AS quantity,
       sum(CAST(o.quantity AS DOUBLE) * o.price) AS cost_basis,
       sum(CAST(o.quantity AS DOUBLE) * l.price) AS value,
       sum(CAST(o.quantity AS DOUBLE) * l.price) - sum(CAST(o.quantity AS DOUBLE) * o.price) AS unrealized
FROM open o JOIN live l ON l.symbol = lower(o.currency)
WHERE o.quantity > 0 AND l.price > 0
GROUP BY 1, 2
"""

UNMATCHED_SALES_SQL = f"""
WITH {FIFO_ROWS_SQL}
SELECT currency, date AS date_sold, qty AS quantity, CAST(e0 - s0 AS DECIMAL(38,18)) AS matched_quantity,
       CAST(qty - (e0 - s0) AS DECIMAL(38,18)) AS unmatched_quantity,
       CAST(basis + realized AS DOUBLE) * CAST(qty - (e0 - s0) AS DOUBLE) / CAST(qty AS DOUBLE) AS proceeds
FROM sale_spans WHERE qty > e0 - s0 AND lower(currency) <> 'usd'
"""

COIN_SUMMARY_SQL = f"""
WITH legs AS (
    SELECT received_currency AS coin, coalesce(received_quantity, 0) AS qb, coalesce(received_cost_basis, 0) AS cb,
           0 AS qs, 0 AS cs, 0 AS rr
    FROM ledger WHERE received_currency IS NOT NULL
    UNION ALL
    SELECT sent_currency, 0, 0, coalesce(sent_quantity, 0), coalesce(sent_cost_basis, 0), coalesce(realized_return, 0)
    FROM ledger WHERE sent_currency IS NOT NULL
),
totals AS (
    SELECT coin,
        CAST(sum(qb) AS DECIMAL(38,18)) AS quantity_bought, CAST(sum(qs) AS DECIMAL(38,18)) AS quantity_sold,
        CAST(sum(cb) AS DECIMAL(38,18)) AS cost_basis_bought, CAST(sum(cs) AS DECIMAL(38,18)) AS cost_basis_sold,
        CAST(sum(rr) AS DECIMAL(38,18)) AS realized_return
    FROM legs GROUP BY coin
),
live AS ({LIVE_PRICES_SQL})
SELECT t.coin, t.quantity_bought, t.quantity_sold,
       CAST(t.quantity_bought - t.quantity_sold AS DECIMAL(38,18)) AS current_quantity,
       t.cost_basis_bought, t.cost_basis_sold,
       CAST(t.cost_basis_bought - t.cost_basis_sold AS DECIMAL(38,18)) AS current_cost_basis,
       t.realized_return, l.price,
       l.price * CAST(t.quantity_bought - t.quantity_sold AS DOUBLE) AS value,
       l.price * CAST(t.quantity_bought - t.quantity_sold AS DOUBLE)
         - CAST(t.cost_basis_bought - t.cost_basis_sold AS DOUBLE) AS unrealized_return
FROM totals t LEFT JOIN live l ON l.symbol = lower(t.coin)
"""


def lot_disposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale matched to earlier receipts of its currency, oldest first."""
    return lots.lot_disposals(read_ledger(spark, base_dir))


def open_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each receipt lot after all sales."""
    return lots.open_lots(read_ledger(spark, base_dir))


def realized_gains_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realized gains per year of sale and holding term."""
    return lots.realized_gains_by_year(lots.lot_disposals(read_ledger(spark, base_dir)))


def loss_harvesting(spark: SparkSession, base_dir: str, as_of: dt.datetime = HARVEST_AS_OF) -> DataFrame:
    """Open lots that would realize a loss if sold now at the live price."""
    live = pricing.live_prices(read_market_snapshot(spark, base_dir))
    return lots.loss_harvesting(lots.open_lots(read_ledger(spark, base_dir)), live, as_of)


def unrealized_by_term(spark: SparkSession, base_dir: str, as_of: dt.datetime = HARVEST_AS_OF) -> DataFrame:
    """Unrealized gain of open lots at the live price, split by holding term."""
    live = pricing.live_prices(read_market_snapshot(spark, base_dir))
    return lots.unrealized_by_term(lots.open_lots(read_ledger(spark, base_dir)), live, as_of)


def unmatched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that the ledger holds no earlier receipt for."""
    return lots.unmatched_sales(read_ledger(spark, base_dir))


def coin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger currency: bought, sold, current, realized, live price, value and unrealized return."""
    live = pricing.live_prices(read_market_snapshot(spark, base_dir))
    return lots.coin_summary(read_ledger(spark, base_dir), live)
