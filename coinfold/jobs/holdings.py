"""Jobs over ledger holdings, before pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinfold.jobs.common import CUTOFF_LIST, PAST_CUTOFF, SPINE_DAYS, SPINE_END
from coinfold.operators import holdings
from coinfold.sources.tables import read_ledger

# Signed ledger legs in DuckDB: received adds, sent subtracts, NULL amounts add 0.
LEDGER_LEGS_SQL = """
legs AS (
    SELECT date, received_currency AS coin,
           coalesce(received_quantity, 0) AS q, coalesce(received_cost_basis, 0) AS b
    FROM ledger WHERE received_currency IS NOT NULL
    UNION ALL
    SELECT date, sent_currency AS coin,
           -coalesce(sent_quantity, 0) AS q, -coalesce(sent_cost_basis, 0) AS b
    FROM ledger WHERE sent_currency IS NOT NULL
)"""

# The 365 daily cutoffs ending 2025-01-01 12:00:00.
DAILY_CUTOFFS_SQL = """
cutoffs AS (
    SELECT TIMESTAMP '2025-01-01 12:00:00' - to_days(CAST(364 - i AS INTEGER)) AS cutoff
    FROM range(365) AS t(i)
)"""

# Open positions at every daily cutoff, as a plain range join of cutoffs and legs.
DAILY_POSITIONS_SQL = f"""
{DAILY_CUTOFFS_SQL},
{LEDGER_LEGS_SQL},
positions AS (
    SELECT CAST(c.cutoff AS DATE) AS date, l.coin,
           CAST(sum(l.q) AS DECIMAL(38,18)) AS quantity,
           CAST(sum(l.b) AS DECIMAL(38,18)) AS cost_basis
    FROM cutoffs c JOIN legs l ON l.date <= c.cutoff
    GROUP BY 1, 2
    HAVING sum(l.q) > 0 AND sum(l.b) > 1
)"""

RECEIVED_TOTALS_SQL = """
SELECT received_currency AS symbol,
       CAST(sum(received_quantity) AS DECIMAL(38,18)) AS quantity,
       CAST(sum(received_cost_basis) AS DECIMAL(38,18)) AS cost_basis
FROM ledger
WHERE date <= TIMESTAMP '2024-06-30 12:00:00' AND received_currency IS NOT NULL
GROUP BY 1
"""

SENT_TOTALS_SQL = """
SELECT sent_currency AS symbol,
       CAST(sum(sent_quantity) AS DECIMAL(38,18)) AS quantity,
       CAST(sum(sent_cost_basis) AS DECIMAL(38,18)) AS cost_basis
FROM ledger
WHERE date <= TIMESTAMP '2024-06-30 12:00:00' AND sent_currency IS NOT NULL
GROUP BY 1
"""

HOLDINGS_AS_OF_SQL = f"""
WITH {LEDGER_LEGS_SQL}
SELECT coin, CAST(sum(q) AS DECIMAL(38,18)) AS quantity, CAST(sum(b) AS DECIMAL(38,18)) AS cost_basis
FROM legs WHERE date <= TIMESTAMP '2024-06-30 12:00:00'
GROUP BY coin
HAVING sum(q) > 0 AND sum(b) > 1
"""

DAILY_HOLDINGS_SQL = f"""
WITH {DAILY_POSITIONS_SQL}
SELECT date, coin, quantity, cost_basis FROM positions
"""

HOLDINGS_AT_CUTOFFS_SQL = f"""
WITH cutoffs AS (
    SELECT * FROM (VALUES
        (TIMESTAMP '2024-03-31 23:59:59', 0),
        (TIMESTAMP '2024-06-30 18:00:00', 1),
        (TIMESTAMP '2024-06-30 09:00:00', 2),
        (TIMESTAMP '2024-12-31 00:00:00', 3)) AS c(cutoff, list_position)
),
{LEDGER_LEGS_SQL},
open_at AS (
    SELECT c.cutoff, c.list_position, l.coin,
           CAST(sum(l.q) AS DECIMAL(38,18)) AS quantity,
           CAST(sum(l.b) AS DECIMAL(38,18)) AS cost_basis
    FROM cutoffs c JOIN legs l ON l.date <= c.cutoff
    GROUP BY 1, 2, 3
    HAVING sum(l.q) > 0 AND sum(l.b) > 1
),
ranked AS (
    SELECT CAST(cutoff AS DATE) AS date, coin, quantity, cost_basis,
           row_number() OVER (PARTITION BY CAST(cutoff AS DATE), coin ORDER BY list_position DESC) AS rn
    FROM open_at
)
SELECT date, coin, quantity, cost_basis FROM ranked WHERE rn = 1
"""


def received_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received quantity and basis per received currency up to the mid-year cutoff."""
    return holdings.received_totals(read_ledger(spark, base_dir), PAST_CUTOFF)


def sent_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sent quantity and basis per sent currency up to the mid-year cutoff."""
    return holdings.sent_totals(read_ledger(spark, base_dir), PAST_CUTOFF)


def holdings_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions at the mid-year cutoff instant."""
    return holdings.holdings_as_of(read_ledger(spark, base_dir), PAST_CUTOFF)


def daily_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions at each of the 365 daily cutoffs, from one ledger pass."""
    return holdings.daily_holdings(read_ledger(spark, base_dir), SPINE_END, SPINE_DAYS)


def holdings_at_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open positions at an irregular list of cutoffs; the later cutoff in the list wins a shared day."""
    return holdings.holdings_at_cutoffs(read_ledger(spark, base_dir), CUTOFF_LIST)
