"""Jobs that resolve ledger tickers to coin ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinfold.jobs.common import run_store
from coinfold.jobs.ingest import CATALOG_ENTRIES_SQL
from coinfold.operators import ingest, resolution
from coinfold.schemas import SYMBOL_TO_ID
from coinfold.sources.tables import read_ledger, read_overrides, read_table, read_user_coins

LEDGER_SYMBOLS_SQL = """
SELECT DISTINCT lower(received_currency) AS symbol FROM ledger WHERE received_currency IS NOT NULL
"""

# Resolution of every received ticker: stored mapping, unique match, valid override, else none.
RESOLUTION_ROWS_SQL = f"""
{CATALOG_ENTRIES_SQL},
symbols AS ({LEDGER_SYMBOLS_SQL}),
counts AS (SELECT symbol, count(*) AS matches, min(id) AS only_id FROM catalog GROUP BY symbol),
picks AS (SELECT o.symbol, o.id FROM overrides o JOIN catalog c ON c.symbol = o.symbol AND c.id = o.id),
resolution AS (
    SELECT s.symbol,
        CASE WHEN u.symbol IS NOT NULL THEN u.id
             WHEN coalesce(n.matches, 0) = 1 THEN n.only_id
             WHEN coalesce(n.matches, 0) > 1 THEN p.id END AS id,
        CASE WHEN u.symbol IS NOT NULL THEN 'cached'
             WHEN coalesce(n.matches, 0) = 1 THEN 'unique'
             WHEN coalesce(n.matches, 0) > 1 AND p.id IS NOT NULL THEN 'override'
             WHEN coalesce(n.matches, 0) > 1 THEN 'ambiguous'
             ELSE 'unknown' END AS status
    FROM symbols s
    LEFT JOIN user_coins u ON u.symbol = s.symbol
    LEFT JOIN counts n ON n.symbol = s.symbol
    LEFT JOIN picks p ON p.symbol = s.symbol
)"""

TICKER_RESOLUTION_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT symbol, id, status FROM resolution
"""

TRACKED_COINS_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT DISTINCT id FROM resolution WHERE id IS NOT NULL
"""

USER_COINS_UPDATE_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT symbol, id FROM user_coins
UNION ALL
SELECT symbol, id FROM resolution
WHERE status IN ('unique', 'override') AND symbol NOT IN (SELECT symbol FROM user_coins)
"""

SYMBOL_MATCH_COUNTS_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT s.symbol, CAST(coalesce(n.matches, 0) AS BIGINT) AS matches,
       CASE WHEN coalesce(n.matches, 0) = 0 THEN 'none' WHEN n.matches = 1 THEN 'one' ELSE 'many' END AS kind
FROM symbols s LEFT JOIN counts n ON n.symbol = s.symbol
WHERE s.symbol NOT IN (SELECT symbol FROM user_coins)
"""

AMBIGUOUS_CANDIDATES_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT c.symbol, CAST(row_number() OVER (PARTITION BY c.symbol ORDER BY c.id) AS INTEGER) AS choice, c.id, c.name
FROM catalog c JOIN counts n ON n.symbol = c.symbol
WHERE n.matches >= 2
  AND c.symbol IN (SELECT symbol FROM symbols)
  AND c.symbol NOT IN (SELECT symbol FROM user_coins)
"""

OVERRIDE_VIOLATIONS_SQL = f"""
WITH {CATALOG_ENTRIES_SQL},
counts AS (SELECT symbol, count(*) AS matches FROM catalog GROUP BY symbol)
SELECT o.symbol, o.id, CAST(coalesce(n.matches, 0) AS BIGINT) AS candidates
FROM overrides o LEFT JOIN counts n ON n.symbol = o.symbol
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.symbol = o.symbol AND c.id = o.id)
"""

CATALOG_SYMBOL_COLLISIONS_SQL = f"""
WITH {CATALOG_ENTRIES_SQL}
SELECT symbol, count(*) AS coins, min(id) AS first_id FROM catalog GROUP BY symbol HAVING count(*) >= 2
"""

UNRESOLVED_TICKER_ACTIVITY_SQL = f"""
WITH {RESOLUTION_ROWS_SQL}
SELECT r.symbol, r.status, count(l.date) AS rows,
       CAST(sum(l.received_cost_basis) AS DECIMAL(38,18)) AS received_cost_basis
FROM resolution r LEFT JOIN ledger l ON lower(l.received_currency) = r.symbol
WHERE r.id IS NULL
GROUP BY r.symbol, r.status
"""


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coin catalog of the landed pages; reports only read, so nothing is stored."""
    return ingest.catalog_from_responses(read_table(spark, base_dir, "catalog_responses"))


def resolve_ledger_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution of every received ledger ticker against the stored mappings and the loaded catalog."""
    return resolution.resolve_symbols(
        resolution.ledger_symbols(read_ledger(spark, base_dir)),
        read_user_coins(spark, base_dir),
        catalog(spark, base_dir),
        read_overrides(spark, base_dir),
    )


def ledger_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower-cased tickers the ledger has received."""
    return resolution.ledger_symbols(read_ledger(spark, base_dir))


def ticker_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every received ticker resolved to a coin id with its status."""
    return resolve_ledger_tickers(spark, base_dir)


def tracked_coins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin ids the portfolio tracks."""
    return resolution.tracked_ids(resolve_ledger_tickers(spark, base_dir))


def user_coins_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapping table after inserting newly resolved tickers; stored rows never change."""
    store = run_store(spark, base_dir, "user_coins_update")
    store.insert_missing("user_coins", resolution.new_mappings(resolve_ledger_tickers(spark, base_dir)), ["symbol"], SYMBOL_TO_ID)
    return store.read("user_coins", SYMBOL_TO_ID)


def symbol_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For unmapped tickers, how many catalog coins carry exactly that symbol."""
    return resolution.symbol_match_counts(
        resolution.ledger_symbols(read_ledger(spark, base_dir)),
        read_user_coins(spark, base_dir),
        catalog(spark, base_dir),
    )


def ambiguous_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered catalog coins for each unmapped ticker several coins share."""
    return resolution.ambiguous_candidates(
        resolution.ledger_symbols(read_ledger(spark, base_dir)),
        read_user_coins(spark, base_dir),
        catalog(spark, base_dir),
    )


def override_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """User overrides that cannot apply."""
    return resolution.override_violations(read_overrides(spark, base_dir), catalog(spark, base_dir))


def catalog_symbol_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog symbols carried by more than one coin."""
    return resolution.catalog_symbol_collisions(catalog(spark, base_dir))


def unresolved_ticker_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger activity on received tickers that resolve to no coin."""
    return resolution.unresolved_ticker_activity(read_ledger(spark, base_dir), resolve_ledger_tickers(spark, base_dir))
