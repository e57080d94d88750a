"""Resolving ledger tickers to coin ids, for all tickers at once.

Only received currencies are resolved, lower-cased but not trimmed. Per
ticker, in order: a stored mapping wins (even with a NULL id or an id that
has left the catalog) -> ``cached``; else exactly one catalog coin with that
exact symbol -> ``unique``; else, among several, the user's override if it
names one of them -> ``override``, otherwise ``ambiguous``; no match ->
``unknown``. Catalog symbols are compared exactly, not lower-cased.

Everything is joins and aggregates over the ticker set, which replaces a
lookup loop with a terminal prompt for ambiguous tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.operators.scan import block_count, ordinal_within
from coinfold.schemas import AMOUNT


def ledger_symbols(ledger: DataFrame) -> DataFrame:
    """Distinct lower-cased received currencies: ``(symbol)``."""
    return (
        ledger.where(F.col("received_currency").isNotNull())
        .select(F.lower("received_currency").alias("symbol"))
        .distinct()
    )


def catalog_match_counts(catalog: DataFrame) -> DataFrame:
    """Per exact catalog symbol: ``(symbol, matches, only_id)``; ``only_id`` is meaningful when matches is 1."""
    return catalog.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("id").alias("only_id"),
    )


def symbol_match_counts(symbols: DataFrame, mappings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmapped tickers with their number of exact catalog matches and kind none/one/many."""
    unmapped = symbols.join(mappings.select("symbol"), "symbol", "left_anti")
    counted = unmapped.join(catalog_match_counts(catalog), "symbol", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return counted.select(
        "symbol",
        matches.alias("matches"),
        F.when(matches == 0, "none").when(matches == 1, "one").otherwise("many").alias("kind"),
    )


def resolve_symbols(
    symbols: DataFrame, mappings: DataFrame, catalog: DataFrame, overrides: DataFrame
) -> DataFrame:
    """``(symbol, id, status)`` for every ticker."""
    stored = mappings.select("symbol", F.col("id").alias("stored_id"), F.lit(True).alias("is_stored"))
    valid_picks = overrides.join(catalog.select("symbol", "id"), ["symbol", "id"], "left_semi").select(
        "symbol", F.col("id").alias("pick_id")
    )
    joined = (
        symbols.join(stored, "symbol", "left")
        .join(catalog_match_counts(catalog), "symbol", "left")
        .join(valid_picks, "symbol", "left")
    )
    matches = F.coalesce(F.col("matches"), F.lit(0))
    status = (
        F.when(F.col("is_stored").isNotNull(), "cached")
        .when(matches == 1, "unique")
        .when((matches > 1) & F.col("pick_id").isNotNull(), "override")
        .when(matches > 1, "ambiguous")
        .otherwise("unknown")
    )
    coin_id = (
        F.when(F.col("is_stored").isNotNull(), F.col("stored_id"))
        .when(matches == 1, F.col("only_id"))
        .when(matches > 1, F.col("pick_id"))
    )
    return joined.select("symbol", coin_id.alias("id"), status.alias("status"))


def ambiguous_candidates(
    symbols: DataFrame, mappings: DataFrame, catalog: DataFrame, rows_per_block: int | None = None
) -> DataFrame:
    """Catalog coins sharing an unmapped ticker, numbered 1.. by id for the user to pick from.

    The numbering is a running count per symbol, spread over blocks so that a
    symbol shared by a large part of the catalog is not numbered in one task.
    """
    unmapped = symbols.join(mappings.select("symbol"), "symbol", "left_anti")
    shared = catalog_match_counts(catalog).where(F.col("matches") >= 2).select("symbol")
    candidates = catalog.join(shared, "symbol").join(unmapped, "symbol", "left_semi").select("symbol", "id", "name")
    numbered = ordinal_within(candidates, "symbol", ["id"], "choice", block_count(candidates, rows_per_block))
    return numbered.select("symbol", F.col("choice").cast("int").alias("choice"), "id", "name")


def tracked_ids(resolution: DataFrame) -> DataFrame:
    """Distinct non-NULL resolved ids: ``(id)``."""
    return resolution.where(F.col("id").isNotNull()).select("id").distinct()


def new_mappings(resolution: DataFrame) -> DataFrame:
    """Newly resolved tickers to store: status ``unique`` or ``override``."""
    return resolution.where(F.col("status").isin("unique", "override")).select("symbol", "id")


def override_violations(overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overrides whose coin is not among the catalog coins with that exact symbol."""
    broken = overrides.join(catalog.select("symbol", "id"), ["symbol", "id"], "left_anti")
    return broken.join(catalog_match_counts(catalog), "symbol", "left").select(
        "symbol", "id", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("candidates")
    )


def catalog_symbol_collisions(catalog: DataFrame) -> DataFrame:
    """Exact catalog symbols carried by two or more coins: ``(symbol, coins, first_id)``."""
    return (
        catalog_match_counts(catalog)
        .where(F.col("matches") >= 2)
        .select("symbol", F.col("matches").alias("coins"), F.col("only_id").alias("first_id"))
    )


def unresolved_ticker_activity(ledger: DataFrame, resolution: DataFrame) -> DataFrame:
    """Ledger activity on received tickers that resolve to no coin.

    The ledger is summed per lower-cased ticker first (partial aggregation
    absorbs heavily traded tickers), then joined to the unresolved set.
    """
    activity = (
        ledger.where(F.col("received_currency").isNotNull())
        .groupBy(F.lower("received_currency").alias("symbol"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("received_cost_basis").cast(AMOUNT).alias("received_cost_basis"),
        )
    )
    unresolved = resolution.where(F.col("id").isNull()).select("symbol", "status")
    return unresolved.join(activity, "symbol", "left").select(
        "symbol",
        "status",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "received_cost_basis",
    )
