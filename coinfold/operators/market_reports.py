"""Reports over the stored market snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, name: str, *order) -> DataFrame:
    # Only used on top-k outputs, so the unpartitioned window sees at most k rows.
    return rows.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def market_movers(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest 24-hour gainers and losers: ``(direction, rank, id, symbol, change)``."""
    # An absent measure is stored as 0, so a NULL ranks as 0.
    change = F.coalesce(F.col("price_change_percentage_24h"), F.lit(0.0))
    base = snapshot.select("id", "symbol", change.alias("change"))
    gainers = _numbered(base.orderBy(F.desc("change"), F.asc("id")).limit(k), "rank", F.desc("change"), F.asc("id"))
    losers = _numbered(base.orderBy(F.asc("change"), F.asc("id")).limit(k), "rank", F.asc("change"), F.asc("id"))
    cols = ["direction", "rank", "id", "symbol", "change"]
    return (
        gainers.withColumn("direction", F.lit("gainer"))
        .select(*cols)
        .unionByName(losers.withColumn("direction", F.lit("loser")).select(*cols))
    )


def market_dominance(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """Share of total market cap held by each of the ``k`` largest coins."""
    # A scalar subquery: computed once and used as a constant, no join.
    total = snapshot.agg(F.sum("market_cap")).scalar()
    top = _numbered(
        snapshot.orderBy(F.desc("market_cap"), F.asc("id")).limit(k).select("id", "symbol", "market_cap"),
        "position",
        F.desc("market_cap"),
        F.asc("id"),
    )
    return top.select(
        "position",
        "id",
        "symbol",
        "market_cap",
        F.when(total != 0, F.col("market_cap") / total).alias("share"),
    )


def stale_snapshot_rows(snapshot: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Rows whose ``last_updated`` is NULL or more than ``max_age_seconds`` before the newest."""
    latest = snapshot.agg(F.max("last_updated")).scalar()
    micros = F.unix_micros(latest) - F.unix_micros("last_updated")
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        snapshot.select("id", "symbol", "last_updated")
        .where(F.col("last_updated").isNull() | (micros > F.lit(max_age_seconds * 1_000_000)))
        .select("id", "symbol", "last_updated", age.alias("age_seconds"))
    )


def snapshot_history_divergence(live: DataFrame, stored: DataFrame, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Symbols whose live price and last stored price differ by more than the given ratios."""
    joined = live.select("symbol", F.col("price").alias("live_price")).join(
        stored.select("symbol", F.col("price").alias("stored_price"), F.col("date").alias("stored_date")), "symbol"
    )
    ratio = F.col("live_price") / F.col("stored_price")
    return (
        joined.where((F.col("live_price") > 0) & (F.col("stored_price") > 0))
        .select("symbol", "live_price", "stored_price", "stored_date", ratio.alias("ratio"))
        .where((F.col("ratio") > high) | (F.col("ratio") < low))
    )
