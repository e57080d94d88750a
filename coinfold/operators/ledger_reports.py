"""Activity reports over the ledger: per currency, per fee currency and month, per type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.functions.timeutil import month_start, ntz_epoch_micros
from coinfold.schemas import AMOUNT


def _currency_legs(ledger: DataFrame) -> DataFrame:
    """One row per (ledger row, leg kind) with a non-NULL currency: ``(date, currency, kind)``."""
    legs = F.array(
        F.struct(F.col("received_currency").alias("currency"), F.lit("received").alias("kind")),
        F.struct(F.col("sent_currency").alias("currency"), F.lit("sent").alias("kind")),
        F.struct(F.col("fee_currency").alias("currency"), F.lit("fee").alias("kind")),
    )
    return ledger.select("date", F.inline(legs)).where(F.col("currency").isNotNull())


def currency_activity(ledger: DataFrame) -> DataFrame:
    """Per exact currency spelling: rows per leg kind and first and last date."""

    def counted(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind}_rows")

    return _currency_legs(ledger).groupBy("currency").agg(
        counted("received"),
        counted("sent"),
        counted("fee"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def fee_totals(ledger: DataFrame) -> DataFrame:
    """Fees per fee currency and calendar month, in units and USD cost basis."""
    return (
        ledger.where(F.col("fee_currency").isNotNull())
        .groupBy("fee_currency", month_start(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("fee_rows"),
            F.sum("fee_amount").cast(AMOUNT).alias("fee_amount"),
            F.sum("fee_cost_basis").cast(AMOUNT).alias("fee_cost_basis"),
        )
    )


def normalized_type(type_col: Column) -> Column:
    """Transaction type trimmed of white space and lower-cased; NULL or empty is ``unknown``."""
    cleaned = F.lower(F.regexp_replace(type_col, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def transaction_type_summary(ledger: DataFrame) -> DataFrame:
    """Monthly rows and cost bases per normalized transaction type."""
    return ledger.groupBy(
        normalized_type(F.col("type")).alias("type"), month_start(F.col("date")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("received_cost_basis").cast(AMOUNT).alias("received_cost_basis"),
        F.sum("sent_cost_basis").cast(AMOUNT).alias("sent_cost_basis"),
    )


def approx_distinct_tickers_daily(ledger: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per calendar day: exact row count and an estimate of distinct received or sent currencies.

    One HLL sketch per currency column and day, merged with ``hll_union``; the
    sketch counts small sets exactly and stays within about 2% beyond that.
    """
    per_day = ledger.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("received_currency", lg_config_k).alias("_r"),
        F.hll_sketch_agg("sent_currency", lg_config_k).alias("_s"),
    )
    return per_day.select(
        "day", "rows", F.hll_sketch_estimate(F.hll_union("_r", "_s", True)).alias("tickers")
    )


def repeated_trades(ledger: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Ledger rows equal to another row in every column but ``date``, at most ``window_seconds`` apart.

    Such rows are usually one trade imported twice. Columns compare NULL-safe.
    Rather than pairing rows, time is cut into buckets ``window_seconds``
    wide: two rows in one bucket are always close enough, and a row alone in
    its bucket can only be close to the latest row of the bucket before or the
    earliest of the bucket after. One aggregate per (columns, bucket), one
    re-keying of those summaries onto neighbouring buckets and one join back
    answer every row, so a trade repeated a million times costs no more than
    a million distinct trades and no pairs are ever formed.
    """
    width = window_seconds * 1_000_000
    key = [c for c in ledger.columns if c != "date"]
    # Exact integer floor division, also for instants before 1970.
    rows = ledger.withColumn("_t", ntz_epoch_micros(F.col("date"))).withColumn(
        "_b", F.expr(f"(_t - pmod(_t, {width})) div {width}")
    )
    per_bucket = rows.groupBy(*key, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_lo"), F.max("_t").alias("_hi")
    )
    # Each bucket summary informs its own bucket and its two neighbours.
    shifted = F.array(
        F.struct(F.col("_b").alias("_target"), F.col("_n").alias("_same"),
                 F.lit(None).cast("bigint").alias("_prev_hi"), F.lit(None).cast("bigint").alias("_next_lo")),
        F.struct((F.col("_b") + 1).alias("_target"), F.lit(None).cast("bigint").alias("_same"),
                 F.col("_hi").alias("_prev_hi"), F.lit(None).cast("bigint").alias("_next_lo")),
        F.struct((F.col("_b") - 1).alias("_target"), F.lit(None).cast("bigint").alias("_same"),
                 F.lit(None).cast("bigint").alias("_prev_hi"), F.col("_lo").alias("_next_lo")),
    )
    neighbours = (
        per_bucket.select(*key, F.inline(shifted))
        .groupBy(*key, "_target")
        .agg(F.max("_same").alias("_same"), F.max("_prev_hi").alias("_prev_hi"), F.min("_next_lo").alias("_next_lo"))
        # Only a bucket holding rows of its own, with a second row or a
        # neighbour, can answer any row. Repeats are rare, so this side is
        # usually small enough for adaptive execution to broadcast it.
        .where(
            F.col("_same").isNotNull()
            & ((F.col("_same") > 1) | F.col("_prev_hi").isNotNull() | F.col("_next_lo").isNotNull())
        )
        .withColumnsRenamed({c: f"_k_{c}" for c in key})
    )
    condition = [rows[c].eqNullSafe(neighbours[f"_k_{c}"]) for c in key] + [rows["_b"] == neighbours["_target"]]
    joined = rows.join(neighbours, condition, "inner")
    close = (
        (F.col("_same") > 1)
        | (F.col("_prev_hi") >= F.col("_t") - F.lit(width))
        | (F.col("_next_lo") <= F.col("_t") + F.lit(width))
    )
    return joined.where(close).select(*ledger.columns)
