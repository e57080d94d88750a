"""Key, NULL and length checks of stored tables, and the ledger quarantine.

Parquet enforces no constraints, so they are checked as queries: NULL key
columns, keys that occur more than once (every occurrence is reported) and
text over its declared length, counted in Unicode characters. A row gives one
result per broken rule and column. Duplicates are found with an aggregate
joined back on the key, which combines map-side.

Each rule is its own narrow query: a NULL-key check reads only the key
columns and is mostly answered by Parquet statistics, a length check reads
one column, and the duplicate check shuffles only the keys. Together they
read about what one wide pass would, without carrying every column through
the duplicate join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.schemas import LEDGER_TEXT_LIMIT, SNAPSHOT_TEXT_LIMITS, USER_COINS_TEXT_LIMIT

LEDGER_TEXT_COLUMNS = ["type", "received_currency", "sent_currency", "fee_currency"]


def _as_text(c: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _key_text(df: DataFrame, keys: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    return F.concat_ws("|", *[_as_text(F.col(k), types[k]) for k in keys])


def _violations(
    df: DataFrame, keys: Sequence[str], limits: dict[str, int], describe
) -> DataFrame:
    """Rows ``describe(rule, column, value)`` for every broken rule of every row."""
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    dup_keys = (
        df.where(~key_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    )
    parts = [
        df.where(F.col(k).isNull()).select(*describe("null_key", F.lit(k), F.lit(None).cast("string"))) for k in keys
    ]
    # A repeated key is reported under its first column.
    parts.append(
        df.join(dup_keys, list(keys), "left_semi").select(*describe("duplicate_key", F.lit(keys[0]), _key_text(df, keys)))
    )
    for column, limit in limits.items():
        parts.append(
            df.where(F.length(column) > limit).select(
                *describe("too_long", F.lit(column), F.col(column).cast("string"))
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_violations(ledger: DataFrame) -> DataFrame:
    """``(date, rule, column, value)`` for every ledger row breaking a key, NULL or length rule."""

    def describe(rule: str, column: Column, value: Column):
        return [
            F.col("date"),
            F.lit(rule).alias("rule"),
            column.alias("column"),
            value.alias("value"),
        ]

    limits = {c: LEDGER_TEXT_LIMIT for c in LEDGER_TEXT_COLUMNS}
    return _violations(ledger, ["date"], limits, describe)


def ledger_quarantine_reason(ledger: DataFrame) -> Column:
    """Why a ledger row may not be stored: ``null_date`` or ``too_long:<column>``; NULL if fine."""
    reason = F.when(F.col("date").isNull(), F.lit("null_date"))
    for c in LEDGER_TEXT_COLUMNS:
        reason = reason.when(F.length(c) > LEDGER_TEXT_LIMIT, F.lit(f"too_long:{c}"))
    return reason


def split_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good rows unchanged, quarantined rows with a reason column)``."""
    flagged = ledger.withColumn("_reason", ledger_quarantine_reason(ledger))
    good = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def stored_table_violations(user_coins: DataFrame, history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``(table, key, rule, column)`` for the mapping, history and snapshot tables."""

    def describer(table: str, df: DataFrame, keys: Sequence[str]):
        def describe(rule: str, column: Column, value: Column):
            return [
                F.lit(table).alias("table"),
                _key_text(df, keys).alias("key"),
                F.lit(rule).alias("rule"),
                column.alias("column"),
            ]

        return describe

    mapping_keys = ["symbol"]
    history_keys = ["symbol", "date"]
    snapshot_keys = ["id"]
    return (
        _violations(
            user_coins,
            mapping_keys,
            {"symbol": USER_COINS_TEXT_LIMIT, "id": USER_COINS_TEXT_LIMIT},
            describer("user_coins", user_coins, mapping_keys),
        )
        .unionByName(_violations(history, history_keys, {}, describer("price_history", history, history_keys)))
        .unionByName(
            _violations(snapshot, snapshot_keys, SNAPSHOT_TEXT_LIMITS, describer("market_snapshot", snapshot, snapshot_keys))
        )
    )
