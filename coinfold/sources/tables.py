"""Table scans with the fixed schemas of ``coinfold.schemas``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinfold.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored or landed table with its declared schema.

    Column order follows the declared schema; filters and projections applied
    later are pushed into the Parquet scan by Catalyst.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.fieldNames())


def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger")


def read_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_history")


def read_market_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_snapshot")


def read_user_coins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_coins")


def read_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "overrides")
