"""Structured Streaming versions of the ledger totals and the response loads.

Sources are file streams over the landed tables with their fixed schemas.
Running totals are stateful aggregations in update mode: every micro-batch
emits the keys whose totals changed, and ``foreachBatch`` upserts them into a
versioned table (``coinfold.sinks.store``). Because an update carries a
key's whole current value rather than a delta, replaying a batch after a
restart rewrites the same rows, and the query checkpoint (progress and state)
makes a restarted query continue where it stopped without counting a file
twice. No watermark is used: state is one row per key (currency, day, coin
id, or (symbol, date)), and late rows must still count. As such state only
grows, it is kept on the executors' disks rather than in their memory.

"Latest wins" loads keep, per key, the ``max_by`` of the row by
(fetched_at, response_id, position), which is order-independent, so the
result does not depend on the order in which responses arrive.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinfold.functions.parsing import iso_timestamp, measure
from coinfold.operators import ingest
from coinfold.operators.holdings import is_open, ledger_legs
from coinfold.operators.pricing import live_prices
from coinfold.schemas import AMOUNT, TABLE_SCHEMAS
from coinfold.sinks.store import TableStore
from coinfold.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

HOLDINGS = T.StructType(
    [T.StructField("coin", T.StringType()), T.StructField("quantity", AMOUNT), T.StructField("cost_basis", AMOUNT)]
)
DAILY_ACTIVITY = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("received_cost_basis", AMOUNT),
        T.StructField("sent_cost_basis", AMOUNT),
    ]
)
LATEST_PRICES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)
LIVE_COINS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("current_price", T.DoubleType()),
    ]
)
VALUED = T.StructType([*HOLDINGS.fields, T.StructField("price", T.DoubleType()), T.StructField("value", T.DoubleType())])
REJECTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the table ``name`` in ``folder``, with the table's schema.

    A table stored as a folder of part files is streamed as it grows; for a
    table in a single file, the parent folder is watched for exactly that name.
    """
    table = table_path(folder, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    in_parts = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", "*.parquet" if in_parts else f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table if in_parts else folder)


# -- stream definitions -----------------------------------------------------


def holdings_updates(ledger: DataFrame) -> DataFrame:
    """Running net quantity and cost basis per exact currency."""
    return ledger_legs(ledger).groupBy("coin").agg(
        F.sum("quantity").cast(AMOUNT).alias("quantity"),
        F.sum("cost_basis").cast(AMOUNT).alias("cost_basis"),
    )


def daily_activity_updates(ledger: DataFrame) -> DataFrame:
    """Running rows and cost-basis sums per calendar day of the ledger."""
    return ledger.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("received_cost_basis").cast(AMOUNT).alias("received_cost_basis"),
        F.sum("sent_cost_basis").cast(AMOUNT).alias("sent_cost_basis"),
    )


def latest_coin_updates(market_responses: DataFrame) -> DataFrame:
    """Latest valid coin object per id: symbol, rank, price (absent as 0) and update time."""
    elements = ingest.market_elements(market_responses).where(F.col("reject_reason").isNull())
    coin = F.struct(
        "symbol",
        F.col("market_cap_rank").try_cast("int").alias("market_cap_rank"),
        measure(F.col("current_price")).alias("current_price"),
        iso_timestamp(F.col("last_updated")).alias("last_updated"),
    )
    latest = elements.groupBy("id").agg(F.max_by(coin, F.struct("fetched_at", "response_id", "position")).alias("p"))
    return latest.select("id", "p.*")


def history_updates(chart_responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """Latest daily point per (symbol, date) from charts of mapped coins."""
    ids = mappings.where(F.col("id").isNotNull()).select("symbol", F.col("id").alias("coin_id"))
    points = ingest.chart_points(chart_responses).join(ids, "coin_id")
    return points.groupBy("symbol", "date").agg(
        F.max_by(
            F.struct("price", "market_cap", "total_volume"), F.struct("fetched_at", "response_id", "position")
        ).alias("p")
    ).select("symbol", "date", "p.price", "p.market_cap", "p.total_volume")


def valued_now(positions: DataFrame, coins: DataFrame) -> DataFrame:
    """``positions`` worth more than 0 at the price of their ticker's leading coin, with ``price`` and ``value``."""
    prices = live_prices(coins).select("symbol", "price")
    value = F.col("price") * F.col("quantity").cast("double")
    rows = positions.join(prices, F.lower("coin") == F.col("symbol")).withColumn("value", value)
    return rows.where(F.col("value") > 0).select(*VALUED.fieldNames())


def reject_stream(catalog: DataFrame, markets: DataFrame, charts: DataFrame) -> DataFrame:
    """Refused responses of the three streams, each (source, response_id) once."""
    return ingest.payload_rejects(catalog, markets, charts)


# -- running them -------------------------------------------------------------


def _start(stream: DataFrame, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``writer`` with its state on disk; a query keeps the settings that the session has at its start."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, DISK_STATE)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def each_batch(updates: DataFrame, write: Callable[[DataFrame], object], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``updates`` in update mode and hand the changed rows of every micro-batch to ``write``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda batch, _: write(batch))
    return _start(updates, writer, checkpoint, available_now)


def upsert_each_batch(
    updates: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    schema: T.StructType,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``updates`` in update mode, upserting every micro-batch into ``table``."""
    return each_batch(updates, lambda batch: store.upsert(table, batch, keys, schema), checkpoint, available_now)


def append_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with the exactly-once file sink."""
    return _start(stream, stream.writeStream.format("parquet").option("path", path), checkpoint, available_now)


def value_portfolio(
    ledger: DataFrame, market_responses: DataFrame, store: TableStore, checkpoints: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Keep table ``stream_portfolio`` valued while trades and market pages arrive; returns both running queries.

    Each stream has a query with saved progress of its own, which keeps one
    table: positions per currency, and the latest state of every coin. After
    either changes, all open positions are valued anew from both tables, so a
    trade waits for its price, and a price counts without a new trade.
    """
    one_at_a_time = threading.Lock()

    def kept(table: str, keys: Sequence[str], schema: T.StructType) -> Callable[[DataFrame], None]:
        def write(batch: DataFrame) -> None:
            with one_at_a_time:
                store.upsert(table, batch, keys, schema)
                positions = store.read("stream_holdings", HOLDINGS).where(is_open(F.col("quantity"), F.col("cost_basis")))
                store.replace("stream_portfolio", valued_now(positions, store.read("stream_coins", LIVE_COINS)))

        return write

    return [
        each_batch(holdings_updates(ledger), kept("stream_holdings", ["coin"], HOLDINGS), f"{checkpoints}/holdings", available_now),
        each_batch(latest_coin_updates(market_responses), kept("stream_coins", ["id"], LIVE_COINS), f"{checkpoints}/coins", available_now),
    ]
