"""Table store round trips, the shape of the main physical plans, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from coinfold.jobs import lots as lots_jobs, refresh, valuation as valuation_jobs
from coinfold.operators import holdings
from coinfold.schemas import SYMBOL_TO_ID
from coinfold.sinks.store import TableStore
from coinfold.plans import daily_refresh
from coinfold.sources.tables import read_ledger, read_overrides, read_table
from coinfold.streaming import streams

ROWS = "k string, v int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replace_read_and_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-"))
    assert store.read("t", spark.createDataFrame([], ROWS).schema).count() == 0
    first = store.replace("t", spark.createDataFrame([("a", 1)], ROWS))
    second = store.replace("t", spark.createDataFrame([("b", 2)], ROWS))
    assert first.endswith("v00000001") and second.endswith("v00000002")
    assert [tuple(r) for r in store.read("t", spark.createDataFrame([], ROWS).schema).collect()] == [("b", 2)]


def test_an_unfinished_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="coinfold-store-")
    store = TableStore(spark, root)
    store.replace("t", spark.createDataFrame([("a", 1)], ROWS))
    # A stopped load leaves a folder without its commit marker.
    os.makedirs(f"{root}/t/v00000002")
    with open(f"{root}/t/v00000002/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    schema = spark.createDataFrame([], ROWS).schema
    assert [tuple(r) for r in store.read("t", schema).collect()] == [("a", 1)]
    third = store.replace("t", spark.createDataFrame([("c", 3)], ROWS))
    assert third.endswith("v00000003")
    assert [tuple(r) for r in store.read("t", schema).collect()] == [("c", 3)]


def test_an_empty_refresh_keeps_the_current_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-"))
    schema = spark.createDataFrame([], ROWS).schema
    assert store.replace_unless_empty("t", spark.createDataFrame([("a", 1)], ROWS))
    assert not store.replace_unless_empty("t", spark.createDataFrame([], ROWS))
    assert not store.replace_unless_empty("t", spark.createDataFrame([("z", 9)], ROWS).where(F.col("v") < 0))
    assert [tuple(r) for r in store.read("t", schema).collect()] == [("a", 1)]
    assert store.replace_unless_empty("t", spark.createDataFrame([("b", 2), ("c", 3)], ROWS))
    assert sorted(tuple(r) for r in store.read("t", schema).collect()) == [("b", 2), ("c", 3)]


@pytest.mark.parametrize(
    "job, most",
    [
        (valuation_jobs.allocation_weights, 1),
        (valuation_jobs.portfolio_concentration, 1),
        (lots_jobs.lot_disposals, 2),
        (lots_jobs.loss_harvesting, 2),
    ],
)
def test_reports_read_the_ledger_a_bounded_number_of_times(spark, data_root, job, most):
    df = job(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert _plan(df).count("ledger.parquet") <= most


def test_insert_missing_never_changes_stored_rows(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-store-"), seed_dir=f"{data_root}/sf0.001")
    before = {tuple(r) for r in store.read("user_coins", SYMBOL_TO_ID).collect()}
    stored_symbol = sorted(before)[0][0]
    found = spark.createDataFrame([(stored_symbol, "changed"), ("zz-new", "new-id")], SYMBOL_TO_ID)
    store.insert_missing("user_coins", found, ["symbol"], SYMBOL_TO_ID)
    after = {tuple(r) for r in store.read("user_coins", SYMBOL_TO_ID).collect()}
    assert after == before | {("zz-new", "new-id")}


def test_partitioned_history_store_layout(spark, data_root):
    rows = refresh.history_partitioned_store(spark, f"{data_root}/sf0.001")
    paths = {p.split("/")[-2] for p in rows.inputFiles()}
    assert paths and all(p.startswith("month=") for p in paths)
    pruned = rows.where(F.col("month") == F.lit(dt.date(2024, 6, 1)))
    plan = pruned._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-06-01" in plan
    june = rows.where((F.col("date") >= F.lit(dt.date(2024, 6, 1))) & (F.col("date") < F.lit(dt.date(2024, 7, 1))))
    assert pruned.count() == june.count() > 0
    assert rows.where(F.trunc("date", "month") != F.col("month")).count() == 0


def test_daily_backfill_plan_is_native_and_has_no_nested_loops(spark, data_root):
    plan = _plan(valuation_jobs.priced_portfolio(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "WholeStageCodegen" in plan or "AdaptiveSparkPlan" in plan


def test_ledger_scan_is_pruned_and_filtered(spark, data_root):
    df = holdings.holdings_as_of(read_ledger(spark, f"{data_root}/sf0.001"), dt.datetime(2024, 6, 30, 12))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date," in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fee_amount" not in read_schema and "type" not in read_schema


def _daily_run(spark, store, base):
    return daily_refresh.daily_refresh(
        store, *[read_table(spark, base, f"{kind}_responses") for kind in ("catalog", "market", "chart")],
        read_ledger(spark, base), read_overrides(spark, base), dt.datetime(2025, 1, 1, 12), 30, dt.date(2025, 1, 1))


def _land(data_root: str, landing: str, name: str, where: str) -> None:
    """Write part of the odd ledger into the landing folder as one new part file."""
    os.makedirs(f"{landing}/ledger.parquet", exist_ok=True)
    source = f"{data_root}/odd/ledger.parquet"
    duckdb.connect().sql(f"COPY (SELECT * FROM '{source}' WHERE {where}) TO '{landing}/ledger.parquet/{name}' (FORMAT parquet)")


def test_ledger_stream_restart_neither_loses_nor_repeats(spark, data_root):
    landing = tempfile.mkdtemp(prefix="coinfold-stream-in-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="coinfold-stream-store-"))
    checkpoint = f"{store.root}/_checkpoints/holdings"

    def run_once():
        updates = streams.holdings_updates(streams.read_stream(spark, landing, "ledger"))
        query = streams.upsert_each_batch(updates, store, "h", ["coin"], streams.HOLDINGS, checkpoint)
        query.awaitTermination()

    _land(data_root, landing, "part-1.parquet", "date >= TIMESTAMP '2023-06-01'")
    run_once()
    run_once()  # a restart with nothing new must not count the first file again
    # The late rows (older dates) land after the first run stopped.
    _land(data_root, landing, "part-2.parquet", "date < TIMESTAMP '2023-06-01'")
    run_once()
    got = {tuple(r) for r in store.read("h", streams.HOLDINGS).collect()}
    legs = holdings.ledger_legs(read_ledger(spark, f"{data_root}/odd"))
    want = {
        tuple(r)
        for r in legs.groupBy("coin").agg(
            F.sum("quantity").cast("decimal(38,18)").alias("quantity"),
            F.sum("cost_basis").cast("decimal(38,18)").alias("cost_basis"),
        ).collect()
    }
    assert got == want
