"""Shared parameters and helpers of the jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from coinfold.session import STORE_CONF, checkpoint_dir
from coinfold.sinks.store import TableStore

# Default run parameters: a one-year daily spine ending at noon on the day of
# the stored snapshot, and a mid-year instant for the single-cutoff reports.
SPINE_END = dt.datetime(2025, 1, 1, 12, 0, 0)
SPINE_DAYS = 365
TODAY = dt.date(2025, 1, 1)
LAST_CLOSED_MONTH = dt.date(2024, 12, 1)
PAST_CUTOFF = dt.datetime(2024, 6, 30, 12, 0, 0)
CUTOFF_LIST = [
    dt.datetime(2024, 3, 31, 23, 59, 59),
    dt.datetime(2024, 6, 30, 18, 0, 0),
    dt.datetime(2024, 6, 30, 9, 0, 0),
    dt.datetime(2024, 12, 31, 0, 0, 0),
]
SNAPSHOT_CAP = 250


def run_store(spark: SparkSession, base_dir: str, job: str) -> TableStore:
    """The versioned store of ``job``, seeded with the tables in ``base_dir``.

    If the session names a folder in ``spark.coinfold.store.dir``, the tables
    last: streams resume from their saved progress and upserts build on earlier
    runs. Otherwise each run gets a fresh store.
    """
    lasting = spark.conf.get(STORE_CONF, None)
    root = f"{lasting.rstrip('/')}/{job}" if lasting else f"{checkpoint_dir(spark).rstrip('/')}/coinfold-store/{job}/run-{uuid.uuid4().hex}"
    return TableStore(spark, root, seed_dir=base_dir)
