"""A versioned Parquet table store with full refresh, keyed upsert and insert-if-absent.

Plain Parquet has no ``MERGE``, and overwriting a folder that the same plan
reads destroys the input. So every write goes to a new version folder
``<root>/<table>/v<NNNNNNNN>``. Spark's job commit writes ``_SUCCESS`` last;
readers take the newest version that has it, so they never see a
half-written table, and a failed load leaves the previous version readable.
Nothing is ever overwritten or deleted: an abandoned folder from a stopped
run is skipped and the next write takes a higher number. One writer per
table is assumed.

Before the first write a table reads from an optional seed folder holding
``<table>.parquet`` (the state earlier runs left behind), else it is empty.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})$")
# Hadoop job setting that makes the commit write ``_SUCCESS``.
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None

    # -- file system -------------------------------------------------------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(p).getFileSystem(conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, none if it does not exist."""
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory()]

    def _version_folders(self, name: str) -> list[tuple[int, str]]:
        found = [m for f in self.folders(f"{self.root}/{name}") if (m := _VERSION.match(f))]
        return sorted((int(m[1]), f"{self.root}/{name}/{m[0]}") for m in found)

    def is_marked(self, path: str) -> bool:
        """Whether ``mark`` was called for ``path``, relative to the root."""
        return self._exists(f"{self.root}/{path}")

    def mark(self, path: str) -> None:
        """Leave an empty file at ``path``, relative to the root."""
        self._fs(self.root).create(self._path(f"{self.root}/{path}"), True).close()

    # -- reading -----------------------------------------------------------
    def current_path(self, name: str) -> str | None:
        """Newest committed version of a table, else its seed, else None."""
        for _, path in reversed(self._version_folders(name)):
            if self._exists(f"{path}/_SUCCESS"):
                return path
        if self.seed_dir and self._exists(f"{self.seed_dir}/{name}.parquet"):
            return f"{self.seed_dir}/{name}.parquet"
        return None

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    # -- writing -----------------------------------------------------------
    def _next_folder(self, name: str) -> str:
        taken = [n for n, _ in self._version_folders(name)]
        return f"{self.root}/{name}/v{(max(taken) + 1 if taken else 1):08d}"

    def replace(self, name: str, rows: DataFrame) -> str:
        """Full refresh: ``rows`` become the table's new version."""
        target = self._next_folder(name)
        rows.write.mode("errorifexists").parquet(target)
        return target

    def replace_unless_empty(self, name: str, rows: DataFrame) -> bool:
        """Full refresh that keeps the current version when ``rows`` is empty.

        ``rows`` is computed once: the version is written without Spark's
        ``_SUCCESS`` marker, the written files are probed for a row, and the
        marker is then written here to commit it. An empty version is left
        uncommitted, which readers skip. Returns whether a version was committed.
        """
        target = self._next_folder(name)
        rows.write.mode("errorifexists").option(_MARK_SUCCESS, "false").parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target)
        if written.isEmpty():
            return False
        self._fs(target).create(self._path(f"{target}/_SUCCESS"), False).close()
        return True

    def upsert(self, name: str, new_rows: DataFrame, keys: Sequence[str], schema: T.StructType) -> str:
        """Keyed upsert: new rows win in every column, NULLs included; other old rows stay."""
        merged = keyed_upsert(self.read(name, schema), self.incoming(name, new_rows, schema), keys)
        return self.replace(name, merged)

    def insert_missing(self, name: str, new_rows: DataFrame, keys: Sequence[str], schema: T.StructType) -> str:
        """Insert only rows whose key is not stored yet; stored rows never change."""
        merged = insert_if_absent(self.read(name, schema), self.incoming(name, new_rows, schema), keys)
        return self.replace(name, merged)

    def incoming(self, name: str, new_rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Write ``new_rows`` once as table ``<name>__incoming`` and read them back.

        A merge uses the new rows twice (their keys, then the rows), which
        would otherwise evaluate their plan twice, parsing landed responses or
        replaying a micro-batch again. The written copy is read from Parquet
        with exact sizes, so adaptive execution can broadcast a small increment
        instead of shuffling the stored table, and each increment stays on
        record as a version.
        """
        staged = f"{name}__incoming"
        self.replace(staged, new_rows.select(*schema.fieldNames()))
        return self.read(staged, schema)


def keyed_upsert(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``old`` minus the keys present in ``new``, plus ``new``.

    ``new`` must hold one row per key. Both sides shuffle once on the keys for
    the anti-join; the result is deterministic, so running it twice on the
    same input gives the same table.
    """
    cols = old.columns
    new = new.select(*cols)
    kept = old.join(new.select(*keys), list(keys), "left_anti")
    return kept.unionByName(new)


def insert_if_absent(old: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    cols = old.columns
    found = found.select(*cols)
    return old.unionByName(found.join(old.select(*keys), list(keys), "left_anti"))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, a deterministic tie-break.

    An aggregate (``max_by``) rather than a window, so it combines map-side and
    a key with many rows is not sorted in one task.
    """
    others = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*rows.columns)
