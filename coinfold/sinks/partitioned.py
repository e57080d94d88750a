"""A keyed table stored in partitions, of which a write replaces only those that change.

Each write adds one folder ``load=<n>`` with the partitions it rewrote. A small
index, itself a versioned table of the store, names the load that holds each
partition now. Readers take the newest committed index, so they see a whole
table at any time, and a stopped write leaves the previous one in place.

The partition column should have few values, such as months: the index is read
by the driver.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinfold.sinks.store import TableStore, keyed_upsert


class PartitionedTable:
    """Table ``name`` of ``store``, in partitions by the date column ``partition``, with one row per ``keys`` in each.

    ``schema`` leaves the partition column out. ``value`` computes it from a row
    where the rows come without it: those to upsert, and those of a seed table.
    """

    def __init__(
        self, store: TableStore, name: str, schema: T.StructType, keys: Sequence[str], partition: str, value: Column | None = None
    ):
        self.store, self.name, self.schema, self.keys = store, name, schema, list(keys)
        self.partition, self.value = partition, value
        self.folder = f"{store.root}/{name}__loads"
        self._index_schema = T.StructType([T.StructField("value", T.DateType()), T.StructField("load", T.IntegerType())])

    def _index(self) -> dict | None:
        """The load that holds each partition; None before the first write."""
        if self.store.current_path(f"{self.name}__index") is None:
            return None
        return {r.value: r.load for r in self.store.read(f"{self.name}__index", self._index_schema).collect()}

    def partitions(self) -> list[dt.date]:
        """The partitions written so far, in order."""
        return sorted(self._index() or {})

    def read(self, values: Sequence | None = None) -> DataFrame:
        """All rows with the partition column last, or only those of the partitions ``values``."""
        index = self._index()
        full = T.StructType([*self.schema.fields, T.StructField(self.partition, T.DateType())])
        if index is None and self.value is not None:
            rows = self.store.read(self.name, self.schema).withColumn(self.partition, self.value)
            return rows if values is None else rows.where(F.col(self.partition).isin(list(values)))
        held = [f"{self.folder}/load={load}/{self.partition}={value}" for value, load in sorted((index or {}).items())
                if values is None or value in values]
        if not held:
            return self.store.spark.createDataFrame([], full)
        return self.store.spark.read.schema(full).option("basePath", self.folder).parquet(*held).select(*full.fieldNames())

    def _values_of(self, rows: DataFrame) -> list:
        return sorted(r[0] for r in rows.select(self.partition).distinct().collect())

    def replace_partitions(self, rows: DataFrame, replaced: Sequence | None = None) -> list:
        """Write ``rows`` (partition column included) in place of the partitions ``replaced`` (all by default).

        Rows are dealt to tasks by ranges of partition and keys, so a large
        partition spans several tasks and files. Returns the partitions written.
        """
        taken = [int(m[1]) for f in self.store.folders(self.folder) if (m := re.fullmatch(r"load=(\d+)", f))]
        load = max(taken, default=0) + 1
        order = [self.partition, *self.keys]
        target = f"{self.folder}/load={load}"
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(self.partition).parquet(target)
        written = [dt.date.fromisoformat(f.split("=", 1)[1]) for f in self.store.folders(target) if f.startswith(f"{self.partition}=")]
        kept = {} if replaced is None else {v: n for v, n in (self._index() or {}).items() if v not in replaced}
        index = [(v, n) for v, n in sorted((kept | dict.fromkeys(written, load)).items())]
        self.store.replace(f"{self.name}__index", self.store.spark.createDataFrame(index, self._index_schema).coalesce(1))
        return sorted(written)

    def upsert(self, new_rows: DataFrame) -> list:
        """New rows replace stored ones of equal keys, NULLs included; returns the partitions rewritten.

        Partitions in which no row changes stay as they are. ``new_rows`` is
        computed once and must hold one row per key.
        """
        incoming = self.store.incoming(self.name, new_rows, self.schema).withColumn(self.partition, self.value)
        if self._index() is None:
            columns = [*self.schema.fieldNames(), self.partition]
            return self.replace_partitions(keyed_upsert(self.read().select(*columns), incoming, self.keys))
        stored = self.read(self._values_of(incoming))
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in self.schema.fieldNames()]
        changed = self._values_of(incoming.alias("n").join(stored.alias("o"), same, "left_anti"))
        if not changed:
            return []
        return self.replace_partitions(
            keyed_upsert(self.read(changed), incoming.where(F.col(self.partition).isin(changed)), self.keys), changed)
