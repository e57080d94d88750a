"""Ordered scans per key that stay parallel when one key holds most rows.

A window partitioned by the key alone would send every row of a heavily
traded currency to one task. Instead rows are range-partitioned on
(key, order), so a hot key is split into many blocks of bounded size, and
each scan runs in two levels: a window inside each (key, block), then a small
window over per-block summaries that gives each block what the blocks before
it carry in. The blocked rows are written to the shared checkpoint
folder, which pins the block assignment (range bounds come from sampling)
and cuts the lineage for recovery after a lost executor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinfold.sinks.scratch import stored

BLOCK = "_block"


def block_count(df: DataFrame, rows_per_block: int | None = None) -> int:
    """How many blocks to spread ``df`` over: as many as the session has shuffle partitions.

    With ``rows_per_block``, as many as hold about that many rows (one count).
    """
    if rows_per_block is None:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(df.count() / max(rows_per_block, 1)))


def range_blocks(df: DataFrame, order: Sequence[str], blocks: int) -> DataFrame:
    """Range-partition ``df`` on ``order`` into ``blocks`` blocks and add their number ``_block``.

    Blocks are numbered in ``order``. A single block needs no range shuffle:
    every row gets block 0.
    """
    if blocks <= 1:
        return df.withColumn(BLOCK, F.lit(0))
    return stored(df.repartitionByRange(blocks, *order).withColumn(BLOCK, F.spark_partition_id()), "blocks")


def _within(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(key, BLOCK).orderBy(*order)


def carry_last(
    blocked: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], blocks: int
) -> DataFrame:
    """Replace each of ``columns`` by its last non-NULL value so far per key, in ``order``.

    ``blocked`` comes from :func:`range_blocks` on ``[key, *order]`` with ``blocks`` blocks.
    """
    upto = _within(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if blocks <= 1:
        return blocked.select(
            *[F.col(c) for c in blocked.columns if c not in columns],
            *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns],
        )
    local = blocked.select(
        "*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_local_{c}") for c in columns]
    )
    # Last non-NULL value of each block, as the greatest (order, value) struct.
    summary = blocked.groupBy(key, BLOCK).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v")))).alias(c)
            for c in columns
        ]
    )
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, BLOCK, *[F.last(F.col(c).getField("v"), ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    )
    joined = local.join(carried, [key, BLOCK], "left")
    out = joined.select(
        *[F.col(c) for c in blocked.columns if c not in columns],
        *[F.coalesce(F.col(f"_local_{c}"), F.col(f"_in_{c}")).alias(c) for c in columns],
    )
    return out


def ordinal_within(df: DataFrame, key: str, order: Sequence[str], name: str, blocks: int) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (a running count), spread over ``blocks`` blocks."""
    blocked = range_blocks(df, [key, *order], blocks)
    local = blocked.withColumn(name, F.row_number().over(_within(key, order)))
    if blocks <= 1:
        return local.drop(BLOCK)
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocked.groupBy(key, BLOCK).agg(F.count(F.lit(1)).alias("_n")).select(
        key, BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [key, BLOCK])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop(BLOCK, "_offset")
    )
