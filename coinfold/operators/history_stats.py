"""Reports over the stored daily price history.

A daily return exists for a (symbol, date) with a non-NULL price when the
same symbol has a row dated exactly one calendar day earlier with a non-NULL
price > 0. The previous row is found with a ``lag`` per symbol; a symbol has
at most one row per calendar day, so each window partition is bounded by the
length of the history, not by the volume of data.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinfold.functions.timeutil import date_literal


def daily_returns(history: DataFrame) -> DataFrame:
    """``(symbol, date, price, previous_price, return)``."""
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    lagged = history.select(
        "symbol",
        "date",
        "price",
        F.lag("date").over(by_symbol).alias("previous_date"),
        F.lag("price").over(by_symbol).alias("previous_price"),
    )
    return lagged.where(
        F.col("price").isNotNull()
        & (F.col("previous_date") == F.date_sub(F.col("date"), 1))
        & (F.col("previous_price") > 0)
    ).select(
        "symbol",
        "date",
        "price",
        "previous_price",
        (F.col("price") / F.col("previous_price") - 1).alias("return"),
    )


def return_volatility(returns: DataFrame) -> DataFrame:
    """Per symbol: number, mean and sample standard deviation of daily returns."""
    return returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("return").alias("mean_return"),
        F.stddev_samp("return").alias("stdev_return"),
    )


def price_gaps(history: DataFrame) -> DataFrame:
    """Per symbol: first and last date, rows, calendar days without a row, NULL prices."""
    per_symbol = history.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("_days"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_prices"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_symbol.select(
        "symbol",
        "first_date",
        "last_date",
        "rows",
        (span - F.col("_days")).cast("bigint").alias("missing_days"),
        "null_prices",
    )


def latest_stored_prices(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol: the latest date with a non-NULL price, that price, and its age in days."""
    latest = (
        history.where(F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by(F.struct("date", "price"), F.col("date")).alias("last"))
    )
    return latest.select(
        "symbol",
        "last.date",
        "last.price",
        F.datediff(date_literal(as_of), F.col("last.date")).alias("days_stale"),
    )


# -- pairwise correlation ---------------------------------------------------

CORRELATION_SCHEMA = "symbol_a string, symbol_b string, days bigint, correlation double"
# Symbols of the first block whose pairs are formed at a time.
STRIP = 128


def _block_pair_correlations(min_days: int):
    """Correlations for all symbol pairs of two symbol blocks, with matrix products.

    Each input group holds the return series of block ``a`` (side 0) and block
    ``b`` (side 1), one row per symbol. Dense date x symbol matrices with a
    presence mask give, for many pairs at once, the sums over the dates both
    symbols share. Pairs leave the task by strips of the first block, so that
    it never holds all pairs of two blocks.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        same_block = key[0].as_py() == key[1].as_py()
        sides = [rows.filter(pc.equal(rows["side"], side)) for side in ((0,) if same_block else (0, 1))]
        if not all(side.num_rows for side in sides):
            return
        dates = pc.unique(pc.list_flatten(rows["days"])).sort().to_numpy()
        symbols = pa.concat_arrays([side["symbol"].combine_chunks() for side in sides])
        rank = np.unique(symbols.to_numpy(zero_copy_only=False), return_inverse=True)[1]

        def dense(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values, present = np.zeros((2, len(dates), side.num_rows))
            at = np.searchsorted(dates, pc.list_flatten(side["days"]).to_numpy()), pc.list_parent_indices(side["days"]).to_numpy()
            values[at], present[at] = pc.list_flatten(side["moves"]).to_numpy(), 1.0
            return values, present

        left = dense(sides[0])
        xb, mb = left if same_block else dense(sides[1])
        squares = xb * xb
        for start in range(0, sides[0].num_rows, STRIP):
            xa, ma = (x[:, start : start + STRIP] for x in left)
            n = ma.T @ mb
            ia, ib = np.nonzero(n >= min_days)
            first, second = ia + start, ib + (0 if same_block else sides[0].num_rows)
            if same_block:
                keep = rank[first] < rank[second]
                ia, ib, first, second = ia[keep], ib[keep], first[keep], second[keep]
            nn, sx, sy, sxx, syy, sxy = (
                x[ia, ib] for x in (n, xa.T @ mb, ma.T @ xb, (xa * xa).T @ mb, ma.T @ squares, xa.T @ xb))
            cov = sxy - sx * sy / nn
            vx = sxx - sx**2 / nn
            vy = syy - sy**2 / nn
            # A constant series leaves only rounding noise in its variance.
            tiny = 1e-12
            flat = (vx <= tiny * np.maximum(sxx, 1e-300)) | (vy <= tiny * np.maximum(syy, 1e-300))
            with np.errstate(divide="ignore", invalid="ignore"):
                corr = np.where(flat, np.nan, cov / np.sqrt(np.abs(vx) * np.abs(vy)))
            swap = rank[first] > rank[second]
            first, second = np.where(swap, second, first), np.where(swap, first, second)
            yield pa.RecordBatch.from_arrays(
                [symbols.take(pa.array(first)), symbols.take(pa.array(second)), pa.array(nn.astype("int64")),
                 pa.array(np.clip(corr, -1.0, 1.0), mask=np.isnan(corr))],
                ["symbol_a", "symbol_b", "days", "correlation"])

    return run


def price_correlation(returns: DataFrame, min_days: int = 30, block_size: int = 1024) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair with ``min_days`` common days.

    Symbols are hashed into blocks of about ``block_size``; every pair of
    blocks is one task that forms all its pairs with matrix products, so no
    per-date pair rows are ever emitted or shuffled. A symbol's returns, at
    most one a day, travel as one row of two arrays. That row is sent to one
    task per block, and a task holds two blocks' worth of history.
    """
    # Only sizes the blocks, so an estimate that combines map-side will do.
    symbols = returns.agg(F.approx_count_distinct("symbol").alias("n")).first()["n"]
    blocks = max(1, math.ceil(symbols / block_size))
    series = returns.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col("return").alias("move"))).alias("series")
    )
    tagged = series.select(
        "symbol",
        F.col("series.day").alias("days"),
        F.col("series.move").alias("moves"),
        F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"),
    )
    all_blocks = F.sequence(F.lit(0), F.lit(blocks - 1))
    # Side 0: a row's block as the first of a pair of blocks; side 1: as the second.
    as_first = tagged.select(
        F.col("block").alias("block_a"),
        F.explode(F.filter(all_blocks, lambda o: o >= F.col("block"))).alias("block_b"),
        F.lit(0).alias("side"),
        "symbol",
        "days",
        "moves",
    )
    as_second = tagged.select(
        F.explode(F.filter(all_blocks, lambda o: o < F.col("block"))).alias("block_a"),
        F.col("block").alias("block_b"),
        F.lit(1).alias("side"),
        "symbol",
        "days",
        "moves",
    )
    pairs = as_first.unionByName(as_second)
    return pairs.groupBy("block_a", "block_b").applyInArrow(_block_pair_correlations(min_days), CORRELATION_SCHEMA)
