"""Monthly account statements, carried on from stored balances.

A closed month is stored with every coin's balance at its end. The next run
opens with the last stored month and reads only the ledger rows after it, so its
work follows the new trades, not the length of the ledger. A run from an earlier
month takes up trades that were entered late: it replaces that month and all
later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinfold.functions.timeutil import date_literal, ntz_literal
from coinfold.schemas import AMOUNT
from coinfold.sinks.partitioned import PartitionedTable
from coinfold.sinks.store import TableStore

STATEMENTS = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("opening_quantity", AMOUNT),
        T.StructField("received_quantity", AMOUNT),
        T.StructField("sent_quantity", AMOUNT),
        T.StructField("closing_quantity", AMOUNT),
        T.StructField("closing_cost_basis", AMOUNT),
        T.StructField("closing_value", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)


def statement_table(store: TableStore) -> PartitionedTable:
    return PartitionedTable(store, "statements", STATEMENTS, ["coin"], "month")


def next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def monthly_flows(ledger: DataFrame) -> DataFrame:
    """What came in and went out per coin and month: ``(coin, month, received, sent, basis, invested)``.

    ``basis`` is the net cost basis, ``invested`` what was paid less the
    proceeds of sales. NULL amounts add 0; fees are ignored.
    """

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast(AMOUNT))

    def leg(coin: str, received: Column, sent: Column, basis: Column, invested: Column) -> Column:
        return F.struct(
            F.col(coin).alias("coin"), received.cast(AMOUNT).alias("received"), sent.cast(AMOUNT).alias("sent"),
            basis.cast(AMOUNT).alias("basis"), invested.cast(AMOUNT).alias("invested"))

    paid, sold = amount("received_cost_basis"), amount("sent_cost_basis")
    legs = F.array(
        leg("received_currency", amount("received_quantity"), F.lit(0), paid, paid),
        leg("sent_currency", F.lit(0), amount("sent_quantity"), -sold, -(sold + amount("realized_return"))),
    )
    return (
        ledger.select(F.to_date(F.trunc("date", "month")).alias("month"), F.inline(legs))
        .where(F.col("coin").isNotNull())
        .groupBy("coin", "month")
        .agg(*[F.sum(c).cast(AMOUNT).alias(c) for c in ("received", "sent", "basis", "invested")])
    )


def statements(flows: DataFrame, opening: DataFrame, prices: DataFrame, last: dt.date) -> DataFrame:
    """One row per coin and month up to ``last``, idle months included.

    A coin starts with the month after its stored statement in ``opening``, or
    with its first flow. ``prices (symbol, date, price)`` value a balance at
    the last day of its month; without one, value and gain are NULL.
    """
    none = F.lit(0).cast(AMOUNT)
    stored = opening.select(
        "coin", F.add_months("month", 1).alias("_next"), F.col("closing_quantity").alias("_quantity"),
        F.col("closing_cost_basis").alias("_basis"), F.col("closing_value").alias("_value"))
    coins = flows.groupBy("coin").agg(F.min("month").alias("_first")).join(stored, "coin", "full_outer")
    start = F.coalesce("_next", "_first")
    months = coins.select("*", F.explode(F.sequence(start, date_literal(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))

    at_end = prices.where(F.col("date") == F.last_day("date")).select(F.col("symbol").alias("_symbol"), F.trunc("date", "month").alias("month"), "price")
    rows = months.join(flows, ["coin", "month"], "left").withColumn("_symbol", F.lower("coin")).join(at_end, ["_symbol", "month"], "left")

    by_coin = Window.partitionBy("coin").orderBy("month")
    change = F.coalesce(F.col("received") - F.col("sent"), none)
    closing = F.coalesce("_quantity", none) + F.sum(change).over(by_coin)
    basis = F.coalesce("_basis", none) + F.sum(F.coalesce("basis", none)).over(by_coin)
    balances = rows.select(
        "coin", "month", "_next", "_first", "_value", "price", "invested", change.alias("change"),
        F.coalesce("received", none).alias("received_quantity"), F.coalesce("sent", none).alias("sent_quantity"),
        closing.cast(AMOUNT).alias("closing_quantity"), basis.cast(AMOUNT).alias("closing_cost_basis"))
    valued = balances.withColumn("closing_value", F.col("price") * F.col("closing_quantity").cast("double"))
    before = (
        F.when(F.col("month") == F.col("_next"), F.col("_value"))
        .when(F.col("_next").isNull() & (F.col("month") == F.col("_first")), F.lit(0.0))
        .otherwise(F.lag("closing_value").over(by_coin))
    )
    gain = F.col("closing_value") - before - F.coalesce("invested", none).cast("double")
    opened = (F.col("closing_quantity") - F.col("change")).cast(AMOUNT)
    return valued.withColumns({"opening_quantity": opened, "gain": gain}).select(*STATEMENTS.fieldNames(), "month")


def close_months(store: TableStore, ledger: DataFrame, prices: DataFrame, last: dt.date, since: dt.date | None = None) -> list[dt.date]:
    """Store the statements of every month up to ``last`` that has none yet; returns the months written.

    With ``since``, that month and all later ones are made anew. Both are first
    days of a month. Of the ledger, only rows of the months to be written are
    read.
    """
    table = statement_table(store)
    held = table.partitions()
    kept = [month for month in held if since is None or month < since]
    rows = ledger.where(F.col("date") < ntz_literal(dt.datetime.combine(next_month(last), dt.time())))
    if kept:
        if kept[-1] >= last:
            return []
        rows = rows.where(F.col("date") >= ntz_literal(dt.datetime.combine(next_month(kept[-1]), dt.time())))
        prices = prices.where(F.col("date") >= date_literal(next_month(kept[-1])))
    made = statements(monthly_flows(rows), table.read(kept[-1:]), prices, last)
    return table.replace_partitions(made, [month for month in held if month not in kept])
