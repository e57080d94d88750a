"""Checks of what the ledger says was paid against market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinfold.operators.ingest import daily_points
from coinfold.operators.performance import is_price
from coinfold.operators.scan import block_count, ordinal_within
from coinfold.schemas import AMOUNT

# A stated value is suspicious beyond this factor of the market's, either way.
FACTOR = 2


def ledger_price_audit(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """``(date, leg, currency, quantity, stated_value, market_value, finding)`` of suspicious ledger legs.

    A leg is ``missing`` its value, or states one that is more than twice
    (``high``) or less than half (``low``) the market's on its day. What came
    in for exactly 0 is an airdrop. Legs without a quantity or a price are not
    judged, nor is the money of account, USD in any letter case.
    """
    legs = F.array(
        F.struct(
            F.lit("received").alias("leg"),
            F.col("received_currency").alias("currency"),
            F.col("received_quantity").alias("quantity"),
            F.col("received_cost_basis").alias("stated_value"),
        ),
        F.struct(
            F.lit("sent").alias("leg"),
            F.col("sent_currency").alias("currency"),
            F.col("sent_quantity").alias("quantity"),
            (F.col("sent_cost_basis") + F.col("realized_return")).cast(AMOUNT).alias("stated_value"),
        ),
    )
    judged = ledger.select("date", F.inline(legs)).where((F.col("quantity") > 0) & (F.lower("currency") != "usd"))
    priced = judged.join(
        prices.where(is_price(F.col("price"))).select(F.col("symbol").alias("_symbol"), F.col("date").alias("_day"), "price"),
        (F.lower("currency") == F.col("_symbol")) & (F.to_date(judged["date"]) == F.col("_day")),
    ).withColumn("market_value", F.col("quantity").cast("double") * F.col("price"))
    stated = F.col("stated_value").cast("double")
    airdrop = (F.col("leg") == "received") & (F.col("stated_value") == 0)
    finding = (
        F.when(stated.isNull(), "missing")
        .when(stated > FACTOR * F.col("market_value"), "high")
        .when((stated < F.col("market_value") / FACTOR) & ~airdrop, "low")
    )
    columns = ["date", "leg", "currency", "quantity", "stated_value", "market_value"]
    return priced.select(*columns, finding.alias("finding")).where(F.col("finding").isNotNull())


def ticker_price_fit(ledger: DataFrame, catalog: DataFrame, chart_responses: DataFrame, mappings: DataFrame) -> DataFrame:
    """``(symbol, id, name, stored, trades, misfit)`` of every coin that shares a received ticker with others.

    ``misfit`` is the median factor between what was paid and the coin's price
    that day, 1 being perfect, over the ``trades`` that have both. The median
    is exact and found by numbering the trades in blocks, so a ticker with
    most of the trades is not gathered into one task.
    """
    received = ledger.where(F.col("received_currency").isNotNull()).select(
        F.lower("received_currency").alias("symbol"), F.to_date("date").alias("date"), "received_quantity", "received_cost_basis")
    shared = catalog.groupBy("symbol").count().where(F.col("count") > 1).select("symbol")
    candidates = catalog.join(shared, "symbol").join(received.select("symbol").distinct(), "symbol")

    paid = F.col("received_cost_basis").cast("double") / F.col("received_quantity").cast("double")
    trades = received.where((F.col("received_quantity") > 0) & (F.col("received_cost_basis") > 0)).select("symbol", "date", paid.alias("paid"))
    prices = daily_points(chart_responses).where(F.col("price") > 0).select(F.col("coin_id").alias("id"), "date", "price")
    fits = trades.join(candidates.select("symbol", "id"), "symbol").join(prices, ["id", "date"]).select(
        "id", (F.greatest("paid", "price") / F.least("paid", "price")).alias("misfit"))
    placed = ordinal_within(fits, "id", ["misfit"], "place", block_count(fits))
    counted = placed.groupBy("id").agg(F.count(F.lit(1)).alias("trades"))
    # The middle one of an odd number, else the middle two.
    middle = F.col("place").isin(F.floor((F.col("trades") + 1) / 2), F.floor(F.col("trades") / 2) + 1)
    medians = placed.join(counted, "id").where(middle).groupBy("id").agg(F.max("trades").alias("trades"), F.avg("misfit").alias("misfit"))

    mapped = mappings.select("symbol", F.col("id").alias("_mapped"))
    return candidates.join(mapped, "symbol", "left").join(medians, "id", "left").select(
        "symbol",
        "id",
        "name",
        F.coalesce(F.col("_mapped") == F.col("id"), F.lit(False)).alias("stored"),
        F.coalesce("trades", F.lit(0)).alias("trades"),
        "misfit",
    )
