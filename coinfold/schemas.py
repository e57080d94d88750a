"""Fixed schemas of the stored and landed tables; nothing is ever inferred.

Amounts (quantities, cost bases, returns) are exact ``DECIMAL(38,18)``;
prices and market measures are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 18)

LEDGER = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("received_quantity", AMOUNT),
        T.StructField("received_currency", T.StringType()),
        T.StructField("received_cost_basis", AMOUNT),
        T.StructField("sent_quantity", AMOUNT),
        T.StructField("sent_currency", T.StringType()),
        T.StructField("sent_cost_basis", AMOUNT),
        T.StructField("fee_amount", AMOUNT),
        T.StructField("fee_currency", T.StringType()),
        T.StructField("fee_cost_basis", AMOUNT),
        T.StructField("realized_return", AMOUNT),
        T.StructField("fee_realized_return", AMOUNT),
    ]
)

# Landed pages of the coin list and of the market listing.
PAGED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Landed daily charts, one request per coin id.
CHART_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SYMBOL_TO_ID = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("id", T.StringType())])

# Outcome of resolving each ledger ticker: status is cached, unique, override, ambiguous or unknown.
TICKER_RESOLUTION = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("id", T.StringType()), T.StructField("status", T.StringType())]
)

CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)

# Market measures stored as bigint, then as double; missing ones are stored as 0.
SNAPSHOT_BIGINT_MEASURES = ["market_cap", "fully_diluted_valuation", "total_volume"]
SNAPSHOT_DOUBLE_MEASURES = [
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
    "price_change_percentage_1h_in_currency",
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_14d_in_currency",
    "price_change_percentage_30d_in_currency",
    "price_change_percentage_200d_in_currency",
    "price_change_percentage_1y_in_currency",
]
SNAPSHOT_TIMESTAMPS = ["ath_date", "atl_date", "last_updated"]

# Column order of the snapshot as the snapshot load writes it.
SNAPSHOT_COLUMNS = [
    "id",
    "symbol",
    "name",
    "image",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "fully_diluted_valuation",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "ath_date",
    "atl",
    "atl_change_percentage",
    "atl_date",
    "roi",
    "last_updated",
    "price_change_percentage_1h_in_currency",
    "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_14d_in_currency",
    "price_change_percentage_30d_in_currency",
    "price_change_percentage_200d_in_currency",
    "price_change_percentage_1y_in_currency",
]


def _snapshot_type(name: str) -> T.DataType:
    if name in ("id", "symbol", "name", "image"):
        return T.StringType()
    if name == "market_cap_rank":
        return T.IntegerType()
    if name in SNAPSHOT_BIGINT_MEASURES:
        return T.LongType()
    if name in SNAPSHOT_TIMESTAMPS:
        return T.TimestampType()
    return T.DoubleType()


MARKET_SNAPSHOT = T.StructType([T.StructField(c, _snapshot_type(c)) for c in SNAPSHOT_COLUMNS])

# Stored-table length limits, in characters.
LEDGER_TEXT_LIMIT = 80
SNAPSHOT_TEXT_LIMITS = {"id": 50, "symbol": 10, "name": 100, "image": 255}
USER_COINS_TEXT_LIMIT = 80

TABLE_SCHEMAS = {
    "ledger": LEDGER,
    "catalog_responses": PAGED_RESPONSES,
    "market_responses": PAGED_RESPONSES,
    "chart_responses": CHART_RESPONSES,
    "user_coins": SYMBOL_TO_ID,
    "overrides": SYMBOL_TO_ID,
    "price_history": PRICE_HISTORY,
    "market_snapshot": MARKET_SNAPSHOT,
    "catalog": CATALOG,
}
