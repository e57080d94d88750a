"""Loads of landed API responses: coin catalog, market snapshot and daily charts.

A landed response is a row ``(response_id, [coin_id,] fetched_at, status, body)``.
A response is accepted when its status is 200 and its body is JSON of the
expected shape (an array for the catalog and market pages, an object for a
chart); every other response is rejected with reason ``status`` or
``unparseable`` and changes no stored data.

Responses may land twice; copies are identical, so the keyed "latest wins"
aggregations below absorb them without first shuffling whole bodies, and the
small reject listings are de-duplicated instead. Bodies are parsed once, on
the map side, with ``from_json`` against fixed schemas.

Per key, the entry from the latest ``fetched_at`` wins, then the largest
``response_id``, then the last array position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinfold.functions.parsing import (
    exceeds_bigint,
    finite,
    has_bad_number,
    is_bad_timestamp,
    iso_timestamp,
    json_string,
    looks_like_array,
    looks_like_object,
    measure,
    rounded_bigint,
    whole_json,
    with_parsed,
)
from coinfold.functions.timeutil import day_of_epoch_ms
from coinfold.schemas import (
    SNAPSHOT_BIGINT_MEASURES,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_DOUBLE_MEASURES,
    SNAPSHOT_TEXT_LIMITS,
    SNAPSHOT_TIMESTAMPS,
)
from coinfold.sinks.store import latest_per_key

LATEST_FIRST = ["fetched_at", "response_id", "position"]

CATALOG_FIELDS = ["id", "symbol", "name"]

# Other market fields are read as text, so that numeric text and "n/a" can be told apart.
_MARKET_STRINGS = ["id", "symbol", "name", "image"]
_MARKET_TEXTS = [c for c in SNAPSHOT_COLUMNS if c not in (*_MARKET_STRINGS, "price_change_percentage_24h_in_currency")]
# Points as text too: one that is no number leaves its value empty instead of refusing the chart.
CHART_ARRAYS = ["prices", "market_caps", "total_volumes"]
CHART_BODY = f"struct<body:struct<{','.join(f'{c}:array<array<string>>' for c in CHART_ARRAYS)}>,_corrupt_record:string>"


def _status_reason(responses: DataFrame, parsed_ok: Column) -> Column:
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~parsed_ok, F.lit("unparseable"))
    )


# -- coin catalog -----------------------------------------------------------


def _with_catalog_fields(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the catalog fields of the element ``e``, each read once."""
    fields = F.struct(*[json_string(F.col("e"), c).alias(c) for c in CATALOG_FIELDS])
    return with_parsed(rows, keep, fields, "f").select(*keep, "f.*")


def _with_market_fields(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and every market field of the element ``e``, each read once.

    One struct conversion reads all measures as text; ``roi_percentage`` is the percentage inside ``roi``.
    """
    fields = F.struct(
        *[json_string(F.col("e"), c).alias(c) for c in _MARKET_STRINGS],
        F.try_variant_get("e", "$", "struct<" + ",".join(f"{c}:string" for c in _MARKET_TEXTS) + ">").alias("texts"),
        F.try_variant_get("e", "$.roi.percentage", "string").alias("roi_percentage"),
    )
    strings = [f"f.{c}" for c in (*_MARKET_STRINGS, "roi_percentage")]
    return with_parsed(rows, keep, fields, "f").select(*keep, *strings, *[f"f.texts.{c}" for c in _MARKET_TEXTS])


def _parse_array(responses: DataFrame) -> DataFrame:
    """Responses with ``items`` (the parsed array) and ``reason`` (NULL when accepted).

    Elements stay variants, so one odd element never costs its page.
    """
    parsed = with_parsed(
        responses,
        ["response_id", "fetched_at", "status"],
        F.when(looks_like_array(F.col("body")), whole_json(F.col("body"), "array<variant>")),
        "items",
    )
    ok = F.col("items").isNotNull()
    return parsed.withColumn("reason", _status_reason(parsed, ok))


def _page_rows(responses: DataFrame) -> DataFrame:
    """``(response_id, reason, position, e)`` from one parse of each page.

    A refused page gives one row with its ``reason`` and NULL ``position``;
    an accepted page gives one row per element with NULL ``reason``. The
    outer explode also gives one NULL row for an accepted empty page, which
    is dropped.
    """
    triaged = _parse_array(responses)
    rows = triaged.select(
        "response_id",
        "reason",
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("items"))).alias("position", "e"),
    )
    return rows.where(F.col("reason").isNotNull() | F.col("position").isNotNull())


def catalog_entries(responses: DataFrame) -> DataFrame:
    """Every element of accepted catalog pages: ``(response_id, fetched_at, position, id, symbol, name)``."""
    accepted = _parse_array(responses).where(F.col("reason").isNull())
    rows = accepted.select("response_id", "fetched_at", F.posexplode("items").alias("position", "e"))
    return _with_catalog_fields(rows, ["response_id", "fetched_at", "position"])


def _catalog_entry_valid() -> Column:
    return F.col("id").isNotNull() & F.col("symbol").isNotNull() & F.col("name").isNotNull()


def catalog_from_responses(responses: DataFrame) -> DataFrame:
    """The coin catalog ``(id, symbol, name)``, one row per id; strings kept exactly as given."""
    valid = catalog_entries(responses).where(_catalog_entry_valid())
    return latest_per_key(valid, ["id"], LATEST_FIRST).select("id", "symbol", "name")


def catalog_versions(responses: DataFrame) -> DataFrame:
    """``(id, symbol, name, valid_from, valid_to)``: every symbol and name a coin has carried, in unbroken runs of fetches.

    A run starts with the first fetch that shows these values after none or
    others, so a return to earlier ones is a new version; ``valid_to`` is the
    start of the coin's next version, NULL for the latest. Fetches without the
    coin end nothing.
    """
    fetched = latest_per_key(
        catalog_entries(responses).where(_catalog_entry_valid()), ["id", "fetched_at"], ["response_id", "position"])
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    values = F.struct("symbol", "name")
    started = fetched.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_changed")
    return started.select(
        "id", "symbol", "name", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"))


def catalog_rejects(responses: DataFrame) -> DataFrame:
    """Refused catalog responses and entries: ``(response_id, position, id, reason)``."""
    rows = _with_catalog_fields(_page_rows(responses), ["response_id", "reason", "position"])
    entry_reason = F.when(F.col("reason").isNull() & ~_catalog_entry_valid(), F.lit("missing_field"))
    found = rows.select("response_id", "position", "id", F.coalesce(F.col("reason"), entry_reason).alias("reason"))
    return found.where(F.col("reason").isNotNull()).distinct()


# -- market snapshot --------------------------------------------------------


def market_elements(responses: DataFrame) -> DataFrame:
    """Every coin object of accepted market pages, fields as text, with its reject reason."""
    accepted = _parse_array(responses).where(F.col("reason").isNull())
    rows = accepted.select("response_id", "fetched_at", F.posexplode("items").alias("position", "e"))
    elements = _with_market_fields(rows, ["response_id", "fetched_at", "position"])
    return elements.withColumn("reject_reason", _element_reason())


def _element_reason() -> Column:
    """Why a coin object of an accepted market page is refused; NULL when it is stored."""
    too_long = F.lit(False)
    for column, limit in SNAPSHOT_TEXT_LIMITS.items():
        too_long = too_long | (F.coalesce(F.length(column), F.lit(0)) > limit)
    measures = SNAPSHOT_BIGINT_MEASURES + SNAPSHOT_DOUBLE_MEASURES
    bad_number = has_bad_number(*[F.col(c) for c in measures], F.col("roi_percentage"))
    for column in SNAPSHOT_BIGINT_MEASURES:
        bad_number = bad_number | exceeds_bigint(F.col(column))
    bad_time = F.lit(False)
    for column in SNAPSHOT_TIMESTAMPS:
        bad_time = bad_time | is_bad_timestamp(F.col(column))
    return (
        F.when(F.col("id").isNull(), "no_id")
        .when(too_long, "too_long")
        .when(bad_number, "bad_number")
        .when(bad_time, "bad_timestamp")
    )


def _snapshot_row(elements: DataFrame) -> DataFrame:
    converted = []
    for c in SNAPSHOT_COLUMNS:
        if c in ("id", "symbol", "name", "image"):
            converted.append(F.col(c))
        elif c == "market_cap_rank":
            converted.append(F.col(c).try_cast("int").alias(c))
        elif c in SNAPSHOT_BIGINT_MEASURES:
            converted.append(rounded_bigint(F.col(c)).alias(c))
        elif c in SNAPSHOT_DOUBLE_MEASURES:
            converted.append(measure(F.col(c)).alias(c))
        elif c in SNAPSHOT_TIMESTAMPS:
            converted.append(iso_timestamp(F.col(c)).alias(c))
        elif c == "roi":
            converted.append(
                F.when(F.col("roi").isNotNull(), measure(F.col("roi_percentage"))).alias("roi")
            )
        else:  # requested but never stored
            converted.append(F.lit(None).cast("double").alias(c))
    return elements.select("fetched_at", "response_id", "position", *converted)


def snapshot_from_responses(responses: DataFrame) -> DataFrame:
    """The 33-column market snapshot, one row per id, from accepted market pages."""
    valid = _snapshot_row(market_elements(responses).where(F.col("reject_reason").isNull()))
    return latest_per_key(valid, ["id"], LATEST_FIRST).select(*SNAPSHOT_COLUMNS)


def snapshot_rejects(responses: DataFrame) -> DataFrame:
    """Refused market responses and coin objects: ``(response_id, position, id, reason)``."""
    rows = _with_market_fields(_page_rows(responses), ["response_id", "reason", "position"])
    element_reason = F.when(F.col("reason").isNull(), _element_reason())
    found = rows.select("response_id", "position", "id", F.coalesce(F.col("reason"), element_reason).alias("reason"))
    return found.where(F.col("reason").isNotNull()).distinct()


def top_by_market_cap(snapshot: DataFrame, k: int | None) -> DataFrame:
    """The ``k`` rows with the largest market cap, ties by id; ``k=None`` keeps all."""
    ordered = snapshot.orderBy(F.desc("market_cap"), F.asc("id"))
    return ordered.limit(k) if k is not None else ordered


# -- daily charts -----------------------------------------------------------


def _odd_chart(text: Column) -> Column:
    """The chart in ``text`` whose parts have unexpected shapes; what is no array of pairs counts as absent. NULL if not JSON."""
    body = F.try_parse_json(text)

    def pairs(name: str) -> Column:
        listed = F.try_variant_get(body, f"$.body.{name}", "array<variant>")
        return F.transform(listed, lambda pair: F.try_variant_get(pair, "$", "array<string>")).alias(name)

    return F.when(body.isNotNull(), F.struct(*[pairs(name) for name in CHART_ARRAYS]))


def _parse_chart(responses: DataFrame) -> DataFrame:
    """Responses with ``chart`` (its three arrays) and ``reason`` (NULL when accepted).

    The fixed schema is fast but refuses a whole body for one odd value, so a
    refused body is read a second time, value by value.
    """
    columns = ["response_id", "coin_id", "fetched_at", "status"]
    strict = with_parsed(
        responses,
        columns,
        F.when(looks_like_object(F.col("body")), F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), CHART_BODY)),
        "strict",
    )
    refused = F.col("strict._corrupt_record")
    chart = F.when(refused.isNull(), F.col("strict.body")).when(F.col("status") == 200, _odd_chart(refused))
    parsed = with_parsed(strict, columns, chart, "chart")
    return parsed.withColumn("reason", _status_reason(parsed, F.col("chart").isNotNull()))


def chart_rejects(responses: DataFrame) -> DataFrame:
    """Refused chart responses: ``(response_id, coin_id, fetched_at, status, reason)``."""
    return (
        _parse_chart(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "coin_id", "fetched_at", "status", "reason")
    )


def chart_points(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily points of accepted charts: ``(coin_id, fetched_at, response_id, position, date, price, ...)``.

    ``date`` is the calendar day of the point's timestamp in zone ``tz``.

    Position ``i`` of ``prices`` sets the point and its day; market cap and
    volume come from position ``i`` of their arrays, NULL past their end.
    Points are built inside one array per chart, so the other arrays are not
    copied onto every exploded row.
    """
    accepted = _parse_chart(responses).where(F.col("reason").isNull())
    caps = F.col("chart.market_caps")
    vols = F.col("chart.total_volumes")
    points = F.transform(
        F.col("chart.prices"),
        lambda pair, i: F.struct(
            i.alias("position"),
            day_of_epoch_ms(finite(F.get(pair, 0)), tz).alias("date"),
            finite(F.get(pair, 1)).alias("price"),
            finite(F.get(F.get(caps, i), 1)).alias("market_cap"),
            finite(F.get(F.get(vols, i), 1)).alias("total_volume"),
        ),
    )
    return (
        accepted.select("coin_id", "fetched_at", "response_id", F.inline(points))
        .where(F.col("date").isNotNull())
    )


def daily_points(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """The latest point of each coin and day: ``(coin_id, date, price, market_cap, total_volume)``."""
    latest = (
        chart_points(responses, tz)
        .groupBy("coin_id", "date")
        .agg(
            F.max_by(
                F.struct("price", "market_cap", "total_volume"),
                F.struct("fetched_at", "response_id", "position"),
            ).alias("p")
        )
    )
    return latest.select("coin_id", "date", "p.*")


def history_from_responses(responses: DataFrame, mappings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Daily ``(symbol, date, price, market_cap, total_volume)`` per mapped ticker.

    The latest point per (coin id, day) is chosen before the join, so at most
    one row per coin and day meets the mappings; a symbol maps to one id, so
    the result has one row per (symbol, date).
    """
    ids = mappings.where(F.col("id").isNotNull()).select("symbol", F.col("id").alias("coin_id"))
    return daily_points(responses, tz).join(ids, "coin_id").select("symbol", "date", "price", "market_cap", "total_volume")


# -- all rejects ------------------------------------------------------------


def payload_rejects(catalog: DataFrame, markets: DataFrame, charts: DataFrame) -> DataFrame:
    """Every refused response once: ``(source, response_id, coin_id, fetched_at, status, reason)``."""
    cols = ["source", "response_id", "coin_id", "fetched_at", "status", "reason"]

    def paged(df: DataFrame, source: str) -> DataFrame:
        return (
            _parse_array(df)
            .where(F.col("reason").isNotNull())
            .select(
                F.lit(source).alias("source"),
                "response_id",
                F.lit(None).cast("string").alias("coin_id"),
                "fetched_at",
                "status",
                "reason",
            )
        )

    chart = _parse_chart(charts).where(F.col("reason").isNotNull()).select(
        F.lit("chart").alias("source"), "response_id", "coin_id", "fetched_at", "status", "reason"
    )
    rejects = (
        paged(catalog, "catalog")
        .unionByName(paged(markets, "markets"))
        .unionByName(chart)
    )
    return rejects.dropDuplicates(["source", "response_id"]).select(*cols)
