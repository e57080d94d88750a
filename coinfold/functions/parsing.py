"""Column functions for landed JSON: shape tests, lenient numbers, ISO-8601 times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"\s*[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?\s*"


def looks_like_array(body: Column) -> Column:
    """The body's first non-blank character opens a JSON array."""
    return body.rlike(r"^\s*\[")


def looks_like_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{")


def finite(text: Column) -> Column:
    """Text as a double, NULL unless it is a finite number; cheaper than a pattern, for long arrays."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def whole_json(body: Column, schema: str) -> Column:
    """The body read as ``schema``; NULL if it is not that JSON value alone, such as when text follows it."""
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"struct<body:{schema}>").getField("body")


def json_string(element: Column, field: str) -> Column:
    """A field of a JSON object that holds a string; other kinds of values are NULL."""
    value = F.try_variant_get(element, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(element, f"$.{field}", "string"))


def has_bad_number(*texts: Column) -> Column:
    """Whether any text present is not a plain, finite decimal number (``"n/a"``, ``"NaN"``, ``""``).

    The texts are joined and tested by one pattern: a pattern for each of them
    makes generated code too large to be compiled well.
    """
    return ~F.concat_ws("|", F.lit("0"), *texts).rlike(f"^{_NUMBER}(?:\\|{_NUMBER})*+$")


def exceeds_bigint(text: Column) -> Column:
    """Whether a number's text is too large for a whole-number measure."""
    return F.coalesce(F.abs(text.try_cast("double")) >= float(2**63), F.lit(False))


def measure(text: Column) -> Column:
    """A market measure: missing or NULL becomes 0, numeric text is read as its number."""
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def rounded_bigint(text: Column) -> Column:
    """A whole-number measure: round half away from zero, missing becomes 0."""
    return F.round(measure(text), 0).try_cast("bigint")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text as an instant (a ``Z`` or offset suffix is honoured); NULL if it fails.

    Text without a full date is refused: a time alone would be read as today's.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def is_bad_timestamp(text: Column) -> Column:
    return text.isNotNull() & iso_timestamp(text).isNull()


def with_parsed(df: DataFrame, keep: Sequence[str], parsed: Column, name: str) -> DataFrame:
    """``df``'s ``keep`` columns plus ``parsed`` as column ``name``, evaluated once per row.

    A filter on a projected column is pushed below the projection by copying
    the column's expression into it, and an explode adds such a filter of its
    own (``size(items) > 0``). For a ``from_json`` column every copy parses the
    body again. Emitting the value from a one-row generator turns it into an
    attribute that the optimizer cannot copy, so each body is parsed once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))
