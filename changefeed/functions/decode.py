"""Decode landed messages into typed wire-event columns.

Decoding never fails and never loses a row: a body that is null, empty, not
JSON or not a JSON object yields seven null fields; a member of the wrong JSON
kind yields a null field while the other members are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, VariantType

from changefeed.schemas import WIRE_SCHEMA

# Accepted event-time text: a date, optionally 'T' or a space and HH:MM with
# optional :SS and fraction, optionally a 'Z' or +-HH:MM zone; blanks around it
# are ignored.  Groups: 1 date, 2 HH:MM, 3 :SS[.fraction], 4 zone.
EVENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\s*$"
)


# Text that a wrong member may leave in a text field: an object, a list, or a
# number that the parser writes in its own way, such as 1.5 for 1.50.
INEXACT_TEXT = r"^(?:[\[{]|0$|-?\d+[.eE]|-?Inf|NaN)"
# Everything up to a number outside quotes, and the number.
BARE_NUMBER = r'\G((?:[^"\-0-9]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_wire(value: Column, schema: StructType = WIRE_SCHEMA) -> Column:
    """Parse a message body against a fixed schema; null unless the whole body is one valid JSON object.

    The parser stops after the first value and so accepts text behind it.  The
    body is therefore parsed as the first of two list members, and counts only
    if the second is found right after it.  That one is a hash of the body,
    which the body itself can't hold.

    A text field takes text, or the literal of a number or boolean; an object or
    a list there gives null.
    """
    text = value.cast("string")
    mark = F.xxhash64(text)
    body = F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]"))
    marked = StructType([*schema.fields, StructField("_end", LongType())])
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    members = F.array(F.from_json(body, ArrayType(marked), strict))
    whole = F.transform(
        members, lambda m: F.when((F.size(m) == 2) & (F.get(m, F.lit(1))["_end"] == mark), F.get(m, F.lit(0)))
    )

    def exact(row: Column, name: str) -> Column:
        found = row[name]
        return F.when(found.rlike(INEXACT_TEXT), literal_text(text, name)).otherwise(found)

    def fields(row: Column) -> Column:
        texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
        return F.when(
            row.isNotNull(), F.struct(*[(exact(row, n) if n in texts else row[n]).alias(n) for n in schema.names])
        )

    return F.get(F.transform(whole, fields), F.lit(0))


def _member(text: Column, name: str) -> Column:
    """One member of a JSON object with its kind."""
    return F.from_json(text, StructType([StructField(name, VariantType())]))[name]


def _numbers_as_text(text: Column) -> Column:
    """A message body with its numbers in quotes, so that their literals can be read."""
    return F.regexp_replace(text, BARE_NUMBER, '$1"$2"')


def literal_text(text: Column, name: str) -> Column:
    """A member's text, or a number's or boolean's literal as it stands in the body; else null."""
    member = _member(_numbers_as_text(text), name)
    nested = F.schema_of_variant(member).rlike("^(?:OBJECT|ARRAY)")
    return F.when(~nested, F.try_variant_get(member, "$", "string"))


def is_boolean(value: Column, name: str) -> Column:
    """Whether a member of a message body is true or false."""
    return F.coalesce(F.schema_of_variant(_member(value.cast("string"), name)) == "BOOLEAN", F.lit(False))


def event_time_from_text(text: Column) -> Column:
    """Parse event-time text to a UTC instant, or null when it does not match.

    Text with no zone is taken as UTC, so the result does not depend on the
    session time zone.  Impossible dates or clock times also give null.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, EVENT_TIME_PATTERN, i)

    canonical = F.concat(
        part(1),
        F.lit("T"),
        F.coalesce(F.nullif(part(2), F.lit("")), F.lit("00:00")),
        F.coalesce(F.nullif(part(3), F.lit("")), F.lit(":00")),
        F.coalesce(F.nullif(part(4), F.lit("")), F.lit("Z")),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(canonical))


def body_is_object(value: Column) -> Column:
    """True when the body is a valid JSON object, false otherwise (never null)."""
    keys = F.json_object_keys(value.cast("string"))
    return F.coalesce(keys.isNotNull() & parse_wire(value).isNotNull(), F.lit(False))


def decode_messages(
    messages: DataFrame,
    value_col: str = "value",
    keep: Iterable[str] = ("kafka_partition", "kafka_offset"),
    schema: StructType = WIRE_SCHEMA,
    raw_time_col: str | None = None,
) -> DataFrame:
    """Typed wire-event columns for every message, plus the ``keep`` columns.

    ``raw_time_col`` optionally keeps the event-time text as sent.
    """
    # The parse sits behind a one-element explode: filters on decoded fields
    # cannot be pushed below a generator, so each body is parsed once instead
    # of once more per field a later filter tests.
    parsed = F.explode(F.array(parse_wire(F.col(value_col), schema))).alias("_wire")
    fields = [name for name in schema.fieldNames()]
    cols = [F.col(c) for c in keep]
    for name in fields:
        if name == "event_time":
            cols.append(event_time_from_text(F.col("_wire.event_time")).alias("event_time"))
        else:
            cols.append(F.col(f"_wire.{name}").alias(name))
    if raw_time_col:
        cols.append(F.col("_wire.event_time").alias(raw_time_col))
    return messages.select(*keep, parsed).select(*cols)


def nested_text(value: Column, literal: Column, name: str) -> Column:
    """A text member of the variant object ``value``; ``literal`` is the same object with its numbers as text."""
    member, path = F.try_variant_get(value, f"$.{name}", "variant"), f"$.{name}"
    kind = F.schema_of_variant(member)
    numeric = kind.rlike("^(?:BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(numeric, F.try_variant_get(literal, path, "string")).when(
        kind.isin("STRING", "BOOLEAN"), F.try_variant_get(value, path, "string")
    )


def nested_integer(value: Column, name: str) -> Column:
    """An integer member of the variant object ``value``; null for any other kind, ``2.0`` and ``"2"`` included."""
    whole = F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")) == "BIGINT"
    return F.when(whole, F.try_variant_get(value, f"$.{name}", "bigint"))


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def order_items(body: Column) -> Column:
    """The ordered items of a message body as (sku, qty), in their order; an element that is no object is null."""
    text = body.cast("string")
    elements = F.try_variant_get(_member(text, "items"), "$", "array<variant>")
    literals = F.try_variant_get(_member(_numbers_as_text(text), "items"), "$", "array<variant>")

    def item(element: Column, i: Column) -> Column:
        sku = nested_text(element, F.get(literals, i), "sku")
        return F.when(_is_object(element), F.struct(sku.alias("sku"), nested_integer(element, "qty").alias("qty")))

    return F.transform(elements, item)


def shipping_details(body: Column) -> Column:
    """Carrier and tracking number of a message body; null unless its ``shipping`` is an object."""
    text = body.cast("string")
    value, literal = _member(text, "shipping"), _member(_numbers_as_text(text), "shipping")
    names = ("carrier", "tracking_no")
    return F.when(_is_object(value), F.struct(*(nested_text(value, literal, name).alias(name) for name in names)))
