"""Booking event schema, message decoding and validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.text import quoted
from roomtally.sources.schemas import PAYMENT_METHODS, ROOM_TYPES

# All event fields are required. The price is a JSON number and the rest are strings.
EVENT_FIELDS = (
    "booking_id",
    "timestamp",
    "user_id",
    "hotel_name",
    "room_type",
    "check_in_date",
    "check_out_date",
    "total_price_usd",
    "payment_method",
    "country_of_user",
)
PRICE = "total_price_usd"
ALLOWED_VALUES = {"room_type": ROOM_TYPES, "payment_method": PAYMENT_METHODS}

# SQL validation predicate for each field.
FIELD_RULES = {
    **{name: f"{name} IS NOT NULL" for name in EVENT_FIELDS},
    **{name: f"{name} IN {values}" for name, values in ALLOWED_VALUES.items()},
    PRICE: f"{PRICE} >= 0",
}

# SQL expression for the sorted, comma-separated names of the fields that fail validation.
BAD_FIELDS = "concat_ws(',', {})".format(
    ", ".join(
        f"IF({rule}, NULL, '{name}')" for name, rule in sorted(FIELD_RULES.items())
    )
)

# Message timestamps are ISO 8601 in UTC, with microseconds and a numeric offset.
JSON_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}

EVENT_COLUMNS = tuple(
    "event_timestamp" if name == "timestamp" else name for name in EVENT_FIELDS
)
LOG_ORDER = ("received_at", "message_id")

NOT_AN_OBJECT = "payload is not one JSON object"
SCHEMA_FAILURE = "schema validation failed: "

# Parsing JSON values as STRING loses their original types. To identify actual strings, this marker
# is prepended to every string in the payload, including field names, before parsing.
STRING_MARKER = "$"
_JSON_STRING = r'"((?:[^"\\]++|\\[\s\S])*+"?)'

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "malformed",
}

# Pre-validation hook that takes and returns a field's (name, value), including string markers.
Repair = Callable[[Column, Column], tuple[Column, Column]]


def decode_messages(messages: DataFrame, repair: Repair | None = None) -> DataFrame:
    """Parse and validate each payload, adding the event columns, ``bad_fields`` and ``error``.

    ``error`` is null if and only if the message is valid. ``bad_fields`` alphabetically lists the
    fields that are missing, null, of the wrong type or out of range, and ``error`` gives the reason
    for each. ``bad_fields`` is null if the payload is not a JSON object. Extra fields are ignored,
    and duplicate keys resolve to the last value.
    """
    parsed = _with_json_fields(messages)
    if repair:
        repaired = F.transform(
            "_fields", lambda field: F.struct(*repair(field.key, field.value))
        )
        parsed = parsed.withColumn(
            "_fields", repaired.cast(parsed.schema["_fields"].dataType)
        )
    # The generator blocks predicate pushdown, so filters cannot make Spark decode a field again.
    inlined = parsed.selectExpr(
        "*", "inline(array(struct(_fields.key, _fields.value))) AS (_k, _v)"
    )
    positions = [
        f"int(array_position(_k, '{STRING_MARKER}{n}')) AS _at_{n}"
        for n in EVENT_FIELDS
    ]
    errors_sql = ", ".join(map(_field_error_sql, sorted(EVENT_FIELDS)))
    error_expr = f"""
        CASE WHEN bad_fields IS NULL THEN '{NOT_AN_OBJECT}'
             WHEN bad_fields <> '' THEN '{SCHEMA_FAILURE}' || concat_ws(', ', {errors_sql})
        END AS error
    """
    return (
        inlined.selectExpr("*", *positions)
        .selectExpr("*", *map(_typed_field_sql, EVENT_FIELDS))
        .selectExpr(
            "*", f"explode(array(IF(_k IS NULL, NULL, {BAD_FIELDS}))) AS bad_fields"
        )
        .selectExpr(
            *map(quoted, messages.columns), *EVENT_FIELDS, "bad_fields", error_expr
        )
        .withColumnRenamed("timestamp", "event_timestamp")
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages, dropping the payload and validation columns."""
    return decoded.filter("error IS NULL").drop("payload", "bad_fields", "error")


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have an error."""
    return decoded.filter("error IS NOT NULL")


def field_errors(rejected: DataFrame) -> DataFrame:
    """Explode each rejected message's validation error into ``field`` and ``reason`` rows."""
    reasons = f"str_to_map(substring(error, {len(SCHEMA_FAILURE) + 1}), ', ', ': ')"
    explode_expr = (
        f"explode_outer(IF(bad_fields IS NULL, NULL, {reasons})) AS (field, reason)"
    )
    per_field = rejected.filter("bad_fields IS DISTINCT FROM ''").selectExpr(
        "*", explode_expr
    )
    return per_field.fillna({"reason": "not_an_object"})


def _with_json_fields(messages: DataFrame) -> DataFrame:
    """Add ``_fields``, the payload's key-value entries in reverse order, with string markers.

    The column is null unless the payload is exactly one JSON object. Spark ignores text after the
    first JSON value, so the payload is wrapped in an array where only a sentinel may follow it.
    The sentinel's key has no string marker, so the payload cannot spoof it.
    """
    marked = F.regexp_replace("payload", _JSON_STRING, f'"\\{STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"seal":""}]}'))
    schema = "items ARRAY<MAP<STRING, STRING>>, malformed STRING"
    parsed = messages.withColumn(
        "_parsed", F.from_json(wrapped, schema, _STANDARD_JSON)
    )
    is_well_formed = """
        _parsed.malformed IS NULL AND size(_parsed.items) = 2
        AND get(_parsed.items, 1)['seal'] IS NOT NULL
    """
    fields_expr = f"IF({is_well_formed}, reverse(map_entries(get(_parsed.items, 0))), NULL) AS _fields"
    return parsed.selectExpr("*", fields_expr)


def _typed_field_sql(name: str) -> str:
    """Build SQL for a field's value, which is null if it is missing or has the wrong JSON type."""
    value = f"get(_v, _at_{name} - 1)"
    if name == PRICE:
        # The parser puts quotes around a number that is too large for a double.
        return f"""try_cast(btrim({value}, '"') AS DOUBLE) AS {name}"""
    return f"IF(startswith({value}, '{STRING_MARKER}'), substring({value}, 2), NULL) AS {name}"


def _field_error_sql(name: str) -> str:
    """Build SQL for a field's validation error, which is null if the field is valid."""
    reason = "'not_allowed'"
    if name not in ALLOWED_VALUES:
        reason = f"IF({name} IS NULL, 'wrong_type', 'out_of_range')"
    return f"IF({FIELD_RULES[name]}, NULL, '{name}: ' || IF(_at_{name} = 0, 'missing', {reason}))"
