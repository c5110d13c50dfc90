"""Decoding of the JSON payload in broker records.

Expected payload format::

    {"symbol":"ABC","timestamp":"2025-03-02 18:02:55.103",
     "priceData":{"close":51.27,"high":51.89,"low":50.94,"open":51.31,"volume":-266.9}}

A payload must start with a standard JSON object; trailing content is ignored. Field names are
case-sensitive, and duplicate keys resolve to the last value. Numeric strings are cast to numbers,
and a numeric symbol or timestamp is read as a string. Malformed payloads never fail a job.

Every payload is parsed with the declared schema. The few that do not match it are parsed again
with all values as strings, to recover usable values and identify why the rest are invalid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from tickloom.functions.amounts import finite_or_null
from tickloom.operators.projection import with_columns_evaluated_once
from tickloom.sources.tables import PRICE_FIELDS

# The declared message schema: two string fields and a nested object containing the PRICE_FIELDS.
TEXT_FIELDS = ("symbol", "timestamp")
PRICE_OBJECT = "priceData"
MESSAGE_FIELDS = (*TEXT_FIELDS, PRICE_OBJECT)

# Fields required for a message to be usable in every analysis.
CORE_FIELDS = ("open", "close", "volume")
# Broker metadata columns: a record's position and arrival time.
RECORD_COLUMNS = ("topic", "partition_id", "record_offset", "arrived_at")
RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, arrived_at timestamp_ntz"
)
QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, payload string, reason string"
# Default input topic for jobs.
LIVE_TOPIC = "quotes"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMERIC_STRING = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
# Matches what from_json returns when it coerces an object, array, boolean or number to a string.
_MAYBE_NON_STRING = r'\A(?:[{\["]|(?:true|false|[-+.\deE]++)\z)'
_SCALAR_MARKER = "="


def message_schema(price_fields: Sequence[str] = PRICE_FIELDS) -> str:
    """Return the payload's DDL schema, restricted to the given price fields."""
    price_schema = ", ".join(f"{field}: double" for field in price_fields)
    return f"{_string_schema(TEXT_FIELDS)}, {PRICE_OBJECT} struct<{price_schema}>"


def decode(
    records: DataFrame,
    price_fields: Sequence[str] = PRICE_FIELDS,
    unknown_fields: bool = False,
) -> DataFrame:
    """Parse each record's ``payload`` into columns without dropping any rows.

    Adds ``symbol``, ``tick_time``, the ``price_fields`` (null unless finite, with volume as an
    absolute value), and the flags ``is_object`` and ``has_price_data``. If ``unknown_fields`` is
    set, also adds a column of that name listing the distinct fields not in the schema, each as a
    struct of ``in_price_data`` and ``field_name``.
    """
    payload = col("payload")
    typed = col("typed")
    matches = col("fits")
    schema_check = _matches_schema(typed)
    if unknown_fields:
        schema_check &= _has_no_unknown_fields(typed, payload, price_fields)
    fallback_message = _parse_json(
        _mark_scalars(payload), _string_schema(MESSAGE_FIELDS)
    )
    parsed_df = (
        records.withColumn("typed", _parse_json(payload, message_schema(price_fields)))
        .withColumn("fits", schema_check)
        .withColumn("message", when(~matches, fallback_message))
        .withColumn(
            "prices", _parse_json(_price_object(), _string_schema(price_fields))
        )
    )

    def extract_string(field: str) -> Column:
        return when(matches, typed[field]).otherwise(
            _unmark_scalar(col("message")[field])
        )

    def extract_number(field: str) -> Column:
        raw_value = _unmark_scalar(col("prices")[field])
        value = when(matches, typed[PRICE_OBJECT][field])
        value = value.when(
            raw_value.rlike(_NUMERIC_STRING), raw_value.try_cast("double")
        )
        return F.abs(value) if field == "volume" else value

    decoded_columns = {
        "is_object": matches | _is_parsed(col("message")),
        "has_price_data": (matches & typed[PRICE_OBJECT].isNotNull())
        | _price_object().isNotNull(),
        "symbol": extract_string("symbol"),
        "tick_time": extract_string("timestamp"),
        **{field: extract_number(field) for field in price_fields},
    }
    if unknown_fields:
        decoded_columns["unknown_fields"] = when(matches, array()).otherwise(
            _unknown_fields()
        )
    return (
        with_columns_evaluated_once(parsed_df, decoded_columns)
        .select(*records.columns, *decoded_columns)
        .withColumns({field: finite_or_null(col(field)) for field in price_fields})
    )


def rejection_reason(required_fields: Sequence[str] = CORE_FIELDS) -> Column:
    """Return why a decoded record fails validation for ``required_fields``, or null if valid."""
    payload = col("payload")
    is_blank = payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z")
    reason = (
        when(~col("is_object"), when(is_blank, "empty").otherwise("malformed"))
        .when(col("symbol").isNull(), "no_symbol")
        .when(~col("has_price_data"), "no_price_data")
    )
    for field in required_fields:
        reason_code = "bad_volume" if field == "volume" else "bad_price"
        reason = reason.when(col(field).isNull(), reason_code)
    return reason


def _parse_json(json: Column, schema: str) -> Column:
    return from_json(json, f"{schema}, unreadable string", _STRICT_JSON_OPTIONS)


def _is_parsed(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["unreadable"].isNull()


def _matches_schema(typed: Column) -> Column:
    """Check that each declared field is missing, null or unambiguously of its declared type."""
    matches = _is_parsed(typed)
    for field in TEXT_FIELDS:
        matches &= typed[field].isNull() | ~typed[field].rlike(_MAYBE_NON_STRING)
    return matches


def _has_no_unknown_fields(
    typed: Column, payload: Column, fields: Sequence[str]
) -> Column:
    """Check that the declared keys and string values account for every quote in the payload."""
    expected_strings = len(MESSAGE_FIELDS) + len(fields) + len(TEXT_FIELDS)
    quote_count = octet_length(payload) - octet_length(replace(payload, lit('"')))
    is_exact_match = quote_count == 2 * expected_strings
    for value in [typed[name] for name in TEXT_FIELDS] + [
        typed[PRICE_OBJECT][f] for f in fields
    ]:
        is_exact_match &= value.isNotNull()
    return is_exact_match


def _unknown_fields() -> Column:
    def find_unknown_keys(
        json: Column, known_keys: Sequence[str], in_price_data: bool
    ) -> Column:
        keys = json_object_keys(when(_is_parsed(col("message")), json))
        return transform(
            coalesce(array_except(keys, lit(list(known_keys))), array()),
            lambda key: struct(
                lit(in_price_data).alias("in_price_data"), key.alias("field_name")
            ),
        )

    return concat(
        find_unknown_keys(col("payload"), MESSAGE_FIELDS, False),
        find_unknown_keys(_price_object(), PRICE_FIELDS, True),
    )


def _mark_scalars(payload: Column) -> Column:
    """Rewrite every string or numeric field value as a string with a marker prefix.

    With a string schema, ``from_json`` cannot distinguish ``true`` from ``"true"`` and normalizes
    ``1.50`` to ``1.5``. Marking preserves both that distinction and the original text. Invalid JSON
    stays invalid.
    """
    whitespace = r"[ \t\r\n]*+"
    prefix_pattern = (
        rf'\G((?:"{_JSON_STRING_BODY}"|[^":]++|:(?!{whitespace}["\d-]))*+:{whitespace})'
    )
    value_pattern = rf'(?:"({_JSON_STRING_BODY})"|({_JSON_NUMBER}))'
    return regexp_replace(
        payload, prefix_pattern + value_pattern, f'$1"{_SCALAR_MARKER}$2$3"'
    )


def _unmark_scalar(value: Column) -> Column:
    """Strip the marker prefix, returning null for objects, arrays, booleans and nulls."""
    return when(value.startswith(_SCALAR_MARKER), substr(value, lit(2)))


def _price_object() -> Column:
    value = col("message")[PRICE_OBJECT]
    return when(value.startswith("{"), value)


def _string_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"`{field}` string" for field in fields)
