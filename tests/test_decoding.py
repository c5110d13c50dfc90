"""Tests comparing decoding with Python's JSON parser on synthetic valid and malformed payloads."""

import json
import math
import random
import re

import pytest

from tests.rows import make_dataframe, message, payload, make_broker_record, make_tick
from tickloom.plans.messages import (
    RejectedRecordError,
    validate_feed,
    quarantine,
    parse_ticks,
)
from tickloom.sources.messages import MESSAGE_FIELDS, decode, rejection_reason
from tickloom.sources.tables import PRICE_FIELDS, read_messages

VALID_PAYLOAD = payload(make_tick(0, "AAA", 1.5, 2.25, -30.0))
JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "[]",
        "{}",
        '{"close":1}',
        '[{"a":"b"}]',
        "NaN",
        "-Infinity",
    ),
    *(
        "0",
        "-0",
        "703",
        "1.50",
        "1e2",
        "1E+2",
        "-2.5e-3",
        "1e999",
        "9" * 30,
        "01",
        "1.",
        "+1",
    ),
    *(
        '""',
        '" "',
        '"true"',
        '"null"',
        '"1.50"',
        '"-7"',
        '"NaN"',
        '"Infinity"',
        '"n/a"',
        '"1d"',
    ),
    *('"{}"', '"[1]"', '"=x"', r'"a\"b"', r'"\u0041\\"', r'"\x"'),
    *('"a:1"', '"ＡＡ🪙"', '"\t"', "'a'"),
]
FIELD_NAMES = [
    *MESSAGE_FIELDS,
    *PRICE_FIELDS,
    "Symbol",
    r"\u0073ymbol",
    "unreadable",
    "venue",
    "",
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def refuse(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


def parse_json_object(text: str | None) -> dict | None:
    parser = json.JSONDecoder(
        parse_float=RawJsonNumber, parse_int=RawJsonNumber, parse_constant=refuse
    )
    try:
        value, _ = parser.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_text(value) -> str | None:
    return value if isinstance(value, str) else None


def parse_finite_number(value) -> float | None:
    try:
        number = float(read_text(value))
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def reference_decode(text: str | None) -> dict:
    parsed = parse_json_object(text)
    if parsed is None:
        return {
            "reason": "malformed" if (text or "").strip(" \t\r\n") else "empty",
            "unknown": [],
        }
    has_prices = isinstance(parsed.get("priceData"), dict)
    price_data = parsed["priceData"] if has_prices else {}
    row = {field: parse_finite_number(price_data.get(field)) for field in PRICE_FIELDS}
    row["volume"] = row["volume"] and abs(row["volume"])
    row["symbol"] = read_text(parsed.get("symbol"))
    row["tick_time"] = read_text(parsed.get("timestamp"))
    row["unknown"] = sorted(
        [(False, name) for name in parsed if name not in MESSAGE_FIELDS]
        + [(True, name) for name in price_data if name not in PRICE_FIELDS]
    )
    checks = {
        "no_symbol": row["symbol"] is None,
        "no_price_data": not has_prices,
        "bad_price": row["open"] is None or row["close"] is None,
        "bad_volume": row["volume"] is None,
    }
    return row | {
        "reason": next((reason for reason, failed in checks.items() if failed), None)
    }


def every_value_in_every_field() -> list[str]:
    payloads = []
    for value in JSON_VALUES:
        for name in FIELD_NAMES:
            field = f'"{name}":{value}'
            payloads += [
                f"{{{field},{VALID_PAYLOAD[1:]}",
                f"{VALID_PAYLOAD[:-1]},{field}}}",
            ]
            payloads.append(
                f"{VALID_PAYLOAD[:-2]} , {field.replace(':', ' : ', 1)}}}}}"
            )
        for match in re.finditer(r'(?<=":)("[^"]*"|[-\d.]+)', VALID_PAYLOAD):
            payloads.append(
                VALID_PAYLOAD[: match.start()] + value + VALID_PAYLOAD[match.end() :]
            )
    return payloads


def damaged_payloads() -> list[str | None]:
    rng = random.Random(3)
    payloads = [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    for _ in range(4000):
        chars = list(VALID_PAYLOAD)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            replacement = rng.choice(['"', *"{}[]:,\\ \n-.1e", ""])
            chars[index : index + rng.randint(0, 1)] = replacement
        payloads.append("".join(chars))
    return [None, *payloads]


def wrapped_payloads() -> list[str]:
    long_field = ',"note":"' + r"x\n:1," * 20_000 + '"'
    many_fields = "".join(f',"f{i}":[{i}]' for i in range(5000))
    quoted = VALID_PAYLOAD.replace("2.25", '"2.25"')
    return [
        *(" \t\r\n", "\f", "null", "7", '"text"', "<html></html>"),
        *(f"[{VALID_PAYLOAD}]", "\N{BOM}" + VALID_PAYLOAD),
        *(
            f"\r\n {VALID_PAYLOAD}",
            VALID_PAYLOAD + VALID_PAYLOAD,
            VALID_PAYLOAD + ' "',
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            text[:-1] + extra + "}"
            for text in (VALID_PAYLOAD, quoted)
            for extra in (long_field, many_fields)
        ),
        json.dumps(json.loads(VALID_PAYLOAD), indent=2, sort_keys=True),
        "[" * 500,
    ]


@pytest.mark.parametrize(
    "make", [every_value_in_every_field, damaged_payloads, wrapped_payloads]
)
def test_decode_matches_standard_json_parser(spark, make):
    payloads = make()
    records = make_dataframe(
        spark, [make_broker_record(0, text) for text in payloads], "tick_messages"
    )
    rows = (
        decode(records, unknown_fields=True)
        .withColumn("reason", rejection_reason())
        .collect()
    )
    assert len(rows) == len(payloads)
    for row in rows:
        actual = row.asDict() | {"unknown": sorted(map(tuple, row.unknown_fields))}
        expected = reference_decode(row.payload)
        assert {name: actual[name] for name in expected} == expected, row.payload


@pytest.mark.parametrize("prices", [PRICE_FIELDS, ("open", "close"), ("volume",)])
def test_unselected_fields_do_not_affect_decoding(spark, prices):
    payloads = every_value_in_every_field() + damaged_payloads()
    records = make_dataframe(
        spark, [make_broker_record(0, text) for text in payloads], "tick_messages"
    )
    columns = ("symbol", "tick_time", *prices)
    for row in decode(records, prices).collect():
        expected = reference_decode(row.payload)
        assert row.is_object == ("symbol" in expected), row.payload
        if row.is_object:
            assert [row[name] for name in columns] == [
                expected[name] for name in columns
            ], row.payload


def test_passed_and_quarantined_counts_sum_to_input_count(spark, market, tmp_path):
    records = read_messages(spark, market)
    path = str(tmp_path / "quarantine")
    result = quarantine(records, path)
    assert result.quarantined_count == spark.read.parquet(path).count() > 0
    assert result.passed_count == parse_ticks(records).count()
    assert result.passed_count + result.quarantined_count == records.count()


def test_strict_validation_reports_first_rejected_record(spark):
    valid_records = [message(0, "AAA", record_offset=offset) for offset in (1, 2, 9)]
    unknown_field_record = make_broker_record(
        0, VALID_PAYLOAD[:-1] + ',"venue":"x"}', record_offset=7
    )
    assert (
        validate_feed(
            make_dataframe(spark, valid_records, "tick_messages"), strict=True
        )
        .first()
        .accepted_before
        == 3
    )
    with pytest.raises(
        RejectedRecordError, match="offset 7 of topic 'quotes', partition 0"
    ):
        validate_feed(
            make_dataframe(
                spark, [*valid_records, unknown_field_record], "tick_messages"
            ),
            strict=True,
        )
