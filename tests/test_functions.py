"""Test column expressions against Python's Decimal, Fraction and datetime results."""

import random
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank

from tests.compare import as_double, exact
from tickloom.functions.amounts import rounded
from tickloom.functions.clock import (
    Windows,
    epoch_millis,
    from_instant,
    parse_tick_time,
    to_instant,
)
from tickloom.functions.exact import LIMB_BASE, Exact
from tickloom.functions.measures import totals, units
from tickloom.functions.text import format_profit_line

# At most 15 significant digits, so values round-trip through a double.
AMOUNTS = st.builds(
    lambda digits, exponent: float(Decimal(digits).scaleb(exponent)),
    st.integers(-(10**15) + 1, 10**15 - 1),
    st.integers(-16, 8) | st.integers(-16, 293),
)
ROUNDING_EDGE_CASES = [
    5e-9,
    -5e-9,
    4.9e-9,
    0.123456785,
    9999999.99999999,
    1e7,
    0.1,
    0.2,
    -0.0,
]


def evaluate(spark, data_type: str, values: list, build_expr) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(build_expr(col("value"))).collect()]


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(AMOUNTS, min_size=100, max_size=200))
def test_sums_are_exact_at_eight_decimals(spark, values):
    values = values + ROUNDING_EDGE_CASES
    data = [*enumerate(values), *((-1, value) for value in [*values, None])]
    data = spark.createDataFrame(data, "place int, value double")
    sums = totals("value")
    merged_df = sums.merged(sums.parts(data, ["place"]), ["place"], "place")
    actual = dict(merged_df.select("place", units("value").text()).collect())
    expected = {-1: sum(map(exact, values)), **dict(enumerate(map(exact, values)))}
    assert {key: Fraction(int(text), 10**8) for key, text in actual.items()} == expected


def test_amounts_exceeding_double_precision_round_trip(spark):
    values = [
        2.0**53 + 2,
        4.98625610465279e16,
        -1.2345678901234567e18,
        9.999999999999998e19,
    ]
    values += [
        sign * 1.7976931348623157 * 10.0**n for sign in (1, -1) for n in range(11, 309)
    ]
    assert (
        evaluate(spark, "double", values, lambda _: Exact.of_double("value").mean())
        == values
    )


def test_rounding_is_half_up(spark):
    assert evaluate(spark, "double", ROUNDING_EDGE_CASES, rounded) == [
        float(exact(x)) for x in ROUNDING_EDGE_CASES
    ]


def test_numbers_and_means_sort_exactly_across_representations(spark):
    rng = random.Random(1)
    pairs = [(1, 3), (2, 6), (-1, 3), (0, 5), (0, 1), (10**30 + 1, 7), (10**30, 7)]
    pairs += [(10**11 - 1, 10**11), (10**11 - 2, 10**11 - 1)]
    pairs += [
        (10**9 - 1, 10**9),
        (10**9 - 2, 10**9 - 1),
        (-(10**20) - 1, 10**9),
        (-(10**11), 1),
    ]
    # Equal quotients where only one dividend fits in a long, plus values at the long boundaries.
    pairs += [
        (sign * (2**62 + 1) * factor, 3 * factor)
        for sign in (1, -1)
        for factor in (1, 7)
    ]
    pairs += [(sign * 2**63 + offset, 1) for sign in (1, -1) for offset in (-1, 0, 1)]
    pairs += [
        (sign * 10**317 + offset, 30) for sign in (1, -1) for offset in (-1, 0, 1)
    ]
    pairs += [(rng.randint(-30, 30), rng.randint(1, 12)) for _ in range(200)]

    def iter_encodings(number: int):
        if abs(number) < 10**37:
            yield Decimal(number), None, number if abs(number) < 9e18 else None
        low = rng.randint(-(10**25), 10**25)
        limbs = [(number - low) // LIMB_BASE**index % LIMB_BASE for index in range(40)]
        yield Decimal(low), list(
            map(Decimal, [*limbs, (number - low) // LIMB_BASE**40])
        ), None

    struct_fields = "low: decimal(38,0), high: array<decimal(38,0)>, small: bigint"
    schema = f"a string, b bigint, a_units struct<{struct_fields}>"
    df = spark.createDataFrame(
        [(str(a), b, x) for a, b in pairs for x in iter_encodings(a)], schema
    )
    number = units("a")
    ranks = (
        dense_rank().over(Window.orderBy(k))
        for k in (number.key(), number.mean_key("b"))
    )
    value_cols = (number.sign(), number.mean("b"), (number * "b" - number).text())
    numbers = sorted({a for a, _ in pairs})
    means = sorted({Fraction(*pair) for pair in pairs})
    actual = df.select("a", "b", *ranks, *value_cols).collect()
    for a, b, rank, mean_rank, sign, mean, text in actual:
        a = int(a)
        assert (numbers[rank - 1], means[mean_rank - 1]) == (a, Fraction(a, b))
        assert (sign, int(text)) == ((a > 0) - (a < 0), a * b - a)
        assert mean == pytest.approx(
            as_double(Fraction(a, b * 10**8)), rel=1e-15, abs=0
        )


def test_parse_tick_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59.999",
        "2025-03-09 02:30:00.000",
        "0001-01-01 00:00:00.000",
    ]
    valid += ["1582-10-10 00:00:00.000", "9999-12-31 23:59:59.999"]
    invalid = [
        "2025-02-29 00:00:00.000",
        "2025-01-01 24:00:00.000",
        "2016-12-31 23:59:60.000",
    ]
    invalid += [
        "0000-01-01 00:00:00.000",
        "2025-13-01 00:00:00.000",
        "２０２５-01-01 00:00:00.000",
    ]
    invalid += [
        None,
        "",
        " " + valid[0],
        valid[0] + "\n",
        valid[0] + "Z",
        valid[0] + "9",
        valid[0][:-1],
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, "string", valid + invalid, parse_tick_time) == expected


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    # The second timestamp falls in the session time zone's DST gap.
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_001),
        datetime(2025, 3, 9, 2, 30, 0, 1),
    ]
    round_tripped = evaluate(
        spark, "timestamp_ntz", times, lambda t: from_instant(to_instant(t))
    )
    assert round_tripped == times
    epoch_seconds = int(times[1].replace(tzinfo=UTC).timestamp())
    assert evaluate(spark, "timestamp_ntz", times, epoch_millis) == [
        -1,
        epoch_seconds * 1000,
    ]


def test_large_and_small_profits_use_scientific_notation(spark):
    expected_text = {
        0.0: "0.0",
        -12.5: "-12.5",
        0.001: "0.001",
        1.25e7: "1.25E7",
        5e-4: "5.0E-4",
    }
    df = spark.createDataFrame(
        [("A", x) for x in expected_text], "symbol string, profit double"
    )
    lines = [line for (line,) in df.select(format_profit_line()).collect()]
    assert lines == [f"A Profit: {text}" for text in expected_text.values()]


@pytest.mark.parametrize("spans", [(10, 0, 0), (5, 10, 0), (10, 5, 5), (10, 5, -1)])
def test_rejects_invalid_window_parameters(spans):
    with pytest.raises(ValueError):
        Windows(*spans)
