"""Exact arithmetic on prices and volumes of any finite size.

Pegged prices and round lots make ties common, and floating-point sums would break those ties
depending on row order. Amounts are therefore rounded half up to 8 decimals and summed as integer
*units* (10^-8). Columns that hold units are named ``*_units``.

A value in units is the sum of a decimal, ``low``, and an array of *limbs*, ``high``, where limb
``i`` has weight ``LIMB_BASE ** i``. For typical amounts the array is null, and the expressions here
skip all array operations. A value that fits in a long is also stored as one, ``small``, because
decimal arithmetic is slow.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.amounts import FAST_PATH_LIMIT, AMOUNT_SCALE_FACTOR

LIMB_BASE = 10**9

_INTEGER_TYPE = "decimal(38,0)"
_LIMB_ARRAY_TYPE = f"array<{_INTEGER_TYPE}>"
_ZERO = f"cast(0 as {_INTEGER_TYPE})"
_LONG_LIMIT = 9 * 10**18


def tier_sql(value: str) -> str:
    """Build SQL for a double's tier: the right shift, in limbs, needed to fit it into three limbs."""
    return f"if(abs({value}) >= 1e18, cast((log10(abs({value})) - 9.5) / 9 as int), 0)"


def scientific_notation_sql(value: str) -> str:
    """Build SQL that formats a double in scientific notation, or is null for magnitudes below 1e15.

    Uses the fewest digits that round-trip, which not every Java version does by default.
    """
    text_15, text_16, text_17 = (
        f"format_string('%.{precision}E', {value})" for precision in (14, 15, 16)
    )
    round_trip_cases = (
        f"when cast({text} as double) = {value} then {text}"
        for text in (text_15, text_16)
    )
    return f"if(abs({value}) >= 1e15, case {' '.join(round_trip_cases)} else {text_17} end, null)"


def fallback_units_sql(value: str, tier: str, scientific_text: str) -> str:
    """Build SQL for a double's units, shifted right by its tier; null where the fast path applies.

    Casting a double to a decimal goes through a string and would cost more than the rest of a scan.
    Nearly all values can skip it, because they are small and already have at most 8 decimals.
    """
    mantissa, exponent = (
        f"substring_index({scientific_text}, 'E', {index})" for index in (1, -1)
    )
    return f"""case
        when abs({value}) < {FAST_PATH_LIMIT}d and rint({value} * 1e8) / 1e8 = {value} then null
        when {scientific_text} is null
            then cast(cast({value} as decimal(28,8)) * {AMOUNT_SCALE_FACTOR} as {_INTEGER_TYPE})
        else cast(concat({mantissa}, 'E', cast({exponent} as int) + 8 - 9 * {tier}) as {_INTEGER_TYPE})
        end"""


def limbs_sql(value: str, fallback_units: str) -> list[str]:
    """Build SQL for a double's three limbs as longs, least significant first."""
    fast_path_units = f"cast(rint({value} * 1e8) as bigint)"
    return [
        f"coalesce(cast({fallback_units} % {LIMB_BASE} as bigint), {fast_path_units} % {LIMB_BASE})",
        f"coalesce({fallback_units} div {LIMB_BASE} % {LIMB_BASE}, {fast_path_units} div {LIMB_BASE})",
        f"coalesce({fallback_units} div {LIMB_BASE**2}, 0)",
    ]


@dataclass(frozen=True)
class Exact:
    """An exact value in units, held as one SQL expression per component. Counts are also passed as SQL."""

    low: str
    high: str
    small: str

    @classmethod
    def stored(cls, column: str) -> "Exact":
        """Read a struct column produced by :meth:`column` or :meth:`total`, treating null as 0."""
        small = f"if({column} is null, 0, {column}.small)"
        return cls(f"coalesce({column}.low, 0)", f"{column}.high", small)

    @classmethod
    def of_double(cls, value: str) -> "Exact":
        """Convert a finite double, rounding half up to 8 decimals and treating null as 0."""
        tier = tier_sql(value)
        fallback_units = fallback_units_sql(value, tier, scientific_notation_sql(value))
        units = f"coalesce({fallback_units}, cast(rint({value} * 1e8) as bigint), 0)"
        return cls(
            f"if({tier} = 0, {units}, 0)",
            f"if({tier} = 0, null, {_shift_limbs([units], tier)})",
            f"if(abs({value}) >= 1e10, null, cast({units} as bigint))",
        )

    @classmethod
    def of_limbs(cls, limbs: Sequence[str], tier: str) -> "Exact":
        """Build a value from three or more longs, least significant first, shifted left by ``tier`` limbs."""
        fits_decimal = " and ".join(f"{expr} = 0" for expr in (tier, *limbs[3:]))
        first, second, third = limbs[:3]
        fits_long = f"{third} = 0 and abs({second}) < {4 * LIMB_BASE} and abs({first}) < {4 * LIMB_BASE**2}"
        small = f"if({fits_decimal} and {fits_long}, {second} * {LIMB_BASE} + {first}, null)"
        as_decimal = f"(cast({third} as {_INTEGER_TYPE}) * {LIMB_BASE} + {second}) * {LIMB_BASE} + {first}"
        high = f"if({fits_decimal}, null, {_shift_limbs(limbs, tier)})"
        return cls(
            f"coalesce({small}, if({fits_decimal}, {as_decimal}, 0))", high, small
        )

    def __add__(self, other: "Exact") -> "Exact":
        small = f"try_add({self.small}, {other.small})"
        return Exact(
            f"({self.low} + {other.low})",
            _combine_limbs(self.high, "+", other.high),
            small,
        )

    def __sub__(self, other: "Exact") -> "Exact":
        small = f"try_subtract({self.small}, {other.small})"
        return Exact(
            f"({self.low} - {other.low})",
            _combine_limbs(self.high, "-", other.high),
            small,
        )

    def __mul__(self, count: int | str) -> "Exact":
        return Exact(
            self._either(f"cast({self.small} as {_INTEGER_TYPE}) * {count}", "0"),
            self._either("null", f"transform({self._limbs}, limb -> limb * {count})"),
            f"try_multiply({self.small}, {count})",
        )

    def where(self, condition: str) -> "Exact":
        """Return this value where ``condition`` is true, and 0 otherwise."""
        components = ((self.low, "0"), (self.high, "null"), (self.small, "0"))
        return Exact(
            *(f"if({condition}, {component}, {zero})" for component, zero in components)
        )

    def column(self) -> Column:
        """Return the value as a struct column that can be stored in a table."""
        return F.expr(_stored(self.low, self.high, self.small))

    def total(self, window_spec: str | None = None) -> Column:
        """Return the sum aggregate in the :meth:`column` format, over ``window_spec`` if given.

        Individual ticks are summed by ``ExactTotals`` instead, which avoids collecting them into lists.
        """
        over_clause = f"over ({window_spec})" if window_spec else ""
        low = f"sum({self.low}) {over_clause}"
        highs = f"collect_list({self.high}) {over_clause}"
        merge = (
            f"(so_far, more) -> {_zip_limbs('coalesce(so_far, array())', '+', 'more')}"
        )
        high = f"if(size({highs}) = 0, null, aggregate({highs}, cast(null as {_LIMB_ARRAY_TYPE}), {merge}))"
        fits_long = (
            f"size({highs}) = 0 and {low} > -{_LONG_LIMIT} and {low} < {_LONG_LIMIT}"
        )
        return F.expr(
            _stored(low, high, f"if({fits_long}, cast({low} as bigint), null)")
        )

    def text(self) -> Column:
        """Return the number of units as a decimal string."""
        return F.expr(self._either(f"cast({self.small} as string)", _text(self._limbs)))

    def sign(self) -> Column:
        """Return the sign as -1.0, 0.0 or 1.0."""
        return F.expr(
            f"signum({self._either(self._double, _scale_to_double(_text(self._limbs), '0'))})"
        )

    def mean(self, count: int | str = 1) -> Column:
        """Return the amount divided by ``count`` as a double for output, or null if the count is 0."""
        direct_mean = f"try_divide({_scale_to_double('digits', '-8')}, {count})"
        # The sum can overflow a double even when the mean does not.
        rescaled_mean = (
            f"try_divide({_scale_to_double('digits', '-28')}, {count}) * 1e20"
        )
        is_finite = f"abs({direct_mean}) < double('inf')"
        fallback = _let(
            "digits",
            _text(self._limbs),
            f"if({is_finite}, {direct_mean}, {rescaled_mean})",
        )
        return F.expr(
            self._either(f"try_divide({self._double}, {count} * 1e8)", fallback)
        )

    def ratio(self, divisor: "Exact", decimals: int = 0) -> Column:
        """Return ``self / (divisor * 10 ** decimals)`` as a double, or null if the divisor is 0."""
        fast_path = f"try_divide({self._double}, {divisor._double} * 1e{decimals})"
        numerator = _scale_to_double(_text(self._limbs), f"-length(below) - {decimals}")
        fallback = (
            f"try_divide({numerator}, {_scale_to_double('below', '-length(below)')})"
        )
        fallback = _let("below", _text(divisor._limbs), fallback)
        return F.expr(
            f"if(isnotnull({self.small} & {divisor.small}), {fast_path}, {fallback})"
        )

    def key(self) -> Column:
        """Return a sort key that orders values exactly."""
        return F.expr(
            self._either(_long_sort_key(self.small), _limbs_sort_key(self._limbs))
        )

    def mean_key(self, count: str) -> Column:
        """Return a sort key that orders means exactly, for counts of up to 10^11.

        Uses long division in three steps: the integer quotient, 26 fractional bits and the remainder.
        """

        def build_key(quotient: str, remainder: str) -> str:
            bits = f"{remainder} * {2**26} div {count}"
            remainder = f"{remainder} * {2**26} % {count} / {count}"
            return f"named_struct('whole', {quotient}, 'places', {bits}, 'rest', {remainder})"

        quotient = f"{self.small} div {count} - if({self.small} % {count} < 0, 1, 0)"
        fast_path = build_key(_long_sort_key(quotient), f"pmod({self.small}, {count})")
        dividend = f"cast(done.rest as {_INTEGER_TYPE}) * {LIMB_BASE} + limb"
        fallback = f"""aggregate(
            reverse({self._limbs}),
            named_struct('whole', cast(array() as {_LIMB_ARRAY_TYPE}), 'rest', 0L),
            (done, limb) -> named_struct(
                'whole', concat(array({_floor_div(dividend, count)}), done.whole),
                'rest', cast(pmod({dividend}, {count}) as bigint)),
            done -> {build_key(_limbs_sort_key("done.whole"), "done.rest")})"""
        return F.expr(self._either(fast_path, fallback))

    @property
    def _double(self) -> str:
        return f"cast({self.small} as double)"

    @property
    def _limbs(self) -> str:
        low_limbs = f"array(pmod({self.low}, {LIMB_BASE**2}), 0, {_floor_div(self.low, LIMB_BASE**2)})"
        return _zip_limbs(low_limbs, "+", f"coalesce({self.high}, array())")

    def _either(self, fast_path: str, fallback: str) -> str:
        return f"if({self.small} is not null, {fast_path}, {fallback})"


def _stored(low: str, high: str, small: str) -> str:
    return f"named_struct('low', {low}, 'high', {high}, 'small', {small})"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _floor_div(dividend: str, divisor: int | str) -> str:
    return f"cast(({dividend} - pmod({dividend}, {divisor})) / {divisor} as {_INTEGER_TYPE})"


def _shift_limbs(limbs: Sequence[str], tier: str) -> str:
    return f"concat(array_repeat({_ZERO}, {tier}), cast(array({', '.join(limbs)}) as {_LIMB_ARRAY_TYPE}))"


def _zip_limbs(left: str, operator: str, right: str) -> str:
    merge = f"(one, other) -> coalesce(one, 0) {operator} coalesce(other, 0)"
    return f"zip_with({left}, {right}, {merge})"


def _combine_limbs(left: str, operator: str, right: str) -> str:
    """Build SQL that adds or subtracts two limb arrays; null if both are null."""
    combined = _zip_limbs(
        f"coalesce({left}, array())", operator, f"coalesce({right}, array())"
    )
    return f"if({left} is null and {right} is null, null, {combined})"


def _text(limbs: str) -> str:
    """Format limbs as sign, leading zero and digits. One carry pass finds the sign, another the digits."""
    final_carry = f"aggregate(limbs, {_ZERO}, (carry, limb) -> {_floor_div('limb + carry', LIMB_BASE)})"
    limb_with_carry = "limb * unit + done.carry"
    formatted = f"""aggregate(
        limbs,
        named_struct('digits', '', 'carry', {_ZERO}),
        (done, limb) -> named_struct(
            'digits', concat(lpad(cast(pmod({limb_with_carry}, {LIMB_BASE}) as string), 9, '0'), done.digits),
            'carry', {_floor_div(limb_with_carry, LIMB_BASE)}),
        done -> concat(
            if(unit < 0, '-0', '0'),
            trim(leading '0' from concat(cast(done.carry as string), done.digits))))"""
    return _let(
        "limbs", limbs, _let("unit", f"if({final_carry} < 0, -1, 1)", formatted)
    )


def _scale_to_double(text: str, exponent: str) -> str:
    return f"cast(concat({text}, 'e', cast({exponent} as string)) as double)"


def _long_sort_key(value: str) -> str:
    return f"named_struct('near', {value}, 'length', 0, 'digits', '')"


def _limbs_sort_key(limbs: str) -> str:
    """Build a sort key that orders values outside the long range by length, then by digits."""
    nines_complement = "translate(digits, '0123456789', '9876543210')"
    key = f"""case
        when try_cast(digits as bigint) is not null then {_long_sort_key("cast(digits as bigint)")}
        when startswith(digits, '-')
            then named_struct('near', {-(2**63)}, 'length', -length(digits), 'digits', {nines_complement})
        else named_struct('near', {2**63 - 1}, 'length', length(digits), 'digits', digits) end"""
    return _let("digits", _text(limbs), key)
