"""Numeric casts: guarded text-to-double, exact hex quantities, ratios."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits, optional fraction and exponent.
# Spark would also accept forms such as '12d', 'NaN' or 'Infinity'; the guard keeps them out.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_HEX_DIGITS = r"^[0-9a-fA-F]+$"
_LIMB = 1_000_000_000  # base of the decimal limbs
_LIMBS = 9  # 9 limbs of 9 digits hold any 256-bit value (78 digits)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` planned and computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def safe_double(c: Column) -> Column:
    """Text to double when it is a plain decimal numeral, else null."""
    return F.when(c.rlike(DECIMAL_NUMERAL), c.try_cast("double"))


def _limbs_to_text(limbs: Column) -> Column:
    padded = F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0"))
    return F.regexp_replace(F.array_join(padded, ""), r"^0+(?=.)", "")


def _hex_digits_to_text(h: Column) -> Column:
    """Exact decimal text of a non-empty run of hex digits (any length up to 64).

    Short values use ``conv`` (64-bit); longer ones fold 16-bit chunks into
    base-10^9 limbs with nested ``aggregate``, all inside the JVM.
    """
    n_chunks = F.ceil(F.length(h) / F.lit(4)).cast("int")
    padded = F.lpad(h, n_chunks * 4, "0")
    chunks = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda i: F.conv(F.substr(padded, i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
    )
    zero_limbs = F.array_repeat(F.lit(0).cast("long"), _LIMBS)

    def push_chunk(acc: Column, d: Column) -> Column:
        def carry_step(st: Column, i: Column) -> Column:
            v = F.get(acc, i) * F.lit(65536) + st["c"]
            rem = v % F.lit(_LIMB)
            return F.named_struct(
                F.lit("o"), F.concat(st["o"], F.array(rem)),
                F.lit("c"), ((v - rem) / F.lit(_LIMB)).cast("long"),
            )

        start = F.named_struct(F.lit("o"), F.array().cast("array<bigint>"), F.lit("c"), d)
        return F.aggregate(F.sequence(F.lit(0), F.lit(_LIMBS - 1)), start, carry_step)["o"]

    big = _limbs_to_text(F.aggregate(chunks, zero_limbs, push_chunk))
    # Up to 31 digits (124 bits < 10^38): two 64-bit halves combined in DECIMAL(38,0),
    # which stays inside generated code; only longer values need the limbs.
    hi = F.conv(F.substr(h, F.lit(1), F.length(h) - 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substr(h, F.length(h) - 14, F.lit(15)), 16, 10).cast("decimal(38,0)")
    middle = (hi * F.lit(2**60).cast("decimal(38,0)") + lo).cast("decimal(38,0)").cast("string")
    return F.when(F.length(h) <= 15, F.conv(h, 16, 10)).when(F.length(h) <= 31, middle).otherwise(big)


def hex_digits(c: Column) -> Column:
    """Hex digits of a quantity: ``0x`` stripped; null unless all digits are hex."""
    body = F.regexp_replace(c, r"^0[xX]", "")
    return F.when(body.rlike(_HEX_DIGITS), body)


def hex_to_decimal_text(c: Column) -> Column:
    """Hex quantity (``0x``-prefixed or bare) to exact decimal text; '0' for zero, null above 256 bits."""
    body = hex_digits(c)
    stripped = F.regexp_replace(body, r"^0+", "")
    return F.when(body.isNull(), F.lit(None).cast("string")).when(stripped == "", F.lit("0")).when(
        F.length(stripped) <= 64, _hex_digits_to_text(stripped)
    )


def hex_to_long_or_null(c: Column) -> Column:
    """Hex quantity to a 64-bit integer; null when absent, malformed or too large."""
    stripped = F.regexp_replace(hex_digits(c), r"^0+", "")
    text = F.when(stripped == "", F.lit("0")).when(F.length(stripped) <= 16, F.conv(stripped, 16, 10))
    return text.try_cast("long")


def hex_to_long(c: Column) -> Column:
    """Hex quantity to a 64-bit integer; null when absent or malformed. A larger one fails the job (in ANSI mode, the default)."""
    stripped = F.regexp_replace(hex_digits(c), r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(F.conv(stripped, 16, 10)).cast("long")


def hex_to_decimal(c: Column) -> Column:
    """Hex quantity to DECIMAL(38,0); null when absent, malformed or over 38 digits.

    At most 32 significant hex digits can fit, so two 64-bit halves combined
    with overflow-checked decimal arithmetic cover every representable value.
    """
    body = hex_digits(c)
    h = F.regexp_replace(body, r"^0+", "")
    n = F.length(h)
    hi = F.conv(F.substr(h, F.lit(1), n - 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substr(h, n - 15, F.lit(16)), 16, 10).cast("decimal(38,0)")
    wide = F.try_add(F.try_multiply(hi, F.lit(str(2**64)).cast("decimal(38,0)")), lo).try_cast("decimal(38,0)")
    return (
        F.when(body.isNull(), F.lit(None).cast("decimal(38,0)"))
        .when(n == 0, F.lit(0).cast("decimal(38,0)"))
        .when(n <= 16, F.conv(h, 16, 10).cast("decimal(38,0)"))
        .when(n <= 32, wide)
    )


def percent_used(used: Column, limit: Column) -> Column:
    """100 * used / limit as a double; null for a zero or null limit."""
    return F.try_divide(F.lit(100.0) * used.cast("double"), F.when(limit != 0, limit).cast("double"))


def epoch_seconds_to_ntz(c: Column) -> Column:
    """Epoch seconds to a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_to_epoch_seconds(c: Column) -> Column:
    """TIMESTAMP_NTZ (UTC wall clock) to epoch seconds."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
