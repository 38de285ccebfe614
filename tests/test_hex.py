"""Hex quantities against Python integers, across every width up to 256 bits."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlake.functions.numeric import hex_to_decimal, hex_to_decimal_text, hex_to_long, hex_to_long_or_null


def test_hex_conversions_match_python_integers(spark):
    rnd = random.Random(11)
    values = [rnd.getrandbits(bits) for bits in range(1, 257) for _ in range(2)]
    values += [0, 2**60 - 1, 2**60, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 2**124, 10**38 - 1, 10**38, 2**256 - 1]
    texts = [hex(v) for v in values]
    texts += ["0x" + format(v, "x").rjust(64, "0") for v in values[:40]]  # zero-padded words
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = df.select("h", hex_to_decimal_text(F.col("h")).alias("t"), hex_to_long_or_null(F.col("h")).alias("l"), hex_to_decimal(F.col("h")).alias("d"))
    for r in got.collect():
        v = int(r.h, 16)
        assert r.t == str(v), r.h
        assert r.l == (v if v < 2**63 else None), r.h
        assert r.d == (Decimal(v) if v < 10**38 else None), r.h


def test_malformed_hex_gives_null(spark):
    # Made-up malformed quantities.
    df = spark.createDataFrame([("0x",), (None,), ("0xzz",), ("12 34",), ("0x-1",)], "h string")
    for r in df.select(hex_to_decimal_text(F.col("h")), hex_to_long(F.col("h")), hex_to_decimal(F.col("h"))).collect():
        assert tuple(r) == (None, None, None)


def test_odd_numbers_and_call_results(spark):
    """Made-up values: text with a line feed at its end, over-long hex, a text result whose offset is huge."""
    from pyspark.sql import functions as F

    from chainlake.functions.evm import abi_text
    from chainlake.functions.numeric import hex_to_decimal_text, safe_double

    row = spark.range(1).select(
        safe_double(F.lit("12\n")).alias("line"), safe_double(F.lit("12")).alias("plain"),
        hex_to_decimal_text(F.lit("0x" + "f" * 80)).alias("long"), hex_to_decimal_text(F.lit("0x" + "f" * 64)).alias("most"),
        abi_text(F.lit("0x" + "f" * 192)).alias("text"), abi_text(F.lit("0x" + "0" * 62 + "20" + "f" * 128)).alias("length"),
    ).first()
    assert tuple(row) == (None, 12.0, None, str(2**256 - 1), None, None)


def test_integers_over_64_bits_fail_the_job(spark):
    fits, too_long = (spark.createDataFrame([(h,)], "h string").select(hex_to_long(F.col("h")).alias("l")) for h in ("0x7fffffffffffffff", "0x8000000000000000"))
    assert fits.first().l == 2**63 - 1
    with pytest.raises(Exception, match="OVERFLOW|CAST_INVALID_INPUT"):
        too_long.collect()
