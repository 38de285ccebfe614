"""Exact sums of whole numbers of any length.

A number is held in limbs of 18 decimal digits, the lowest first, each in a decimal column of its own. Limbs add up
in any order and in partial sums, without rounding, for up to 10**19 rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 18
BASE = f"{10**DIGITS}BD"
WIDE = "decimal(38,0)"


def limbs_needed(df: DataFrame, *texts: Column, room: int = 1) -> int:
    """Limbs that hold the longest of the texts in ``df``, and ``room`` more for their sum."""
    longest = df.agg(F.max(F.greatest(F.lit(0), *(F.length(t) for t in texts)))).first()[0] or 0
    return -(-longest // DIGITS) + room


@dataclass(frozen=True)
class ExactSum:
    """Columns ``<name>_0``, ``<name>_1`` and so on that hold one exact number in ``size`` limbs."""

    name: str
    size: int

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{i}" for i in range(self.size)]

    def of_digits(self, text: Column) -> list[Column]:
        """Limbs of a text of digits; null gives nulls."""
        padded = F.lpad(text, self.size * DIGITS, "0")
        parts = (F.substring(padded, (self.size - 1 - i) * DIGITS + 1, DIGITS) for i in range(self.size))
        return [p.cast(WIDE).alias(c) for p, c in zip(parts, self.columns, strict=True)]

    def of_product(self, digits: Column, factor: Column) -> list[Column]:
        """Limbs of a text of digits times a whole number of up to 19 digits, not negative."""
        padded = F.lpad(digits, self.size * DIGITS, "0")
        low, high = [], [F.lit(0).cast(WIDE)]
        for i in range(self.size):
            part = F.substring(padded, (self.size - 1 - i) * DIGITS + 1, DIGITS).cast("decimal(18,0)") * factor.cast("decimal(19,0)")
            product = part.cast(WIDE)
            low.append(product % F.expr(BASE))
            high.append(F.call_function("div", product, F.expr(BASE)).cast(WIDE))
        return [(a + b).cast(WIDE).alias(c) for a, b, c in zip(low, high, self.columns, strict=False)]

    def zero(self) -> list[Column]:
        return [F.lit(0).cast(WIDE).alias(c) for c in self.columns]

    def nothing(self) -> list[Column]:
        return [F.lit(None).cast(WIDE).alias(c) for c in self.columns]

    def total(self) -> list[Column]:
        """Aggregates that add up the limbs; a group without any number gives 0."""
        return [F.coalesce(F.sum(c), F.lit(0)).cast(WIDE).alias(c) for c in self.columns]

    def is_positive(self) -> Column:
        """Whether the number is greater than zero."""
        carried = F.transform(F.array(F.array(*(F.col(c).cast(WIDE) for c in self.columns))), _carry)
        return F.exists(carried, lambda c: (c["carry"] > 0) | ((c["carry"] == 0) & c["text"].rlike("[1-9]")))

    def text(self) -> Column:
        """The number as text without leading zeros, with a minus sign if it is negative.

        Carrying from limb to limb leaves every limb but the last between 0 and the base, so the last carry has
        the number's sign. A negative number is carried again with all limbs turned round.
        """
        limbs = F.array(*(F.col(c).cast(WIDE) for c in self.columns))
        carried = F.transform(F.array(limbs), _carry)[0]
        turned = F.transform(F.array(F.transform(limbs, lambda x: (-x).cast(WIDE))), _carry)[0]
        digits = lambda c: F.regexp_replace(F.concat(c["carry"].cast("string"), c["text"]), "^0+(?=[0-9])", "")
        return F.transform(F.array(carried), lambda c: F.when(c["carry"] < 0, F.concat(F.lit("-"), digits(turned))).otherwise(digits(c)))[0]


def _carry(limbs: Column) -> Column:
    """Digits of all limbs, 18 for each, and what is carried past the last one."""
    start = F.struct(F.lit(0).cast(WIDE).alias("carry"), F.lit("").alias("text"))

    def add(done: Column, limb: Column) -> Column:
        value = (limb + done["carry"]).cast(WIDE)
        rest = F.pmod(value, F.expr(BASE))
        carry = F.call_function("div", (value - rest).cast(WIDE), F.expr(BASE)).cast(WIDE)
        return F.struct(carry.alias("carry"), F.concat(F.lpad(rest.cast("string"), DIGITS, "0"), done["text"]).alias("text"))

    return F.aggregate(limbs, start, add)
