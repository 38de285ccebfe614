"""Coverage of calendar days by validity intervals, without exploding every day.

A balance valid over ``[dt, next_dt)`` covers every calendar day in that range.
Exploding each interval into days costs up to one row per day held (thousands
per holder). Instead each clamped interval is cut into at most two aligned
power-of-two blocks per level (a canonical dyadic cover, ~2·log2(days) pieces),
the pieces are aggregated per block, and only the small per-block aggregates
are spread back onto days. All summed values are added, never subtracted, so
large amounts cannot cancel small ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _levels(days: int) -> int:
    top = 0
    while (1 << top) < days:
        top += 1
    return top


def dyadic_pieces(a: Column, b: Column, days: int) -> Column:
    """Array of (level, block) structs exactly tiling the day range ``[a, b)``.

    ``a`` and ``b`` are day indexes clamped to ``[0, days]``. At level k the
    blocks fully inside the range are ``[ceil(a/2^k), floor(b/2^k))``; the
    cover keeps those not inside a fully covered parent: the leftmost when its
    index is odd and the rightmost when the end index is odd. The top level
    (one block spanning every day) is kept when the range covers it.
    """
    top = _levels(days)
    pieces = []
    for k in range(top + 1):
        size = 1 << k
        lo = F.floor((a + F.lit(size - 1)) / F.lit(size)).cast("long")
        hi = F.floor(b / F.lit(size)).cast("long")
        if k == top:
            pieces.append(F.when(lo < hi, F.struct(F.lit(k).alias("level"), lo.alias("block"))))
            continue
        left = F.when((lo < hi) & (lo % 2 == 1), F.struct(F.lit(k).alias("level"), lo.alias("block")))
        right = F.when((lo < hi) & (hi % 2 == 1) & (hi - 1 >= lo), F.struct(F.lit(k).alias("level"), (hi - 1).alias("block")))
        pieces += [left, right]
    return F.filter(F.array(*pieces), lambda p: p.isNotNull())


def covered_day_totals(
    intervals: DataFrame,
    keys: list[str],
    start: str,
    end_exclusive: str,
    value: str,
    member: str,
    calendar_end: _dt.date,
    calendar_days: int,
) -> DataFrame:
    """Per (day, *keys): number of covering intervals with a non-null ``member``
    and the sum of their ``value``; days outside the calendar are ignored.

    The calendar is the ``calendar_days`` consecutive days ending on
    ``calendar_end``. Days that no interval covers get no row.
    """
    cal_start = calendar_end - _dt.timedelta(days=calendar_days - 1)
    origin = F.lit(cal_start)
    a = F.greatest(F.datediff(F.col(start), origin), F.lit(0))
    b = F.least(F.datediff(F.col(end_exclusive), origin), F.lit(calendar_days))
    pieces = (
        intervals.select(*keys, F.col(value).alias("_v"), F.col(member).alias("_m"), a.alias("_a"), b.alias("_b"))
        .where(F.col("_a") < F.col("_b"))
        .select(*keys, "_v", "_m", F.explode(dyadic_pieces(F.col("_a"), F.col("_b"), calendar_days)).alias("_p"))
    )
    per_block = pieces.groupBy(*keys, F.col("_p.level").alias("_lv"), F.col("_p.block").alias("_bk")).agg(
        F.count("_m").alias("_n"), F.sum("_v").alias("_s")
    )
    width = F.pow(F.lit(2.0), F.col("_lv")).cast("long")
    first = F.col("_bk") * width
    last = F.least(first + width, F.lit(calendar_days)) - 1
    per_day = per_block.select(*keys, "_n", "_s", F.explode(F.sequence(first, last)).alias("_d"))
    return per_day.groupBy(F.date_add(origin, F.col("_d").cast("int")).alias("dt"), *keys).agg(
        F.sum("_n").alias("n"), F.sum("_s").alias("total")
    )
