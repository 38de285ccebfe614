"""Operators against brute-force versions on small made-up inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainlake.operators.intervals import covered_day_totals
from chainlake.operators.ranking import number_within_groups


def test_dyadic_cover_equals_exploding_days(spark):
    # Random made-up intervals, including empty and inverted ones.
    rnd = random.Random(7)
    end = dt.date(2021, 6, 4)
    days = 100
    start = end - dt.timedelta(days=days - 1)
    rows = []
    for i in range(400):
        a = start + dt.timedelta(days=rnd.randint(-30, days + 5))
        b = a + dt.timedelta(days=rnd.randint(-3, 60))  # empty and inverted intervals included
        rows.append((f"t{rnd.randint(0, 3)}", f"h{i}", a, b, float(rnd.randint(1, 10**6)) * 10 ** rnd.randint(0, 60)))
    rows.append(("t0", None, start, end, 5.0))  # null member: summed, not counted
    df = spark.createDataFrame(rows, "token string, holder string, dt date, next_dt date, v double")
    got = {(r.dt, r.token): (r.n, r.total) for r in covered_day_totals(df, ["token"], "dt", "next_dt", "v", "holder", end, days).collect()}
    expected: dict = {}
    for token, holder, a, b, v in rows:
        d = max(a, start)
        while d < b and d <= end:
            n, s = expected.get((d, token), (0, 0.0))
            expected[(d, token)] = (n + (holder is not None), s + v)
            d += dt.timedelta(days=1)
    assert set(got) == set(expected)
    for k, (n, s) in expected.items():
        assert got[k][0] == n
        assert abs(got[k][1] - s) <= 1e-9 * abs(s)


def test_ranking_matches_window_on_a_hot_group(spark):
    # Made-up holders: one hot token, several small ones, and a null token.
    rnd = random.Random(3)
    rows = [("hot", f"a{i:05d}", float(rnd.randint(0, 50)), rnd.choice([None, "x", "y"])) for i in range(3000)]
    rows += [(f"t{i % 7}", f"b{i:05d}", float(rnd.randint(0, 5)), None) for i in range(300)]
    rows += [(None, "n1", 1.0, None), (None, "n2", 2.0, None)]
    df = spark.createDataFrame(rows, "token string, holder string, balance double, name string")
    order = [F.col("balance").desc_nulls_last(), F.col("holder").asc_nulls_first(), F.col("name").asc_nulls_first()]
    got = number_within_groups(df, ["token"], order, "rk", totals={"supply": "balance"}, num_partitions=13)
    small = number_within_groups(df, ["token"], order, "rk", totals={"supply": "balance"})
    w = Window.partitionBy("token").orderBy(*order)
    expected = df.withColumn("rk", F.row_number().over(w)).withColumn("supply", F.sum("balance").over(Window.partitionBy("token")))
    def key(r):
        return (str(r["token"]), r["holder"])

    a = sorted(({"token": r.token, "holder": r.holder, "rk": r.rk, "supply": r.supply} for r in got.collect()), key=key)
    b = sorted(({"token": r.token, "holder": r.holder, "rk": r.rk, "supply": r.supply} for r in expected.collect()), key=key)
    assert a == b
    c = sorted(({"token": r.token, "holder": r.holder, "rk": r.rk, "supply": r.supply} for r in small.collect()), key=key)
    assert c == b

    assert got.where(F.col("token") == "hot").count() == 3000
