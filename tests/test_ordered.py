"""Bucketed window helpers give the same answers as plain per-key windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from convolytics.operators.ordered import fill_forward, previous_row, row_index, running_total
from tests.events import at


def sample(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c"])  # one key holds two thirds of the rows
        ts = at(rnd.randint(0, 5 * 3600))
        value = rnd.choice([None, None, rnd.randint(1, 9)])
        rows.append((key, ts, rnd.randint(0, 3), i, value))
    return spark.createDataFrame(rows, "k string, ts timestamp, seq int, id int, v int")


def test_helpers_match_plain_windows(spark):
    df = sample(spark)
    order = ["ts", "seq", "id"]
    w = Window.partitionBy("k").orderBy(*order)
    plain = df.select(
        "id",
        (F.row_number().over(w) - 1).alias("pos"),
        F.lag("v").over(w).alias("prev_v"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ff"),
        F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    width = 15 * 60 * 1_000_000  # 15-minute buckets: every key spans many buckets
    got = row_index(df, ["k"], order, "pos", width=width)
    got = previous_row(got, ["k"], order, ["v"], width=width)
    got = fill_forward(got, ["k"], order, F.col("v"), "ff", width=width)
    got = running_total(got, ["k"], order, F.coalesce("v", F.lit(0)), "run", width=width)
    a = sorted(tuple(r) for r in plain.collect())
    b = sorted(tuple(r) for r in got.select("id", "pos", "prev_v", "ff", "run").collect())
    assert a == b
