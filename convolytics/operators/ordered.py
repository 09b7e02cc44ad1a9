"""Ordered per-key computations that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  One
long-lived conversation (a phone number, say) or one busy producer can hold a large
share of all rows, so these helpers split each key's rows into time buckets:

1. the window runs per ``(key, bucket)``, so a hot key spreads over many tasks;
2. a small per-``(key, bucket)`` summary (one row per bucket) carries what crosses a
   bucket boundary: row counts for positions, the last row for ``lag``, the last
   non-null value for forward fill;
3. the summary joins back on ``(key, bucket)``, which is the partitioning the window
   already produced, so the wide rows are shuffled once.

The order columns must start with the timestamp the buckets are cut from, so that
bucket order agrees with row order.  Key columns must not be null (callers substitute
a placeholder first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_HOUR, time_bucket

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR
_B = "_bucket"


def _with_bucket(df: DataFrame, ts_col: str, width: int) -> DataFrame:
    return df.withColumn(_B, time_bucket(F.col(ts_col), width))


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "position",
    width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the zero-based index of each row within its key in ``order``.

    ``order[0]`` must be the timestamp column the buckets are cut from.
    """
    keys = list(keys)
    df = _with_bucket(df, order[0], width)
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order))
    df = df.withColumn("_rn", F.row_number().over(w))
    counts = df.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        df.join(offsets, [*keys, _B])
        .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_rn", "_off", _B)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` within the key, up to and including each row."""
    keys = list(keys)
    df = _with_bucket(df, order[0], width).withColumn("_v", value)
    upto = Window.partitionBy(*keys, _B).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_in", F.sum("_v").over(upto))
    sums = df.groupBy(*keys, _B).agg(F.sum("_v").alias("_s"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, _B, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    return df.join(offsets, [*keys, _B]).withColumn(out, F.col("_off") + F.col("_in")).drop("_v", "_in", "_off", _B)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    prefix: str = "prev_",
    width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the key in ``order``."""
    keys = list(keys)
    df = _with_bucket(df, order[0], width)
    w = Window.partitionBy(*keys, _B).orderBy(*_order(order))
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    df = df.withColumn("_prev", F.lag(packed).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = df.groupBy(*keys, _B).agg(F.max_by(packed, F.struct(*_order(order))).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(across).alias("_carry"))
    df = df.join(carry, [*keys, _B]).withColumn(
        "_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    )
    return df.select(
        *[c for c in df.columns if c not in ("_prev", "_first", "_carry", _B)],
        *[F.col("_prev")[c].alias(prefix + c) for c in cols],
    )


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    width: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within its key (an as-of lookup)."""
    keys = list(keys)
    df = _with_bucket(df, order[0], width).withColumn("_v", value)
    upto = Window.partitionBy(*keys, _B).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_ff", F.last("_v", ignorenulls=True).over(upto))
    per_bucket = df.groupBy(*keys, _B).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*_order(order)))).alias("_lastv")
    )
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.last("_lastv", ignorenulls=True).over(before).alias("_carry"))
    return (
        df.join(carry, [*keys, _B])
        .withColumn(out, F.coalesce(F.col("_ff"), F.col("_carry")))
        .drop("_v", "_ff", "_carry", _B)
    )
