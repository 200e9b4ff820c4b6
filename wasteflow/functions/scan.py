"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key
to one task.  Terminal and connection keys are heavily skewed (one
terminal can send a large share of all rows), so these helpers split the
ordered sequence of each key into blocks:

1. the scan runs inside each ``(key, block)`` window, which is bounded;
2. a one-row summary per block (count, last value, maximum) is scanned
   over the blocks of each key, a table smaller by the block size;
3. the carried-in value from earlier blocks is joined back and combined.

The block column must be monotone in the scan order (for example
``seq div n`` or an hour bucket of a timestamp when the order starts with
that timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence, block: str,
                  out: str, weight: str | None = None, total_out: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row when None) over earlier rows
    of the same key, in ``order``.  The current row is excluded.  With
    ``total_out``, also add the key's total, from the same block summary."""
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    df = df.withColumn("__w", w)
    inner = Window.partitionBy(*keys, block).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("__in", F.coalesce(F.sum("__w").over(inner), F.lit(0).cast("bigint")))
    blocks = df.groupBy(*keys, block).agg(F.sum("__w").alias("__bt"))
    outer = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__carry", F.coalesce(F.sum("__bt").over(outer), F.lit(0).cast("bigint")))
    if total_out is not None:
        blocks = blocks.withColumn(total_out, F.sum("__bt").over(Window.partitionBy(*keys)))
    blocks = blocks.drop("__bt")
    return (df.join(blocks, [*keys, block], "left")
            .withColumn(out, F.col("__in") + F.col("__carry"))
            .drop("__w", "__in", "__carry"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence, block: str,
                   value: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same key.

    With a value that is never null this is ``lag``; with a value set only on
    some rows it is an as-of lookup of the latest such row before each row.
    """
    return previous_values(df, keys, order, block, {out: value})


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence, block: str,
                value: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key."""
    df = df.withColumn("__v", value)
    inner = Window.partitionBy(*keys, block).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.withColumn("__in", F.max("__v").over(inner))
    blocks = df.groupBy(*keys, block).agg(F.max("__v").alias("__bm"))
    outer = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__carry", F.max("__bm").over(outer)).drop("__bm")
    return (df.join(blocks, [*keys, block], "left")
            .withColumn(out, F.greatest(F.col("__in"), F.col("__carry")))
            .drop("__v", "__in", "__carry"))


def time_block(ts, micros: int = 3_600_000_000) -> Column:
    """Bucket of a timestamp, monotone in time (default: one hour)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(micros)).cast("bigint")


def id_block(col, size: int = 1 << 16) -> Column:
    """Bucket of an integer ordering column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence, block: str,
                    values: dict[str, Column]) -> DataFrame:
    """Several as-of lookups in one pass: for each ``out -> value``, add ``out``,
    the last non-null ``value`` among earlier rows of the same key.

    All lookups share one window per block, one block summary and one join,
    however many values there are.
    """
    order_cols = _cols(order)
    names = list(values)
    base = df.columns
    df = df.withColumn("__o", F.struct(*order_cols))
    for i, n in enumerate(names):
        df = df.withColumn(f"__v{i}", values[n])
    inner = Window.partitionBy(*keys, block).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    df = df.select("*", *[F.last(f"__v{i}", ignorenulls=True).over(inner).alias(f"__in{i}")
                          for i in range(len(names))])
    # max_by skips rows whose ordering is null, so each summary is the
    # block's last non-null value.
    blocks = df.groupBy(*keys, block).agg(
        *[F.max_by(f"__v{i}", F.when(F.col(f"__v{i}").isNotNull(), F.col("__o"))).alias(f"__bl{i}")
          for i in range(len(names))])
    outer = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, block, *[F.last(f"__bl{i}", ignorenulls=True).over(outer).alias(f"__c{i}")
                                           for i in range(len(names))])
    joined = df.join(blocks, [*keys, block], "left")
    return joined.select(*base, *[F.coalesce(F.col(f"__in{i}"), F.col(f"__c{i}")).alias(n)
                                  for i, n in enumerate(names)])


def key_rates(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows per key with their first and last time (``_n, _t0, _t1``).

    Computed from a raw table (two columns of a scan), these counts bound
    those of any table derived from it row by row, such as events, replies
    or acks of the same terminals."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                 F.min(F.unix_micros(ts)).alias("_t0"), F.max(F.unix_micros(ts)).alias("_t1"))


def with_time_blocks(df: DataFrame, keys: Sequence[str], ts: str, out: str = "_blk",
                     base_micros: int = 3_600_000_000, target_rows: int = 1 << 20,
                     rates: DataFrame | None = None) -> DataFrame:
    """Add ``out``, a time block that is monotone in ``ts`` within each key
    and holds about ``target_rows`` rows at most, even for a hot key.

    Keys with at most ``target_rows`` rows use ``base_micros`` wide blocks.
    Hotter keys get narrower blocks in proportion to their row count, from a
    table with one row per hot key; there are at most (rows / target_rows)
    hot keys, so that table is broadcast safely at any scale.  ``rates``
    (from ``key_rates`` over a source table) avoids computing ``df`` twice.
    """
    counts = key_rates(df, keys, ts) if rates is None else rates
    hot = counts.filter(F.col("_n") > target_rows).select(
        *keys,
        F.greatest(F.lit(1000).cast("bigint"),
                   F.least(F.lit(base_micros).cast("bigint"),
                           ((F.col("_t1") - F.col("_t0") + 1) * F.lit(target_rows) / F.col("_n")).cast("bigint")))
        .alias("_width"))
    j = df.join(F.broadcast(hot), list(keys), "left")
    width = F.coalesce(F.col("_width"), F.lit(base_micros).cast("bigint"))
    return j.withColumn(out, F.floor(F.unix_micros(ts) / width).cast("bigint")).drop("_width")
