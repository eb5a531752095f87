"""Ordered computations per key that stay parallel when one key holds a large share of rows.

A window partitioned by the key alone sorts all of a key's rows in one task.
These helpers order rows only inside ``(key, bucket)`` groups, where the
bucket is a coarse, monotone function of the ordering (for example the UTC
day of a timestamp).  What crosses bucket boundaries is computed on a
one-row-per-bucket table and joined back on ``(key, bucket)``:

* :func:`with_previous`: the previous row's columns in key order; the first
  row of a bucket takes the last row of the key's previous non-empty bucket.
* :func:`with_next_match`: for each row the next later row of another table
  with the same key; after the last one of a bucket comes the first of the
  key's next non-empty bucket.
* :func:`with_running_sums`: cumulative sums in key order; a bucket's rows
  add the totals of all earlier buckets of the key.

The bucket table has one row per key and bucket, so its own window over a key
is as long as the key's number of buckets, not its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, bucket: str, order: list[str], cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><col>`` (the previous row's value) and ``<prefix>exists`` per key in order.

    ``order`` must sort rows within a key the same way as ``bucket`` then
    ``order`` would; ties in ``order`` are broken arbitrarily.
    """
    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    rows = df.withColumn("_pos", F.row_number().over(in_bucket))
    for c in cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(in_bucket))

    last = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_l_{c}") for c in cols]))
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    buckets = df.groupBy(key, bucket).agg(last.alias("_last")).select(
        key, bucket,
        *[F.lag(F.col(f"_last._l_{c}")).over(by_bucket).alias(f"_pb_{c}") for c in cols],
        F.lag(F.lit(True)).over(by_bucket).isNotNull().alias("_pb_exists"),
    )
    joined = rows.join(buckets, [key, bucket])
    first = F.col("_pos") == 1
    out = joined.withColumn(f"{prefix}exists", F.when(first, F.col("_pb_exists")).otherwise(F.lit(True)))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col(f"_pb_{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_pos", "_pb_exists", *[f"_lag_{c}" for c in cols], *[f"_pb_{c}" for c in cols])


def with_next_match(df: DataFrame, other: DataFrame, keys: list[str], time: str, value: str, bucket: Column,
                    prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><value>`` and ``<prefix><time>``: the earliest later row of ``other`` with equal ``keys``.

    Later means a greater ``time``, never an equal one; of several rows at that
    time the smallest ``value`` counts.  Both are null where there is none.
    ``bucket`` is a coarse, monotone function of ``time`` (see :func:`day_bucket`).
    ``keys`` and ``time`` must not be null.
    """
    # one candidate per key and moment, combined in each task before the shuffle
    found = other.groupBy(*keys, time).agg(F.min(value).alias("_value"))
    found = found.withColumn("_bucket", bucket).withColumn("_candidate", F.struct(time, F.col("_value").alias("value")))
    rows = df.withColumn("_bucket", bucket)

    # the first candidate of any later bucket, from one row per key and bucket
    heads = found.select(*keys, "_bucket", "_candidate").unionByName(rows.select(*keys, "_bucket"), allowMissingColumns=True)
    later = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.groupBy(*keys, "_bucket").agg(F.min("_candidate").alias("_head")).select(
        *keys, "_bucket", F.last("_head", ignorenulls=True).over(later).alias("_beyond"))

    # inside a bucket from the latest row back: at equal times a row comes before the candidates, and so doesn't see them
    both = rows.withColumn("_is_row", F.lit(True)).unionByName(
        found.select(*keys, time, "_bucket", "_candidate", F.lit(False).alias("_is_row")), allowMissingColumns=True)
    seen = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(time), F.desc("_is_row")).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("_near", F.last("_candidate", ignorenulls=True).over(seen)).filter("_is_row")
    match = F.coalesce("_near", "_beyond")
    return inside.join(heads, [*keys, "_bucket"], "left").select(
        *df.columns, match["value"].alias(f"{prefix}{value}"), match[time].alias(f"{prefix}{time}"))


def with_running_sums(df: DataFrame, key: str, bucket: str, order: list[str], values: list[str],
                      suffix: str = "_running") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over the key's rows up to and including this one."""
    in_bucket = (
        Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(key, bucket).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    bases = totals.select(
        key, bucket, *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_b_{v}") for v in values]
    )
    out = df.join(bases, [key, bucket])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_b_{v}") + F.sum(v).over(in_bucket))
    return out.drop(*[f"_b_{v}" for v in values])


def day_bucket(ts: str) -> Column:
    """The UTC day of a timestamp as a day number, a bucket for :func:`with_previous` and friends."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
