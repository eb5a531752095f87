"""Change-based version history per key, safe for keys that hold a large share of rows.

A new version starts at a row whose tracked attributes differ from the
previous row of the same key (nulls equal nulls, NaN equals NaN).  Finding
"the previous row" needs the key's rows in order.  A plain window over the
key would sort one hot key's rows in a single task, so rows are instead
ordered within ``(key, time bucket)`` groups:

* within a bucket, ``lag`` gives the previous row;
* the first row of a bucket takes the last row of the key's previous
  non-empty bucket, found on the small one-row-per-bucket table;
* version numbers are the running count of version starts: per-bucket counts
  are summed over earlier buckets (again on the bucket table) and added to
  the running count inside the bucket;
* ``valid_to`` joins each version to version + 1 of the same key.

Every window is therefore bounded by one bucket of one key, and every join is
keyed by (key, bucket) or (key, version), which spreads a hot key over many
partitions.  The input, the marked rows and the versions each feed two
branches of the plan, so they are checkpointed (to ``spark.checkpoint.dir``)
once instead of being recomputed per branch; this also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import with_previous, with_running_sums
from sluice.sources import fs


def version_history(
    rows: DataFrame,
    key: str,
    order: list[str],
    attrs: list[str],
    time_col: str,
    bucket_micros: int = 3_600_000_000,
) -> DataFrame:
    """One row per (key, version): version, valid_from, valid_to, the attributes and row count.

    ``order`` lists the ordering columns (the first must be ``time_col``);
    ``valid_from`` is ``time_col`` of the version's first row.
    """
    fs.ensure_checkpoint_dir(rows.sparkSession)
    df = rows.select(key, *dict.fromkeys(order + attrs + [time_col])).withColumn(
        "_bucket", F.floor(F.unix_micros(time_col) / F.lit(bucket_micros))
    ).checkpoint()
    prev = with_previous(df, key, "_bucket", order, attrs, prefix="_p_")
    unchanged = reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(f"_p_{a}")) for a in attrs])
    marked = prev.withColumn("_start", (~F.col("_p_exists") | ~unchanged).cast("int")).select(
        key, "_bucket", *dict.fromkeys(order + attrs + [time_col]), "_start"
    ).checkpoint()

    # Version number = the running count of version starts in key order.
    versioned = with_running_sums(marked, key, "_bucket", order, ["_start"]).withColumn(
        "version", F.col("_start_running").cast("int")
    )

    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(a).alias(f"_v_{a}") for a in attrs]))
    versions = versioned.groupBy(key, "version").agg(first.alias("_first"), F.count(F.lit(1)).alias("rows"))
    versions = versions.select(
        key, "version", F.col(f"_first.{time_col}").alias("valid_from"),
        *[F.col(f"_first._v_{a}").alias(a) for a in attrs], "rows",
    ).checkpoint()
    following = versions.select(
        F.col(key).alias("_k"), (F.col("version") - 1).alias("_pv"), F.col("valid_from").alias("valid_to")
    )
    out = versions.join(
        following, (versions[key] == following["_k"]) & (versions["version"] == following["_pv"]), "left"
    )
    return out.select(key, "version", "valid_from", "valid_to", *attrs, "rows")
