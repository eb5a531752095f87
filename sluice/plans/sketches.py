"""Approximate and sampled views of the feed, cheap enough for the whole history.

* distinct policies per day: HyperLogLog++ (``approx_count_distinct``), a
  fixed-size sketch per group merged across tasks.
* age percentiles: Greenwald-Khanna summaries (``percentile_approx``).
* frequent policy numbers: exact, from per-task candidates (a value frequent
  overall is frequent in some task), so no count per distinct value is shuffled.
* error sample: every error row is kept or not by a seeded hash of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timecols import utc_date
from sluice.operators.frequent import frequent_values
from sluice.operators.validate import error_rows, split
from sluice.plans.shipped import SHIPPED_CHECKS
from sluice.sources.readers import load_table


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_submissions")


def _has_policy(df: DataFrame) -> DataFrame:
    return df.filter(F.col("policy_number").isNotNull() & (F.col("policy_number") != ""))


def approx_distinct_policies_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival day: exact rows and an estimate of distinct policy numbers."""
    df = _has_policy(_subs(spark, tables_dir))
    return df.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("policy_number", rsd).cast("double").alias("distinct_policies"),
    )


def driver_age_quantiles_by_channel(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per channel (null is a group): accepted rows and approximate p50, p90, p99 driver age."""
    ok = split(_subs(spark, tables_dir), SHIPPED_CHECKS)[0]
    q = F.percentile_approx("driver_age", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "channel", "rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def frequent_policy_numbers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Policy numbers holding at least ``min_share`` of all records, with their exact share.

    Candidates come from each task's locally frequent values, so no count per
    distinct policy number is shuffled (see :mod:`sluice.operators.frequent`).
    Null and "" are no policy numbers; their rows only count in the total.
    """
    found = frequent_values(_subs(spark, tables_dir), "policy_number", min_share)
    return _has_policy(found).select("policy_number", "share")


def sample_errors_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of all validation errors, each kept independently; same seed, same sample.

    Equal errors are numbered, and a hash of seed, error and number decides, so the
    sample doesn't depend on how the feed is split into files or tasks.
    """
    errors = error_rows(_subs(spark, tables_dir), SHIPPED_CHECKS, ["submission_id"])
    columns = ["submission_id", "field", "rule", "message"]
    copies = errors.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    draw = F.pmod(F.xxhash64(F.lit(seed), *columns, "copy"), F.lit(1_000_000))
    return numbered.filter(draw < F.lit(fraction * 1_000_000)).select(*columns)
