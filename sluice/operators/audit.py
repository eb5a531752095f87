"""Counting outcomes: how many rows were received, rejected and how many checks failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.rules import BoundCheck, Check, bind
from sluice.operators.validate import any_failure, failure_count


def outcome_aggs(bound: list[BoundCheck]) -> list[Column]:
    """rows, rejected_rows and errors (failed checks) as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_failure(bound)).alias("rejected_rows"),
        F.sum(failure_count(bound)).cast("bigint").alias("errors"),
    ]


def outcome_counts(df: DataFrame, checks: list[Check], by: list[str]) -> DataFrame:
    """Per group: rows, accepted_rows, rejected_rows and errors.

    A hash aggregation with a map-side partial step, so a group holding a
    large share of the rows is combined in every task before the shuffle.
    """
    bound = bind(df, checks)
    counted = df.groupBy(*by).agg(*outcome_aggs(bound))
    return counted.withColumn("accepted_rows", F.col("rows") - F.col("rejected_rows"))


def check_failure_counts(df: DataFrame, checks: list[Check], by: list[str] | None = None) -> DataFrame:
    """Per group and check: failing rows and failing rows with a null value, in long form.

    One aggregation computes every check's counts; ``stack`` then turns the
    wide row into one row per check.
    """
    bound = bind(df, checks)
    aggs = [F.count(F.lit(1)).alias("group_rows"), F.count_if(any_failure(bound)).alias("group_rejected")]
    for i, b in enumerate(bound):
        aggs.append(F.count_if(b.fails).alias(f"f{i}"))
        aggs.append(F.count_if(b.fails & F.col(b.check.field).isNull()).alias(f"n{i}"))
    by = by or []
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(b.check.field).alias("field"),
            F.lit(b.check.token).alias("rule"),
            F.lit(b.message).alias("message"),
            F.col(f"f{i}").alias("errors"),
            F.col(f"n{i}").alias("null_values"),
        )
        for i, b in enumerate(bound)
    ]
    return wide.select(*by, "group_rows", "group_rejected", F.inline(F.array(*entries)))
