"""What a change of rules would do, before it is made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.rules import Check, bind
from sluice.operators.validate import any_failure
from sluice.plans.records import catalogue_checks
from sluice.plans.shipped import SHIPPED_CHECKS
from sluice.sources.readers import load_table


COUNTS = ["rows", "rejected_now", "rejected_then", "newly_rejected", "newly_accepted"]


def compare_rules(records: DataFrame, now: list[Check], then: list[Check], by: str) -> tuple[DataFrame, dict[str, Check]]:
    """Per group of records, how many change sides when the rules ``then`` replace the rules ``now``.

    Both sets are judged in one pass over the records.  Returns the counts (``by``, then
    COUNTS, then one column per rule with the newly rejected records that fail it) and the
    rule of each such column, in rule order.  Unknown rules are skipped with a warning.
    """
    before, bound = any_failure(bind(records, now)), bind(records, then, strict=False)
    after = any_failure(bound)
    rules = {f"rule_{i}": b.check for i, b in enumerate(bound)}
    judged = records.select(by, before.alias("before"), after.alias("after"), *[b.fails.alias(c) for c, b in zip(rules, bound)])
    new = F.col("after") & ~F.col("before")
    counts = judged.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("before").alias("rejected_now"), F.count_if("after").alias("rejected_then"),
        F.count_if(new).alias("newly_rejected"), F.count_if(F.col("before") & ~F.col("after")).alias("newly_accepted"),
        *[F.count_if(new & F.col(c)).alias(c) for c in rules],
    )
    return counts, rules


def rule_change_dry_run(spark: SparkSession, tables_dir: str, step_name: str = "policy_check") -> DataFrame:
    """Per broker: records that would change sides if the catalogue's rules of a step replaced the shipped checks.

    ``main_field`` and ``main_rule`` name the rule that most newly rejected records
    fail, of equal ones the first.  Records of unknown senders form a group of their own.
    """
    records = load_table(spark, tables_dir, "policy_submissions")
    per_batch, rules = compare_rules(records, SHIPPED_CHECKS, catalogue_checks(spark, tables_dir, step_name), "batch_id")
    batches = load_table(spark, tables_dir, "intake_batches").select("batch_id", "broker_id")
    per_broker = per_batch.join(batches, "batch_id", "left").groupBy("broker_id").agg(*[F.sum(c).alias(c) for c in [*COUNTS, *rules]])
    causes = [
        F.struct(F.col(c).alias("records"), F.lit(-i).alias("place"), F.lit(check.field).alias("field"), F.lit(check.token).alias("rule"))
        for i, (c, check) in enumerate(rules.items())
    ]
    main = F.when(F.col("newly_rejected") > 0, F.array_max(F.array(*causes))) if causes else F.lit(None).cast("struct<field:string,rule:string>")
    return per_broker.withColumn("main", main).select(
        "broker_id", *COUNTS, F.col("main.field").alias("main_field"), F.col("main.rule").alias("main_rule"))
