"""Which rejected records a later record has replaced, and how the candidates for that are found."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sluice.plans.rework import asked_for, rejected_record_resolution

SCHEMA = "submission_id long, batch_id long, policy_number string, plate_number string, driver_age long, received_at timestamp"


def test_rejects_find_their_first_replacement(spark, tmp_path):
    at = lambda hours: datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    resend = (1, 1, "P", "", 30, at(0))
    rows = [
        resend, resend,  # sent twice
        (2, 1, "P", "A", None, at(1)), (3, 1, "P", None, 30, at(9)), (4, 1, None, "A", 30, at(0)), (5, 1, "", "A", 30, at(0)), (6, 1, " ", "A", None, at(0)),
        (10, 2, "P", "B", 30, at(0)), (11, 2, "P", "B", 30, at(2)), (13, 2, "P", "A", 30, at(5)), (12, 2, "P", "A", 30, at(5)), (14, 2, "Q", "A", 30, at(6)), (15, 2, " ", "A", 30, at(7)),
    ]
    path = f"{tmp_path}/policy_submissions.parquet"
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    got = {r.submission_id: (r.resolved_by, r.hours_to_resolve) for r in rejected_record_resolution(spark, str(tmp_path)).collect()}
    assert got == {1: (11, 2.0), 2: (12, 4.0), 3: (None, None), 4: (None, None), 5: (None, None), 6: (15, 7.0)}
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(path)
    assert rejected_record_resolution(spark, str(tmp_path)).count() == 0


def test_only_records_asked_for_are_kept_and_one_key_is_dealt_over_several_tasks(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in keys}
    offered = spark.range(0, 80000, 1, 16).selectExpr("id", "if(id % 2 = 0, 'fleet', concat('p', id)) as policy", "'' as plate")
    wanted = spark.createDataFrame([("fleet", ""), ("fleet", ""), ("p7", ""), ("p9", "other"), ("none", "")], "policy string, plate string")
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        found = asked_for(offered, wanted, ["policy", "plate"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40001 == found.select("id").distinct().count() and max(sizes) < 20000
