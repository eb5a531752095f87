"""Jobs that keep state give the same result, or nothing new, when they run again."""

from pyspark.sql import functions as F

from sluice.plans import rework


def test_incremental_intake_resumes_from_its_mark(spark, sf_dir, tmp_path):
    state = str(tmp_path / "inc")
    subs = spark.read.parquet(f"{sf_dir}/policy_submissions.parquet")
    cut = subs.select(F.percentile_approx("received_at", 0.5)).first()[0]
    part = rework.incremental_batch_intake(spark, sf_dir, state_dir=state, since=cut)
    later = subs.filter(F.col("received_at") > F.lit(cut)).count()
    assert part.agg(F.sum("rows")).first()[0] == later
    rest = rework.incremental_batch_intake(spark, sf_dir, state_dir=state)
    assert rest.count() == 0
    written = spark.read.parquet(f"{state}/accepted").count() + spark.read.parquet(f"{state}/rejected").count()
    assert written == later


def test_a_second_restart_redoes_nothing(spark, sf_dir, tmp_path):
    state = str(tmp_path / "restart")
    first = rework.restart_uncommitted_batches(spark, sf_dir, state_dir=state, run_time="2026-04-15 06:30:00")
    redone = {r.batch_id for r in first.collect()}
    assert redone
    again = rework.restart_uncommitted_batches(spark, sf_dir, state_dir=state, run_time="2026-04-15 07:30:00")
    assert again.count() == 0
    expected = spark.read.parquet(f"{sf_dir}/policy_submissions.parquet").filter(F.col("batch_id").isin(list(redone))).count()
    assert spark.read.parquet(f"{state}/records").count() == expected
    runs = spark.read.parquet(f"{state}/ingest_runs")
    assert runs.count() == len(redone) == runs.select("run_id").distinct().count()


def test_a_redone_batch_without_rows_loses_its_old_output(spark, sf_dir, tmp_path):
    state, later = str(tmp_path / "restart"), str(tmp_path / "later")
    rework.restart_uncommitted_batches(spark, sf_dir, state_dir=state)
    sizes = {r.batch_id: r["count"] for r in spark.read.parquet(f"{state}/records").groupBy("batch_id").count().collect()}
    batch = min(sizes)
    tables = {n: spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("policy_submissions", "policy_lines", "intake_batches", "ingest_runs")}
    tables["policy_submissions"] = tables["policy_submissions"].filter(F.col("batch_id") != batch)
    runs = tables["ingest_runs"]
    failed = runs.limit(1).withColumns({"batch_id": F.lit(batch), "attempt": F.lit(99), "status": F.lit("failed"), "run_id": F.lit(10**9)})
    tables["ingest_runs"] = runs.unionByName(failed)
    for name, table in tables.items():
        table.write.parquet(f"{later}/{name}.parquet")
    again = rework.restart_uncommitted_batches(spark, later, state_dir=state).collect()
    assert [(r.batch_id, r.rows) for r in again] == [(batch, 0)]
    del sizes[batch]
    assert {r.batch_id: r["count"] for r in spark.read.parquet(f"{state}/records").groupBy("batch_id").count().collect()} == sizes


def test_incremental_rerun_from_the_same_mark_replaces_its_rows(spark, sf_dir, tmp_path):
    state = str(tmp_path / "inc2")
    rework.incremental_batch_intake(spark, sf_dir, state_dir=state, since="2026-03-01 00:00:00")
    first = spark.read.parquet(f"{state}/accepted").count()
    rework.incremental_batch_intake(spark, sf_dir, state_dir=state, since="2026-03-01 00:00:00")
    assert spark.read.parquet(f"{state}/accepted").count() == first
