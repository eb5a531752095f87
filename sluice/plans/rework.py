"""Reworking rejects and re-running batches: quarantine, incremental intake and restarts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.stamps import format_stamp, resolve_run_time
from sluice.functions.timecols import MICROS_PER_HOUR, hours_between
from sluice.operators.audit import outcome_counts
from sluice.operators.ordered import with_next_match
from sluice.operators.validate import annotate, split, with_outcome
from sluice.plans.lines import parsed_lines
from sluice.plans.runlog import batches_to_redo
from sluice.plans.shipped import SHIPPED_CHECKS
from sluice.sources import fs, snapshots
from sluice.sources.readers import load_table
from sluice.sources.tableset import TableSet
from sluice.sources.writers import write_frame

QUARANTINE_FIELDS = ["quarantine_id", "batch_id", "policy_number", "driver_age", "plate_number"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    fs.ensure_checkpoint_dir(spark)
    return out_dir.rstrip("/") if out_dir else fs.fresh_folder(spark, job)


def revalidate_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-check quarantined rows with the shipped checks, replacing their recorded errors.

    Rows that now pass are written without errors; the others with their new
    errors.  Returns every row with its outcome, new errors and the size of
    the recorded list.
    """
    out = _out(spark, out_dir, "revalidate_quarantine")
    q = load_table(spark, tables_dir, "quarantined_policies").withColumn(
        "previous_error_count", F.coalesce(F.size("validation_errors"), F.lit(0)).cast("int")
    )
    ok, ko = split(q, SHIPPED_CHECKS)
    write_frame(ok, f"{out}/accepted", "parquet", "overwrite", sink_name="released")
    write_frame(ko, f"{out}/rejected", "parquet", "overwrite", sink_name="still-rejected")
    tagged = with_outcome(q, SHIPPED_CHECKS)
    return tagged.select("quarantine_id", "outcome", "validation_errors", "previous_error_count")


def quarantine_release(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       run_time: datetime | str | None = None) -> DataFrame:
    """Release steward-corrected quarantined rows that now pass into the accepted output.

    Released rows are added to ``<state_dir>/accepted`` and the quarantine is
    republished without them (``<state_dir>/quarantine``, replaced
    atomically), so a rerun reads the smaller quarantine and releases nothing
    twice.  The first run starts from the ``quarantined_policies`` table.
    Each run's released rows go to a partition named after the quarantine
    version it read, overwritten on rerun, so a run that stops between the
    two writes and is rerun does not add its rows twice.
    """
    state = _out(spark, state_dir, "quarantine_release")
    current_path = snapshots.current_path(spark, f"{state}/quarantine")
    source_version = current_path.rsplit("/", 1)[1] if current_path else "initial"
    current = snapshots.read_current(spark, f"{state}/quarantine")
    q = current if current is not None else load_table(spark, tables_dir, "quarantined_policies")
    ok, _ = split(q, SHIPPED_CHECKS)
    released = ok.filter(F.col("corrected_at").isNotNull()).select(
        *QUARANTINE_FIELDS, F.lit(format_stamp(run_time)).alias("released_dt")
    ).checkpoint()
    write_frame(released, f"{state}/accepted/from_version={source_version}", "parquet", "overwrite",
                sink_name="released")
    remaining = q.join(released.select("quarantine_id"), "quarantine_id", "left_anti")
    snapshots.publish(remaining, f"{state}/quarantine")
    return released


MARKS = "_high_water_marks"


def incremental_batch_intake(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             since: datetime | str | None = None) -> DataFrame:
    """Ingest typed records received after the high-water mark and add them to the outputs.

    The mark is ``since`` when given, else the one stored in ``state_dir``
    by the previous run, else the beginning of the feed.  The new mark (the
    latest received_at processed) is stored only after both writes succeed.
    Returns one row per ingested batch.
    """
    state = _out(spark, state_dir, "incremental_batch_intake")
    mark = since
    if mark is None:
        stored = fs.latest_text(spark, f"{state}/{MARKS}")
        mark = stored.strip() if stored else None
    df = load_table(spark, tables_dir, "policy_submissions")
    since_part = "beginning"
    if mark is not None:
        since_ts = resolve_run_time(mark)
        since_part = since_ts.strftime("%Y%m%dT%H%M%S%f")
        df = df.filter(F.col("received_at") > F.lit(since_ts).cast("timestamp"))
    ok, ko = split(df, SHIPPED_CHECKS)
    # One partition per starting mark, overwritten on rerun: a run that stops
    # before it records its new mark and is rerun does not add its rows twice.
    write_frame(ok, f"{state}/accepted/since={since_part}", "parquet", "overwrite", sink_name="accepted")
    write_frame(ko, f"{state}/rejected/since={since_part}", "parquet", "overwrite", sink_name="rejected")
    newest = df.agg(F.max(F.unix_micros("received_at")).alias("m")).first()["m"]
    if newest is not None:
        from datetime import timedelta, timezone

        stamp = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(newest))
        fs.publish_text(spark, f"{state}/{MARKS}", stamp.isoformat())
    counts = outcome_counts(df, SHIPPED_CHECKS, ["batch_id"])
    arrival = df.groupBy("batch_id").agg(F.max("received_at").alias("received_at"))
    return counts.join(arrival, "batch_id").select("batch_id", "received_at", "rows", "accepted_rows", "rejected_rows")


def restart_uncommitted_batches(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                run_time: datetime | str | None = None) -> DataFrame:
    """Re-ingest every batch whose latest run did not commit, and log a new run for each.

    A batch's accepted and rejected rows lie together in its own partition of
    ``<state_dir>/records`` or ``<state_dir>/inputs`` (column outcome), so redoing
    it replaces both sides at once and leaves other batches untouched; a batch that has no rows any more
    ends up empty.  New run
    rows (next attempt, status committed) are appended to
    ``<state_dir>/ingest_runs``, which the next restart reads too.
    """
    state = _out(spark, state_dir, "restart_uncommitted_batches")
    when = resolve_run_time(run_time)
    logged = spark.read.parquet(f"{state}/ingest_runs") if fs.exists(spark, f"{state}/ingest_runs") else None
    redo = batches_to_redo(spark, tables_dir, logged).checkpoint()

    typed = load_table(spark, tables_dir, "policy_submissions").join(
        redo.filter(F.col("source_name") == "policy_records").select("batch_id"), "batch_id", "left_semi"
    )
    lines = parsed_lines(load_table(spark, tables_dir, "policy_lines")).join(
        redo.filter(F.col("source_name") == "policy_inputs").select("batch_id"), "batch_id", "left_semi"
    )
    for name, df in (("records", typed), ("inputs", lines)):
        write_frame(with_outcome(df, SHIPPED_CHECKS), f"{state}/{name}", "parquet", "overwrite", partition_by=["batch_id"])

    rows = typed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).unionByName(
        lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    )
    result = redo.join(rows, "batch_id", "left").select(
        "batch_id", "last_status", "attempts", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    empty = {r.batch_id for r in result.filter("rows = 0").select("batch_id").collect()}
    for name, df in (("records", typed), ("inputs", lines)):
        # a write replaces only the partitions it has rows for
        for batch in empty.intersection(fs.list_folder_values(spark, f"{state}/{name}", "batch_id")):
            nothing = with_outcome(df, SHIPPED_CHECKS).drop("batch_id").limit(0)
            write_frame(nothing, f"{state}/{name}/batch_id={batch}", "parquet", "overwrite")
    runs = load_table(spark, tables_dir, "ingest_runs").select("run_id")
    if logged is not None:
        runs = runs.unionByName(logged.select("run_id"))
    next_id = runs.agg(F.max("run_id")).first()[0] or 0
    new_runs = redo.select(
        # Unique ids above every existing one, assigned without a global sort.
        (F.lit(next_id) + 1 + F.monotonically_increasing_id()).alias("run_id"),
        "batch_id", F.lit("restart").alias("flow_name"), (F.col("attempts") + 1).cast("int").alias("attempt"),
        F.lit("committed").alias("status"),
        F.lit(when).cast("timestamp").alias("started_at"), F.lit(when).cast("timestamp").alias("finished_at"),
    )
    write_frame(new_runs, f"{state}/ingest_runs", "parquet", "append", sink_name="runs")
    return result


def quarantine_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: how much of its quarantine is waiting, corrected, still failing or carrying stale errors.

    ``stale_errors`` counts rows whose recorded error list is non-empty although
    their current values pass the shipped checks, so a rerun would release
    them.  ``oldest_ingestion_dt`` is the earliest rejection stamp still waiting.
    """
    from sluice.functions.rules import bind
    from sluice.operators.validate import any_failure

    q = load_table(spark, tables_dir, "quarantined_policies")
    failing = any_failure(bind(q, SHIPPED_CHECKS))
    corrected = F.col("corrected_at").isNotNull()
    return q.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("quarantined_rows"),
        F.count_if(corrected).alias("corrected_rows"),
        F.count_if(corrected & failing).alias("corrected_still_failing"),
        F.count_if(~corrected).alias("never_corrected"),
        F.count_if((F.coalesce(F.size("validation_errors"), F.lit(0)) > 0) & ~failing).alias("stale_errors"),
        F.min("ingestion_dt").alias("oldest_ingestion_dt"),
    )


def asked_for(offered: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``offered`` whose ``keys`` some row of ``wanted`` has.

    Checkpointed, so that the join can split a key that holds many rows, whatever is done with the result.
    """
    return offered.join(wanted.select(*keys), keys, "left_semi").checkpoint()


def rejected_record_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejected typed record (copies dropped): the first later accepted record that replaces it, if any.

    That is one with the same policy number and, where the rejected record has a
    plate, the same plate.  Records without a policy number are never resolved.
    Per policy and plate, records are ordered only within hours, so a policy that
    holds many records is spread over many groups.
    """
    fs.ensure_checkpoint_dir(spark)
    feed = load_table(spark, tables_dir, "policy_submissions").select(
        "submission_id", "batch_id", "policy_number", "plate_number", "driver_age", "received_at")
    accepted, rejected = split(feed, SHIPPED_CHECKS)
    rejected = rejected.dropDuplicates(["submission_id"]).drop("driver_age", "validation_errors").checkpoint()
    named = F.coalesce(F.col("policy_number") != "", F.lit(False))
    # "" stands for any plate: every accepted record answers under its plate and under ""
    wanted = rejected.filter(named).withColumn("plate_number", F.coalesce("plate_number", F.lit("")))
    offered = accepted.withColumn("plate_number", F.explode(F.array(F.col("plate_number"), F.lit(""))))
    offered = asked_for(offered.drop("batch_id", "driver_age"), wanted, ["policy_number", "plate_number"])
    hour = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_HOUR))
    found = with_next_match(wanted, offered, ["policy_number", "plate_number"], "received_at", "submission_id", hour)
    keep = ["submission_id", "batch_id", "policy_number"]
    resolved = found.select(*keep, F.col("next_submission_id").alias("resolved_by"),
                            hours_between("next_received_at", "received_at").alias("hours_to_resolve"))
    return resolved.unionByName(rejected.filter(~named).select(*keep), allowMissingColumns=True)


def only_partner(pairs: DataFrame, key: str, other: str) -> DataFrame:
    """``(known_<key>, only_<other>)`` for each key that occurs with exactly one other value."""
    ends = pairs.groupBy(key).agg(F.min(other).alias("low"), F.max(other).alias("high")).filter("low = high")
    return ends.select(F.col(key).alias(f"known_{key}"), F.col("low").alias(f"only_{other}"))


def rejected_record_repair(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Fill gaps of rejected typed records from accepted records and the master, and accept those that then pass.

    A missing plate is the only one known for the policy number, a missing policy number the only
    one known for the plate; then a missing age is the master's for the policy number.  Values that
    are there never change.  ``filled`` names the filled fields.

    Keeps two tables in ``state_dir`` (see :mod:`sluice.sources.tableset`): repaired records are added to
    ``accepted`` unless an earlier run did so, and ``rejected`` is replaced by the open ones with the errors left.
    """
    fs.ensure_checkpoint_dir(spark)
    policy, plate = "policy_number", "plate_number"
    missing = lambda c: F.col(c).isNull() | (F.col(c) == "")
    feed = load_table(spark, tables_dir, "policy_submissions").select("submission_id", "batch_id", "line_no", policy, "driver_age", plate)
    master = load_table(spark, tables_dir, "policy_master").select(policy, plate, "driver_age")
    accepted, rejected = split(feed, SHIPPED_CHECKS)
    pairs = accepted.select(policy, plate).unionByName(master.select(policy, plate)).filter(~missing(policy) & ~missing(plate))
    # tables of one row per key are checkpointed, so that the join can split a policy with many rejected records
    plates, policies = only_partner(pairs, policy, plate).checkpoint(), only_partner(pairs, plate, policy).checkpoint()
    ages = master.filter("driver_age is not null").select(F.col(policy).alias("aged"), F.col("driver_age").alias("known_age")).checkpoint()

    # a record looks up only what it lacks, so complete ones don't meet in a join
    rows = rejected.drop("validation_errors")
    rows = rows.join(plates, missing(plate) & (F.col(policy) == F.col(f"known_{policy}")), "left")
    rows = rows.join(policies, missing(policy) & (F.col(plate) == F.col(f"known_{plate}")), "left")
    rows = rows.withColumns({c: F.coalesce(f"only_{c}", c) for c in (policy, plate)})
    rows = rows.join(ages, F.col("driver_age").isNull() & (F.col(policy) == F.col("aged")), "left")
    names = [F.when(F.col(value).isNotNull(), F.lit(c)) for c, value in ((policy, f"only_{policy}"), (plate, f"only_{plate}"), ("driver_age", "known_age"))]
    rows = rows.withColumn("filled", F.concat_ws(",", *names)).withColumn("driver_age", F.coalesce("driver_age", "known_age"))
    rows = annotate(rows.select(*feed.columns, "filled"), SHIPPED_CHECKS).checkpoint()

    state = TableSet(spark, state_dir or fs.fresh_folder(spark, "record_repair"))
    change, passes = state.begin(), F.size("validation_errors") == 0
    repaired, done = rows.filter(passes).drop("validation_errors"), state.read("accepted")
    change.append("accepted", repaired if done is None else repaired.join(done.select("submission_id"), "submission_id", "left_anti"))
    change.replace("rejected", rows.filter(~passes))
    change.commit()
    outcome = F.when(passes, "repaired").otherwise("open").alias("outcome")
    return rows.select("submission_id", "batch_id", "line_no", policy, "driver_age", plate, "filled", outcome)
