"""Intake monitoring reports: rejection rates, volumes, lateness, brokers and batch counts.

Every report aggregates the record feed first (map-side partial aggregation,
so a hot batch, broker or policy is combined per task before any shuffle) and
only then joins the small per-batch result to batch and broker metadata.
Joins to ``intake_batches`` and ``brokers`` are left to Spark's adaptive planner,
which broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.rules import bind
from sluice.functions.timecols import MICROS_PER_HOUR, hours_between, utc_date, utc_hour_start
from sluice.operators.audit import check_failure_counts, outcome_counts
from sluice.operators.ordered import day_bucket, with_previous, with_running_sums
from sluice.operators.validate import any_failure
from sluice.plans.shipped import SHIPPED_CHECKS
from sluice.sources.readers import load_table

TYPED_SOURCE = "policy_records"
LINES_SOURCE = "policy_inputs"


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_submissions")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "intake_batches")


def _brokers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "brokers")


def per_batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_id, rows, accepted_rows, rejected_rows, errors over the typed feed."""
    return outcome_counts(_subs(spark, tables_dir), SHIPPED_CHECKS, ["batch_id"])


def rejection_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each error occurs, how many had null values, and its share of rejected rows."""
    counts = check_failure_counts(_subs(spark, tables_dir), SHIPPED_CHECKS)
    return counts.filter(F.col("errors") > 0).select(
        "field", "rule", "message", "errors", "null_values",
        (F.col("errors") / F.col("group_rejected")).alias("share_of_rejected"),
    )


def rejection_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed batch (also batches without records): rows, accepted, rejected, rate."""
    per_batch = per_batch_outcomes(spark, tables_dir)
    batches = _batches(spark, tables_dir).filter(F.col("source_name") == TYPED_SOURCE).select("batch_id", "broker_id")
    joined = batches.join(per_batch, "batch_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    rejected = F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id", "broker_id",
        rows.alias("rows"), (rows - rejected).alias("accepted_rows"), rejected.alias("rejected_rows"),
        F.when(rows > 0, rejected / rows).alias("reject_rate"),
    )


def _per_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_batch = per_batch_outcomes(spark, tables_dir)
    batches = _batches(spark, tables_dir).select("batch_id", "broker_id")
    return (
        per_batch.join(batches, "batch_id", "left")
        .groupBy("broker_id")
        .agg(F.sum("rows").alias("rows"), F.sum("rejected_rows").alias("rejected_rows"))
    )


def rejection_rate_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending broker (null and unknown ids included): rows, rejected, rate."""
    brokers = _brokers(spark, tables_dir).select("broker_id", "broker_code", F.lit(True).alias("known"))
    per_broker = _per_broker(spark, tables_dir)
    return per_broker.join(brokers, "broker_id", "left").select(
        "broker_id", "broker_code",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "rows", "rejected_rows",
        (F.col("rejected_rows") / F.col("rows")).alias("reject_rate"),
    )


def top_rejecting_brokers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` known brokers with the most rejected records (ties by broker_id)."""
    brokers = _brokers(spark, tables_dir).select("broker_id", "broker_code")
    ranked = (
        _per_broker(spark, tables_dir)
        .join(brokers, "broker_id", "inner")
        .orderBy(F.desc("rejected_rows"), F.asc("broker_id"))
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("rejected_rows"), F.asc("broker_id")))
    return ranked.select(rank.alias("rank"), "broker_id", "broker_code", "rejected_rows", "rows")


def batch_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared versus received rows per batch (blank lines and copies count)."""
    typed = _subs(spark, tables_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("typed_rows"))
    lines = load_table(spark, tables_dir, "policy_lines").groupBy("batch_id").agg(F.count(F.lit(1)).alias("line_rows"))
    batches = _batches(spark, tables_dir).select("batch_id", "source_name", "declared_rows")
    joined = batches.join(typed, "batch_id", "left").join(lines, "batch_id", "left")
    actual = (
        F.when(F.col("source_name") == TYPED_SOURCE, F.coalesce("typed_rows", F.lit(0)))
        .when(F.col("source_name") == LINES_SOURCE, F.coalesce("line_rows", F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return joined.select(
        "batch_id", "source_name", "declared_rows", actual.alias("actual_rows"),
        (actual - F.col("declared_rows")).alias("difference"),
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(actual == F.col("declared_rows"), "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def hourly_intake_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per whole UTC hour of arrival, accepted and rejected."""
    df = _subs(spark, tables_dir)
    counted = outcome_counts(df.withColumn("w", F.window("received_at", "1 hour")), SHIPPED_CHECKS, ["w"])
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "rows", "accepted_rows", "rejected_rows",
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per batch with late records: late rows (lag over ``late_hours``), all rows, worst lag."""
    df = _subs(spark, tables_dir)
    lag_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    per_batch = df.groupBy("batch_id").agg(
        F.count_if(lag_micros > F.lit(int(late_hours * MICROS_PER_HOUR))).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max(hours_between("received_at", "event_time")).alias("max_lag_hours"),
    )
    return per_batch.filter(F.col("late_rows") > 0)


def sliding_rejection_rate(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Rejection rate over ``hours``-long windows starting at every whole UTC hour.

    Records are first counted per hour; each hourly count is then added to
    the ``hours`` windows that contain it.  The expansion happens on the
    small hourly table, never on the records.
    """
    df = _subs(spark, tables_dir)
    bound = bind(df, SHIPPED_CHECKS)
    hourly = df.groupBy(utc_hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_failure(bound)).alias("rejected_rows")
    )
    spread = hourly.select(
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k"), "hour", "rows", "rejected_rows"
    ).select(
        F.timestamp_micros(F.unix_micros("hour") - F.col("k") * F.lit(MICROS_PER_HOUR)).alias("window_start"),
        "rows", "rejected_rows",
    )
    summed = spread.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.sum("rejected_rows").alias("rejected_rows")
    )
    return summed.withColumn("reject_rate", F.col("rejected_rows") / F.col("rows"))


def running_rejections_per_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker, cumulative received and rejected records, batch by batch in arrival order.

    The running sums run over per-batch totals, ordered inside (broker, UTC
    day) groups; earlier days enter through a one-row-per-day table, so even a
    broker sending most batches is not sorted in one task.
    """
    per_batch = per_batch_outcomes(spark, tables_dir)
    batches = (
        _batches(spark, tables_dir)
        .filter((F.col("source_name") == TYPED_SOURCE) & F.col("broker_id").isNotNull())
        .select("batch_id", "broker_id", "received_at")
    )
    joined = batches.join(per_batch, "batch_id", "inner").withColumn("_day", day_bucket("received_at"))
    summed = with_running_sums(joined, "broker_id", "_day", ["received_at", "batch_id"], ["rows", "rejected_rows"])
    return summed.select(
        "broker_id", "batch_id", "received_at",
        F.col("rows").alias("batch_rows"), F.col("rejected_rows").alias("batch_rejected"),
        F.col("rows_running").alias("cumulative_rows"), F.col("rejected_rows_running").alias("cumulative_rejected"),
    )


def daily_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date and field: failing rows and all rows of that day."""
    df = _subs(spark, tables_dir).withColumn("event_date", utc_date("event_time"))
    counts = check_failure_counts(df, SHIPPED_CHECKS, ["event_date"])
    per_field = counts.groupBy("event_date", "field").agg(
        F.sum("errors").alias("errors"), F.first("group_rows").alias("day_rows")
    )
    return per_field.filter(F.col("errors") > 0).select("event_date", "field", "errors", "day_rows")


def batch_rejection_anomalies(spark: SparkSession, tables_dir: str, min_rows: int = 20, sigmas: float = 3.0) -> DataFrame:
    """Typed batches whose rejection rate is more than ``sigmas`` deviations above the mean.

    Mean and population deviation over batches come from scalar subqueries
    on the per-batch table, so nothing is collected to the driver.
    """
    per_batch = per_batch_outcomes(spark, tables_dir).withColumn(
        "reject_rate", F.col("rejected_rows") / F.col("rows")
    )
    mean_rate = per_batch.select(F.avg("reject_rate")).scalar()
    sd_rate = per_batch.select(F.stddev_pop("reject_rate")).scalar()
    flagged = per_batch.filter(
        (F.col("rows") >= min_rows) & (F.col("reject_rate") > mean_rate + F.lit(sigmas) * sd_rate)
    )
    batches = _batches(spark, tables_dir).select("batch_id", "broker_id")
    return flagged.join(batches, "batch_id", "left").select(
        "batch_id", "broker_id", "rows", "reject_rate",
        mean_rate.alias("mean_rate"), sd_rate.alias("sd_rate"),
    )


def broker_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose sender is missing, unknown to the broker list, or inactive."""
    brokers = _brokers(spark, tables_dir).select("broker_id", F.col("active"), F.lit(True).alias("known"))
    joined = _batches(spark, tables_dir).select("batch_id", "broker_id").join(brokers, "broker_id", "left")
    problem = (
        F.when(F.col("broker_id").isNull(), "missing")
        .when(F.col("known").isNull(), "unknown")
        .when(~F.col("active"), "inactive")
    )
    return joined.select("batch_id", "broker_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def broker_activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each broker's batch arrivals grouped into sessions split by quiet gaps of ``gap_minutes`` or more.

    An arrival starts a session when it is the broker's first or comes at
    least one gap after the previous arrival; the session number is the
    running count of starts.  Both steps order arrivals only inside
    (broker, UTC day) groups, so a broker sending most batches is not sorted in
    one task.  A session ends one gap after its last arrival.
    """
    gap_micros = gap_minutes * 60_000_000
    order = ["received_at", "batch_id"]
    batches = (
        _batches(spark, tables_dir)
        .filter(F.col("broker_id").isNotNull())
        .select("broker_id", "batch_id", "received_at", "declared_rows")
        .withColumn("_day", day_bucket("received_at"))
    )
    prev = with_previous(batches, "broker_id", "_day", order, ["received_at"], prefix="_prev_")
    gap = F.unix_micros("received_at") - F.unix_micros("_prev_received_at")
    starts = prev.withColumn("_start", (~F.col("_prev_exists") | (gap >= F.lit(gap_micros))).cast("int"))
    numbered = with_running_sums(starts, "broker_id", "_day", order, ["_start"])
    sessions = numbered.groupBy("broker_id", "_start_running").agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("_last"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("declared_rows").alias("declared_rows"),
    )
    return sessions.select(
        "broker_id", "session_start",
        F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_micros)).alias("session_end"),
        "batches", "declared_rows",
    )


def field_completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the typed feed: null, empty, blank and NaN counts, in one pass."""
    from pyspark.sql import types as T

    df = _subs(spark, tables_dir)
    aggs, entries = [F.count(F.lit(1)).alias("rows")], []
    zero = F.lit(0).cast("bigint")
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        empties = blanks = nans = zero
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e{i}"))
            aggs.append(F.count_if(F.regexp_like(c, F.lit("(?U)^\\s+$"))).alias(f"b{i}"))
            empties, blanks = F.col(f"e{i}"), F.col(f"b{i}")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            aggs.append(F.count_if(F.size(c) == 0).alias(f"e{i}"))
            empties = F.col(f"e{i}")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            nans = F.col(f"x{i}")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"), F.col("rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                empties.alias("empties"), blanks.alias("blanks"), nans.alias("nans"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def broker_weekly_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending broker and UTC week of arrival (weeks start on Monday): rows, rejects and top error field.

    The top error field is the field with the most failures that week (ties by
    field name); null when nothing failed.  Records are counted per batch
    first, then batch totals are rolled up per broker and week.
    """
    df = _subs(spark, tables_dir)
    bound = bind(df, SHIPPED_CHECKS)
    per_batch = df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_failure(bound)).alias("rejected_rows"),
        F.min("received_at").alias("received_at"),
        *[F.count_if(b.fails).alias(f"f{i}") for i, b in enumerate(bound)],
    )
    batches = _batches(spark, tables_dir).select("batch_id", "broker_id")
    day = utc_date("received_at")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = per_batch.join(batches, "batch_id", "left").groupBy("broker_id", week.alias("week_start")).agg(
        F.sum("rows").alias("rows"), F.sum("rejected_rows").alias("rejected_rows"),
        *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(bound))],
    )
    ranked = F.sort_array(F.array(*[
        F.struct((-F.col(f"f{i}")).alias("neg"), F.lit(b.check.field).alias("field"))
        for i, b in enumerate(bound)
    ]))[0]
    return weekly.select(
        "broker_id", "week_start", "rows", "rejected_rows",
        (F.col("rejected_rows") / F.col("rows")).alias("reject_rate"),
        F.when(ranked["neg"] < 0, ranked["field"]).alias("top_error_field"),
    )


def channel_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-channel spellings that differ only in case or surrounding spaces, per normalised channel.

    One row per normalised channel (lower case, spaces trimmed; null stays its
    own group): how many raw spellings occur, how many records use a spelling
    other than the normalised one, and all records.
    """
    df = _subs(spark, tables_dir)
    norm = F.lower(F.trim("channel"))
    per_raw = df.groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy(norm.alias("channel_key")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum(F.when(~F.col("channel").eqNullSafe(norm), F.col("n")).otherwise(F.lit(0))).alias("nonstandard_rows"),
        F.sum("n").alias("rows"),
    )


def policy_number_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: records whose policy number is null, empty, padded with spaces, lower case or the text 'null'.

    These pass the shipped notEmpty check (except null and empty) but will not
    match the policy master; counting them per batch shows which senders need
    cleaning upstream.
    """
    df = _subs(spark, tables_dir)
    pn = F.col("policy_number")
    return df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pn.isNull()).alias("null_values"),
        F.count_if(pn == "").alias("empty_values"),
        F.count_if((pn != "") & (F.trim(pn) != pn)).alias("padded_values"),
        F.count_if(pn != F.upper(pn)).alias("lower_case_values"),
        F.count_if(F.lower(F.trim(pn)) == "null").alias("null_text_values"),
    )
