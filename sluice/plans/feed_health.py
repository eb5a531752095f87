"""Changes of the feeds that no check on single records shows: drifting values and senders that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.timecols import MICROS_PER_DAY, utc_date
from sluice.operators.ordered import day_bucket, with_previous, with_running_sums
from sluice.sources import fs
from sluice.sources.readers import load_table

NUMBER_FIELDS = ["driver_age", "premium", "vehicle.year"]
TEXT_FIELDS = ["channel", "vehicle.make"]
WIDEST = 1_000_000  # values beyond it share one bucket when numbers are put in order


def _value_counts(feed: DataFrame) -> DataFrame:
    """``(field, week, number, text, n)``: how often each value occurs per week of arrival."""
    day = utc_date("received_at")
    value = lambda f, number, text: F.struct(F.lit(f).alias("field"), number.cast("double").alias("number"), text.cast("string").alias("text"))
    values = [value(f, F.col(f), F.lit(None)) for f in NUMBER_FIELDS] + [value(f, F.lit(None), F.col(f)) for f in TEXT_FIELDS]
    rows = feed.select(F.date_sub(day, F.weekday(day)).alias("week"), F.inline(F.array(*values)))
    return rows.filter("number is not null or text is not null").groupBy("field", "week", "number", "text").agg(F.count("*").alias("n"))


def weekly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field and week: how far its values moved since the last week that had any (0: same distribution, 1: nothing in common).

    Numbers: the largest difference between the weeks' shares of values up to some
    point.  Texts: half the summed differences between the shares of each text.
    Values are counted first, so the rest works on distinct values; numbers are put in
    order only within buckets of one unit.
    """
    fs.ensure_checkpoint_dir(spark)
    counts = _value_counts(load_table(spark, tables_dir, "policy_submissions")).checkpoint()
    in_time = Window.partitionBy("field").orderBy("week")
    weeks = counts.groupBy("field", "week").agg(F.sum("n").alias("value_count")).select(
        "*", F.lag("week").over(in_time).alias("previous_week"), F.lag("value_count").over(in_time).alias("previous_count"),
        F.lead("week").over(in_time).alias("next_week")).checkpoint()

    # every week's counts stand beside those of the week before
    own = counts.withColumns({"now": F.col("n"), "before": F.lit(0)})
    earlier = counts.join(weeks.select("field", "week", "next_week"), ["field", "week"]).filter("next_week is not null")
    earlier = earlier.withColumns({"week": F.col("next_week"), "now": F.lit(0), "before": F.col("n")})
    both = own.unionByName(earlier.drop("next_week")).groupBy("field", "week", "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    both = both.join(weeks.filter("previous_week is not null").select("field", "week", "value_count", "previous_count"), ["field", "week"])
    apart = lambda now, before: F.abs(F.col(now) / F.col("value_count") - F.col(before) / F.col("previous_count"))

    numbers = both.filter("number is not null").withColumns({
        "series": F.struct("field", "week"),
        "bucket": F.floor(F.least(F.greatest("number", F.lit(-WIDEST)), F.lit(WIDEST)))})
    summed = with_running_sums(numbers, "series", "bucket", ["number"], ["now", "before"])
    moved = summed.groupBy("field", "week").agg(F.max(apart("now_running", "before_running")).alias("distance")).unionByName(
        both.filter("text is not null").groupBy("field", "week").agg((F.sum(apart("now", "before")) / 2).alias("distance")))
    return weeks.join(moved, ["field", "week"], "left").select("field", "week", "value_count", "previous_week", "distance")


def _median_gaps(arrivals: DataFrame) -> DataFrame:
    """``(broker_id, gap)``: the exact median time between a broker's arrivals, in microseconds.

    Gaps are counted and put in order within minutes, so that no broker is sorted as a whole.
    """
    previous = with_previous(arrivals.withColumn("day", day_bucket("received_at")), "broker_id", "day", ["received_at"], ["received_at"])
    gap = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    gaps = previous.filter("prev_exists").groupBy("broker_id", gap.alias("gap")).agg(F.count("*").alias("n"))
    ranked = with_running_sums(gaps.withColumn("minute", F.floor(F.col("gap") / 60_000_000)), "broker_id", "minute", ["gap"], ["n"])
    ranked = ranked.join(gaps.groupBy("broker_id").agg(F.sum("n").alias("total")), "broker_id")
    at = lambda place: F.min(F.when(F.col("n_running") >= place, F.col("gap")))
    middle = at(F.floor((F.col("total") + 1) / 2)) + at(F.floor(F.col("total") / 2) + 1)
    return ranked.groupBy("broker_id").agg((middle / 2).alias("gap"))


def broker_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active brokers: days since their last batch, and how many of their usual gaps that is.

    Silence counts up to the latest arrival of any broker.  The usual gap is the
    median time between a broker's batches.  Brokers that never sent a batch are listed too.
    """
    batches = load_table(spark, tables_dir, "intake_batches")
    active = load_table(spark, tables_dir, "brokers").filter("active").select("broker_id", "broker_code")
    arrivals = batches.join(active, "broker_id", "left_semi").select("broker_id", "received_at")
    now = batches.agg(F.max(F.unix_micros("received_at"))).first()[0]
    seen = arrivals.groupBy("broker_id").agg(F.count("*").alias("batches"), F.max("received_at").alias("last_received_at"))
    silent = (F.lit(now).cast("long") - F.unix_micros("last_received_at")) / MICROS_PER_DAY
    return active.join(seen, "broker_id", "left").join(_median_gaps(arrivals), "broker_id", "left").select(
        "broker_id", "broker_code", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"), "last_received_at",
        silent.alias("silent_days"), (F.col("gap") / MICROS_PER_DAY).alias("usual_gap_days"),
    ).withColumn("silence_ratio", F.when(F.col("usual_gap_days") > 0, F.col("silent_days") / F.col("usual_gap_days")))
