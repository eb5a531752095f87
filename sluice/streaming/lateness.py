"""Hourly event-time counts with a lateness allowance and a side output for late rows.

Spark's built-in watermark drops a late row only once its whole window has
closed.  Here a row is late as soon as its event time is older than the
watermark in force when it arrived: the largest event time of all earlier
arrivals minus the allowed delay (no watermark before the first arrival).
Dropped rows are counted per window and written to a late-data output.

An arrival is a micro-batch, or, if ``arrival`` names the columns that tell them
apart, each batch of records inside it.  A backlog of many small batches is
then worked off in few micro-batches, with the result of taking them one by one.

Each micro-batch (``foreachBatch``) writes its results into folders
owned by its epoch, overwriting them, so a replayed epoch gives the same
data:

* ``partials/epoch=N``: per window, kept rows, kept rejected rows, dropped rows;
* ``late/epoch=N``: the dropped rows themselves;
* ``arrivals/epoch=N`` (with ``arrival``): the largest event time before each batch;
* ``marks/epoch=N``: the largest event time seen up to this micro-batch, written last
  as a one-line text record (microseconds, empty before any row), so keeping
  the mark needs no Spark job.

The watermark for epoch N comes from the mark of epoch N - 1 (a running
maximum, so one small read per micro-batch), and the final counts are the sums
of all partials, so window state survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.rules import Check, bind
from sluice.functions.timecols import MICROS_PER_HOUR, utc_hour_start
from sluice.operators.ordered import day_bucket
from sluice.operators.validate import any_failure
from sluice.sources import fs


def seen_before_each(rows: DataFrame, batch: str, landed: str, time_col: str, seen: int | None) -> DataFrame:
    """``(batch, _seen)``: the largest event time, in microseconds, of all batches that landed earlier, or ``seen``.

    Batches are in order of ``landed``, then ``batch``.  Only the batches of one day are ordered in one task.
    """
    batches = rows.groupBy(batch).agg(F.max(landed).alias("_landed"), F.max(F.unix_micros(time_col)).alias("_micros"))
    batches = batches.withColumn("_day", day_bucket("_landed"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = batches.groupBy("_day").agg(F.max("_micros").alias("_most")).select("_day", F.max("_most").over(earlier_days).alias("_before"))
    same_day = Window.partitionBy("_day").orderBy("_landed", batch).rowsBetween(Window.unboundedPreceding, -1)
    inside = batches.withColumn("_inside", F.max("_micros").over(same_day))
    return inside.join(days, "_day").select(batch, F.greatest("_before", "_inside", F.lit(seen).cast("long")).alias("_seen"))


def windowed_counts_with_lateness(
    stream: DataFrame,
    checks: list[Check],
    out_dir: str,
    *,
    time_col: str = "event_time",
    delay_hours: float = 2.0,
    arrival: tuple[str, str] | None = None,
) -> str:
    """Run the stream to the end of what has landed; return the folder of per-epoch partials.

    ``arrival`` names the column of a batch's id and that of its landing time, if one
    micro-batch can hold several batches.  It must hold each of them whole, and later
    micro-batches must hold later ones.
    """
    spark = stream.sparkSession
    bound = bind(stream, checks)
    tagged = stream.withColumn("_failed", any_failure(bound))
    delay = int(delay_hours * MICROS_PER_HOUR)

    # The running maximum of the last epoch this run processed; after a restart
    # it is read back from that epoch's mark.
    last_seen: dict[int, int | None] = {}

    def read_mark(folder: str) -> int | None:
        text = fs.latest_text(spark, folder)
        return int(text) if text else None

    def previous_max(epoch: int, marks_path: str):
        """Largest event time of all earlier epochs (the running maximum kept in each mark)."""
        if epoch - 1 in last_seen:
            return last_seen[epoch - 1]
        if epoch == 0:
            return None
        prev = f"{marks_path}/epoch={epoch - 1}"
        if fs.exists(spark, prev):
            return read_mark(prev)
        earlier = [e for e in fs.list_folder_values(spark, marks_path, "epoch") if e < epoch]
        return read_mark(f"{marks_path}/epoch={max(earlier)}") if earlier else None

    def process(batch: DataFrame, epoch: int) -> None:
        marks_path = f"{out_dir}/marks"
        seen = previous_max(epoch, marks_path)
        micros = F.unix_micros(time_col)
        if arrival:
            before = seen_before_each(batch, *arrival, time_col, seen)
            # read back from files, it has a known size: small ones are broadcast
            before.write.mode("overwrite").parquet(f"{out_dir}/arrivals/epoch={epoch}")
            before = batch.sparkSession.read.schema(before.schema).parquet(f"{out_dir}/arrivals/epoch={epoch}")
            batch = batch.join(before, arrival[0], "left").select(*batch.columns, "_seen")
        else:
            batch = batch.withColumn("_seen", F.lit(seen).cast("long"))
        late = F.when(F.col("_seen").isNull(), False).otherwise(micros < F.col("_seen") - delay)
        rows = batch.withColumn("_late", late).withColumn("window_start", utc_hour_start(time_col)).drop("_seen")
        # The largest event time is gathered while the partials are written, so it needs no job of its own.
        seen_here = Observation(f"event-max-{epoch}")
        partial = rows.observe(seen_here, F.max(micros).alias("max_micros")).groupBy("window_start").agg(
            F.count_if(~F.col("_late")).alias("rows"),
            F.count_if(~F.col("_late") & F.col("_failed")).alias("rejected_rows"),
            F.count_if(F.col("_late")).alias("dropped_rows"),
        )
        partial.write.mode("overwrite").parquet(f"{out_dir}/partials/epoch={epoch}")
        rows.filter(F.col("_late")).drop("_late", "_failed").write.mode("overwrite").parquet(f"{out_dir}/late/epoch={epoch}")
        known = [v for v in (seen_here.get["max_micros"], seen) if v is not None]
        running = max(known) if known else None
        # A replayed epoch publishes the same value again; the newest record wins.
        fs.publish_text(spark, f"{marks_path}/epoch={epoch}", "" if running is None else str(int(running)))
        last_seen.clear()
        last_seen[epoch] = running

    q = (
        tagged.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/windows")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"windowed counts failed: {q.exception()}")
    return f"{out_dir}/partials"


def final_window_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Per window: kept rows, kept rejected rows and dropped rows, over all epochs."""
    return spark.read.parquet(partials).groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.sum("rejected_rows").alias("rejected_rows"),
        F.sum("dropped_rows").alias("dropped_rows"),
    )
