"""Event-time windows with a lateness allowance: restart-safe and equal to a brute-force replay."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sluice.functions.rules import Check
from sluice.streaming.lateness import final_window_counts, windowed_counts_with_lateness

SCHEMA = "batch_id long, policy_number string, event_time timestamp"
CHECKS = [Check("policy_number", "notEmpty")]
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up triggers: each inner list is one landed batch of (minutes after T0, policy_number).
TRIGGERS = [
    [(0, "A"), (50, ""), (130, "B")],
    [(10, "C"), (300, "D")],          # 10 is older than 130 - 120, so it is dropped
    [(170, ""), (181, "E")],          # 170 < 300 - 120 = 180 is dropped; 181 is kept
    [(100, "F"), (600, "G")],
    [(470, "H"), (479, "I")],         # 479 < 600 - 120 = 480 is dropped; so is 470
]


def brute_force():
    out, seen_max = {}, None
    for batch in TRIGGERS:
        for minute, pn in batch:
            late = seen_max is not None and minute < seen_max - 120
            hour = T0 + dt.timedelta(hours=minute // 60)
            rows, rej, dropped = out.get(hour, (0, 0, 0))
            if late:
                dropped += 1
            else:
                rows += 1
                rej += pn == ""
            out[hour] = (rows, rej, dropped)
        batch_max = max(m for m, _ in batch)
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    return out


def land(spark, folder, index):
    rows = [(index, pn, T0 + dt.timedelta(minutes=m)) for m, pn in TRIGGERS[index]]
    path = os.path.join(folder, f"seq={index:03d}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.utime(os.path.join(path, f), (1_000_000 + index, 1_000_000 + index))


def test_windows_survive_a_restart_and_match_a_replay(spark, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(src)

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{src}/seq=*/*.parquet")
        return windowed_counts_with_lateness(stream, CHECKS, out, delay_hours=2.0)

    for i in range(3):
        land(spark, src, i)
    run()
    for i in range(3, len(TRIGGERS)):
        land(spark, src, i)
    partials = run()
    got = {r.window_start.astimezone(dt.timezone.utc): (r.rows, r.rejected_rows, r.dropped_rows)
           for r in final_window_counts(spark, partials).collect()}
    assert got == brute_force()
    late = spark.read.parquet(f"{out}/late").select(F.count(F.lit(1))).first()[0]
    assert late == sum(v[2] for v in brute_force().values())


def test_batches_that_share_a_micro_batch_keep_their_own_watermarks(spark, tmp_path):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    shape = "batch_id long, received_at timestamp, policy_number string, event_time timestamp"

    def land_and_run(batches):  # ids fall while landing times rise; two batches land at midnight, two a day later
        rows = [(9 - i if i < 4 else 9, T0 + dt.timedelta(days=i // 2, minutes=i % 2), pn, T0 + dt.timedelta(minutes=m)) for i in batches for m, pn in TRIGGERS[i]]
        spark.createDataFrame(rows, shape).repartition(3).write.mode("append").parquet(src)
        stream = spark.readStream.schema(shape).parquet(src)
        return windowed_counts_with_lateness(stream, CHECKS, out, arrival=("batch_id", "received_at"))

    land_and_run(range(4))
    partials = land_and_run(range(4, len(TRIGGERS)))
    assert len(os.listdir(partials)) == 2
    got = {r.window_start.astimezone(dt.timezone.utc): (r.rows, r.rejected_rows, r.dropped_rows)
           for r in final_window_counts(spark, partials).collect()}
    assert got == brute_force()
    assert spark.read.parquet(f"{out}/late").count() == sum(v[2] for v in brute_force().values())


def test_mark_folders_are_listed_by_epoch(spark, tmp_path):
    from sluice.sources import fs

    marks = tmp_path / "marks"
    for name in ("epoch=0", "epoch=2", "epoch=x", "other=5"):
        (marks / name).mkdir(parents=True)
    (marks / "epoch=7").write_text("a file, not a folder")
    assert sorted(fs.list_folder_values(spark, str(marks), "epoch")) == [0, 2]
    assert fs.list_folder_values(spark, str(tmp_path / "absent"), "epoch") == []
