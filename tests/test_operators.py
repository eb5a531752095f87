"""Operators checked against brute-force Python versions on small made-up inputs with a hot key."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from sluice.functions.plates import normalize_plate
from sluice.operators.graph import connected_components
from sluice.operators.history import version_history

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute_versions(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        versions, prev = [], None
        for r in rs:
            attrs = tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r[4:])
            if prev is None or attrs != prev:
                versions.append([r[1], attrs, 0])
            versions[-1][2] += 1
            prev = attrs
        for i, (start, attrs, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out[(key, i + 1)] = (start, end, attrs, n)
    return out


def test_version_history_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "HOT" if i % 3 == 0 else f"P{rnd.randint(0, 40)}"
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 72))
        rows.append((key, t, t + dt.timedelta(minutes=5), i, rnd.choice([None, 30, 31]),
                     rnd.choice(["A", "B", None]), rnd.choice([1.0, math.nan, None])))
    schema = "k string, et timestamp, ra timestamp, sid bigint, a bigint, p string, pr double"
    df = spark.createDataFrame(rows, schema)
    got = version_history(df, "k", ["et", "ra", "sid"], ["a", "p", "pr"], "et", bucket_micros=6 * 3_600_000_000)
    want = brute_versions(rows)
    seen = {}
    for r in got.collect():
        attrs = tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in (r.a, r.p, r.pr))
        seen[(r.k, r.version)] = (r.valid_from, r.valid_to, attrs, r.rows)
    norm = lambda d: {k: (v[0].astimezone(dt.timezone.utc).replace(tzinfo=None) if v[0] else None,
                          v[1].astimezone(dt.timezone.utc).replace(tzinfo=None) if v[1] else None, v[2], v[3])
                      for k, v in d.items()}
    assert norm(seen) == norm(want)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(250)]
    edges += [(0, i) for i in range(400, 700)]  # a hub node
    edges += [(i, i + 1) for i in range(1000, 1200)]  # a long chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_plate_key_folds_case_space_dash_and_width_but_not_accents():
    assert normalize_plate("abc-123") == normalize_plate("ABC 123") == normalize_plate("ＡＢＣ－１２３") == "ABC123"
    assert normalize_plate("ÄBC-123") != normalize_plate("ABC-123")
    assert normalize_plate(" - ") == ""


def test_distinct_estimate_and_quantiles_within_tolerance(spark, sf_dir):
    from sluice.plans import sketches

    subs = spark.read.parquet(f"{sf_dir}/policy_submissions.parquet")
    exact = subs.filter((F.col("policy_number").isNotNull()) & (F.col("policy_number") != "")).groupBy(
        F.to_date("received_at").alias("received_date")).agg(F.count_distinct("policy_number").alias("n"))
    est = sketches.approx_distinct_policies_per_day(spark, sf_dir)
    for r in est.join(exact, "received_date").collect():
        assert abs(r.distinct_policies - r.n) <= 0.05 * r.n
    sample = sketches.sample_errors_for_review(spark, sf_dir)
    assert sample.count() == sketches.sample_errors_for_review(spark, sf_dir).count()


def test_sessions_split_at_a_gap_of_exactly_thirty_minutes(spark, tmp_path):
    from sluice.plans.monitoring import broker_activity_sessions

    # Made-up arrivals: 0, 29:59.999999 (same session), then exactly 30 minutes later (new session).
    rows = [(1, 7, "2026-01-01 00:00:00", 10), (2, 7, "2026-01-01 00:29:59.999999", None),
            (3, 7, "2026-01-01 00:59:59.999999", 5), (4, None, "2026-01-01 00:10:00", 1)]
    df = spark.createDataFrame(rows, "batch_id long, broker_id long, t string, declared_rows long")
    df.withColumn("received_at", F.to_timestamp("t")).drop("t").write.parquet(str(tmp_path / "intake_batches.parquet"))
    got = sorted((str(r.session_start), str(r.session_end), r.batches, r.declared_rows)
                 for r in broker_activity_sessions(spark, str(tmp_path)).collect())
    assert got == [("2026-01-01 00:00:00", "2026-01-01 00:59:59.999999", 2, 10),
                   ("2026-01-01 00:59:59.999999", "2026-01-01 01:29:59.999999", 1, 5)]


def test_frequent_values_exact_over_many_partitions(spark):
    from collections import Counter

    from sluice.operators.frequent import frequent_values

    rnd = random.Random(11)
    # Made-up values: one hot value, a few warm ones near the threshold, a long tail, and nulls.
    values = ["HOT"] * 400 + ["W1"] * 60 + ["W2"] * 49 + [None] * 30
    values += [f"T{rnd.randint(0, 3000)}" for _ in range(4461)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(16)
    got = {r.k: r.n for r in frequent_values(df, "k", 0.01).collect()}
    counts = Counter(values)
    want = {k: n for k, n in counts.items() if k is not None and n >= 0.01 * len(values)}
    assert got == want


def test_frequent_values_keeps_a_value_exactly_at_the_share(spark):
    from sluice.operators.frequent import frequent_values

    # 7 of 100 rows is a share of exactly 0.07, though 0.07 * 100 rounds to just above 7.
    values = ["B"] * 7 + [f"T{i}" for i in range(93)]
    df = spark.createDataFrame([(v,) for v in values], "k string").coalesce(1)
    got = {r.k: r.n for r in frequent_values(df, "k", 0.07).collect()}
    assert got == {"B": 7}


def test_frequent_values_take_time_in_proportion_to_the_rows():
    import time

    import pandas as pd

    from sluice.operators.frequent import _local_candidates

    # Made-up values: "B" is in each of 100 batches, at exactly the share; all others are new every time.
    batches = (pd.DataFrame({"k": ["B"] * 100 + [f"{i}-{j}" for j in range(9900)]}) for i in range(100))
    start = time.monotonic()
    found = list(_local_candidates("k", 0.01)(batches))
    assert [list(f["k"]) for f in found] == [["B"]]
    assert time.monotonic() - start < 20  # about 3 s; a minute if every value's count is kept

def test_blank_policy_numbers_are_never_reported_as_frequent(spark, tmp_path):
    from sluice.plans.sketches import frequent_policy_numbers

    # Made-up records: "" and null are common, and count in the total only.
    values = [""] * 40 + [None] * 10 + ["A"] * 30 + [" "] * 20
    spark.createDataFrame([(v,) for v in values], "policy_number string").write.parquet(str(tmp_path / "policy_submissions.parquet"))
    assert sorted(map(tuple, frequent_policy_numbers(spark, str(tmp_path)).collect())) == [(" ", 0.2), ("A", 0.3)]


def test_completeness_counts_any_white_space_as_blank(spark, tmp_path):
    from sluice.plans.monitoring import field_completeness_profile

    rows = [("\u00a0\u3000",), (" \t",), ("",), (None,), ("x ",)]
    spark.createDataFrame(rows, "notes string").write.parquet(str(tmp_path / "policy_submissions.parquet"))
    assert [tuple(r) for r in field_completeness_profile(spark, str(tmp_path)).collect()] == [("notes", 5, 1, 1, 2, 0)]
