"""Golden records on made-up tables, and the next later row per key."""

import random

from pyspark.sql import functions as F

from sluice.operators.ordered import with_next_match


def test_next_match_equals_a_search(spark):
    draw = random.Random(3)
    # Made-up events: one key holds most rows, and many times are equal.
    rows = lambda n: [(i, draw.choice("aaaaab"), draw.randrange(60)) for i in range(n)]
    left, right = rows(400), rows(80)
    frame = lambda r: spark.createDataFrame(r, "id long, k string, t long")
    got = with_next_match(frame(left), frame(right), ["k"], "t", "id", F.floor(F.col("t") / 7)).collect()
    assert len(got) == len(left)
    for r in got:
        later = sorted((t, i) for i, k, t in right if k == r.k and t > r.t)
        assert (r.next_t, r.next_id) == (later[0] if later else (None, None))
    assert all(r.next_id is None for r in with_next_match(frame(left), frame([]), ["k"], "t", "id", F.floor(F.col("t") / 7)).collect())
