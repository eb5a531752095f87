from collections import Counter

import numpy as np
import pandas as pd

from sluice.llm.mixing import golden_step, mix_plan, mixed_documents, placed_documents, schedule

SHAPE = "doc_id long, source string, text string, taken string"


def made_up(spark):
    """Made-up documents: a hot source, a tiny one, one without a name; texts without words and repeated rows."""
    size = np.random.default_rng(1).integers(0, 900, 700)
    rows = [(i, ["hot", "hot", "b", "c"][i % 4], "w " * int(n), "kept") for i, n in enumerate(size)]
    rows += [(1000 + i, None, "a b c", "kept") for i in range(9)] + [(2000, "tiny", "one two", "kept")]
    rows += [(3000, "b", None, "kept")] * 3 + [(3001, "b", " ", "kept")] * 2 + [(3002, "b", "x y", "kept")] * 3 + [(None, "b", "x", "kept")]
    return spark.createDataFrame(rows, SHAPE), rows


def test_words_taken_equal_a_walk_through_all_slots(spark):
    docs, rows = made_up(spark)
    options = dict(weights=(5, 2, 1), cap=3, block_words=256, seed=17)
    placed, sources = placed_documents(docs, **options)
    sources = sources.to_dict("records")
    shares = [(s["source_no"], rank) for s in sources for rank in range(s["slots"])]  # the cumulative slot counts, written out
    step, n = golden_step(len(shares)), len(shares)
    times = Counter()
    for slot in range(n):
        source, rank = shares[slot * step % n]
        times[source, rank % sources[source]["blocks"]] += 1
    want = Counter()
    for r in placed.collect():
        words = sum(times[r.source_no, (r.start + w) // r.block_words] for w in range(r.size))
        want[r.doc_id, r.source, r.size, words] += 1
    got = mix_plan(docs, **options).collect()
    assert Counter((r.doc_id, r.source, r.size, r.taken) for r in got) == want and len(got) == len(rows)
    for s in sources:
        taken = sum(r.taken for r in got if r.source == s["source"])
        assert abs(taken - s["target"]) <= 2 * s["block_words"]
    assert all(r.taken <= 3 * r.size and (r.first_slot is None) == (r.passes == 0) for r in got)


def test_any_stretch_of_the_schedule_is_near_the_shares(spark):
    slots = np.array([5000, 2000, 999, 1, 0, 400])
    rows = schedule(spark, pd.DataFrame({"blocks": [10, 3000, 7, 1, 1, 400], "slots": slots})).orderBy("slot").toPandas()
    assert (np.bincount(rows.source_no, minlength=6) == slots).all()
    for source, n in enumerate(slots):
        seen = np.concatenate([[0], np.cumsum(rows.source_no == source)])
        for length in (50, 400, 3000):
            here = seen[length:] - seen[:-length]
            assert abs(here - length * n / len(rows)).max() < 6


def test_mixed_documents_repeat_by_passes(spark):
    docs, _ = made_up(spark)
    passes = {r.doc_id: r.passes for r in mix_plan(docs).collect() if r.passes and r.doc_id not in (None, 3002)}
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    assert Counter(r.doc_id for r in found.collect() if r.doc_id != 3002) == passes
    assert mix_plan(docs.limit(0)).collect() == [] and mixed_documents(docs.limit(0)).collect() == []
