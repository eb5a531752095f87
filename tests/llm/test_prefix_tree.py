import hashlib
import random
from collections import defaultdict

from sluice.llm.prefix_tree import gather_turns, prefix_tree

SHAPE = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def openings(conversations):
    """Every opening and its figures, one by one."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append(key)
        ends[turns].append(key)
    children = defaultdict(set)
    for x in members:
        if x:
            children[x[:-1]].add(x)
    leaves, saved = {}, {}
    for x in sorted(members, key=len, reverse=True):
        leaves[x] = sum(leaves[c] for c in children[x]) or 1
        saved[x] = sum(saved[c] for c in children[x]) + (len(members[x]) - 1) * (len(x[-1][1]) if x else 0)
    sha = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(x), min(members[x[:-1]]) if x else -1, len(m), len(children[x]), leaves[x], saved[x], sha(ends.get(x, ())))
        for x, m in members.items()
    )


def found(spark, conversations):
    frame = spark.createDataFrame([(k, t, "unread") for k, t in conversations], SHAPE)
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_tree(frame).collect())


def made_up(n, seed):
    """Conversations made up for the test: many copies, shared openings, and some odd ones."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["", "a", "ab", "é𝕏", None]))
    hot = [("user", "hot")] * 3
    rows = []
    for i in range(n):
        kind = draw.random()
        turns = hot if kind < 0.35 else hot + [turn()] if kind < 0.5 else None if kind < 0.52 else [turn() for _ in range(draw.randrange(6))]
        rows.append((draw.randrange(-5, 10**6), turns))
    return rows


def test_figures_equal_a_plain_count_over_many_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for n, seed in ((1, 0), (2, 1), (9, 2), (400, 3), (1500, 4)):
            rows = made_up(n, seed)
            assert found(spark, rows) == openings(rows)
        one = [(5, [("user", "x")] * 3)]
        for rows in ([], [(3, None)], [(3, []), (2, [])], one, one * 20, one * 20 + [(1, [("user", "x")] * 4)], [(i, [("user", "x")] * i) for i in range(40)]):
            assert found(spark, rows) == (openings(rows) if rows else [])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_of_the_table(spark, sf_dir):
    whole = gather_turns(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
    rows = [(r.conv_id, [tuple(t) for t in r.turns]) for r in whole.collect()]
    assert found(spark, rows) == openings(rows)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "assistant", "b"), (1, 1, "user", "a"), (1, None, "x", None), (1, 2, "user", "c"), (2, 0, None, "z")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("x", ""), ("user", "a"), ("assistant", "b"), ("user", "c"), ("user", "c")], 2: [("", "z")]}
