"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by the digests of their turns, so that all that begin alike
stand together.  Between neighbours there is an edge as deep as the number of turns they
share.  Union-find takes the edges from the deepest up, and every merge of two groups is
a place where the tree branches.  Spark deals the sorted conversations out in ranges, and
every batch of a range builds its own forest.  Only the openings that reach over a
batch's first or last conversation are incomplete; they are few, and are added up by the
digest of the whole opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.chat import turn_rank
from sluice.sources import fs

DIGEST = 16  # bytes of a turn's digest
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = f"opening binary, parent binary, depth long, conv_id long, parent_conv_id long, {', '.join(f'{c} long' for c in _SUMS)}, ends string, place long"


def sorted_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, key (the digests of all turns), sizes (their texts' code points) and part, sorted over all parts."""
    fs.ensure_checkpoint_dir(conversations.sparkSession)
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    mark = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    keyed = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, mark), "")).alias("key"),
        F.transform(turns, lambda t: F.length(text(t))).alias("sizes"),
    )
    placed = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    return placed.withColumn("part", F.spark_partition_id()).checkpoint()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return int((x != y).argmax()) // DIGEST


def _neighbours(placed: DataFrame) -> dict[int, tuple[int, int]]:
    """Per part: the turns that its first and its last conversation share with the parts beside it (-1: no part).

    These are three numbers per part, however many conversations there are.
    """
    ends = placed.groupBy("part").agg(F.min("key").alias("head"), F.max("key").alias("tail"))
    beside = Window.partitionBy(F.lit(0)).orderBy("part")
    ends = ends.select("part", "head", "tail", F.lag("tail").over(beside).alias("before"), F.lead("head").over(beside).alias("after"))

    @F.arrow_udf("long")
    def shared(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([-1 if a is None or b is None else shared_turns(a, b) for a, b in zip(x.to_pylist(), y.to_pylist())], pa.int64())

    found = ends.select("part", shared("before", "head").alias("b"), shared("tail", "after").alias("a")).collect()
    return {r.part: (r.b, r.a) for r in found}


def _openings(key: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, .. ``depth`` turns."""
    state, found = hashlib.md5(), []
    for turn in range(depth + 1):
        found.append(state.copy().digest())
        state.update(key[turn * DIGEST : (turn + 1) * DIGEST])
    return found


def forest(ids: np.ndarray, keys: list[bytes], sizes: list[np.ndarray], before: int, after: int, place: int) -> pa.RecordBatch:
    """All openings of a batch of sorted conversations, as rows of _NODE.

    ``before`` and ``after`` are the turns that the first and the last one share with the
    conversations beside the batch.  An opening that is shared over such a border has its
    digest in ``opening`` and holds only what the batch adds to it, with the ids of its
    ends as text; ``parent`` is the digest of the parent if that is one of these.
    """
    n, last = len(ids), len(ids) - 1
    depth = np.array([len(k) // DIGEST for k in keys])
    edge = [before] + [shared_turns(keys[i - 1], keys[i]) for i in range(1, n)] + [after]
    spent = [np.concatenate([[0], np.cumsum(s, dtype=np.int64)]) for s in sizes]  # code points of the first d turns

    # One node per group: its depth, conversations, smallest id, leaves, children and the code points of repeated turns.
    node_depth, count, least, first = list(depth), [1] * n, ids.tolist(), list(range(n))
    leaves = [int(edge[i + 1] < depth[i]) for i in range(n)]
    children, repeated, above = [0] * n, [0] * n, [-1] * n
    group, top = list(range(n)), list(range(n))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in sorted(range(1, n), key=lambda i: -edge[i]):
        d, a, b = edge[i], root(i - 1), root(i)
        x, y = top[a], top[b]
        if node_depth[x] != d and node_depth[y] != d:  # both lie deeper: the tree branches here
            x, y, z = len(node_depth), y, x
            for column, value in zip((node_depth, count, least, first, leaves, children, repeated, above), (d, count[z], least[z], first[z], leaves[z], 1, repeated[z], -1)):
                column.append(value)
            above[z] = x
        elif node_depth[x] != d:
            x, y = y, x
        if node_depth[y] == d:  # the same opening on both sides
            children[x] += children[y]
            above[y] = -2 - x
        else:
            children[x] += 1
            above[y] = x
        count[x] += count[y]
        least[x], first[x] = min(least[x], least[y]), min(first[x], first[y])
        leaves[x] += leaves[y]
        repeated[x] += repeated[y] + int(spent[i][d])
        group[b], top[a] = a, x

    # Nodes that were taken into another of the same depth give way to it.
    above, node_depth = np.array(above), np.array(node_depth)
    alive = above >= -1
    into = np.where(alive, np.arange(len(above)), -2 - above)
    while (into != into[into]).any():
        into = into[into]
    above = np.where(above >= 0, into[np.maximum(above, 0)], -1)

    # Between a node and the one above it every depth is an opening with the same conversations.
    count, least, first, leaves, children, repeated = (np.array(x, np.int64) for x in (count, least, first, leaves, children, repeated))
    end = first + count - 1
    node = np.flatnonzero(alive)
    top_depth = np.where(above[node] >= 0, node_depth[above[node]], -1)
    length = node_depth[node] - top_depth
    of = np.repeat(node, length)
    level = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(top_depth, length) + 1
    is_node, under = level == node_depth[of], np.where(level - 1 > np.repeat(top_depth, length), of, above[of])

    # What crosses a border of the batch; it began before it if the first conversation shares it with its predecessor.
    has_first, names = first[of] == 0, {0: _openings(keys[0], max(before, 0)), last: _openings(keys[last], max(before if n == 1 else 0, after, 0))}
    begun, open_ = has_first & (level <= before), (end[of] == last) & (level <= after)
    parent_begun, parent_open = (first[under] == 0) & (level - 1 <= before), (end[under] == last) & (level - 1 <= after)
    name = lambda at, i, known: None if not known else names[i][at]
    opening = [name(*x) for x in zip(level.tolist(), np.where(begun, 0, last).tolist(), (begun | open_).tolist())]
    parent = [name(*x) for x in zip((level - 1).tolist(), np.where(parent_begun, 0, last).tolist(), ((level > 0) & (parent_begun | parent_open)).tolist())]

    # n conversations repeat an opening n - 1 times, or n times if it began before this batch.
    flat = np.concatenate(spent)
    above_it = flat[(np.cumsum([0] + [len(s) for s in spent[:-1]]))[first[of]] + np.maximum(level - 1, 0)]
    saved = repeated[of] + begun * spent[0][max(before, 0)] - (count[of] - 1 + begun) * above_it
    n_children = np.where(is_node, children[of], 1) - (has_first & (level + 1 <= before))

    ended: dict[int, list[str]] = {}
    for i, x in enumerate(into[:n].tolist()):
        ended.setdefault(x, []).append(str(ids[i]))
    texts = (",".join(ended.get(x, ())) if e else "" for x, e in zip(of.tolist(), is_node.tolist()))
    ends = [t if o is not None else hashlib.sha256(t.encode()).hexdigest() for t, o in zip(texts, opening)]
    unknown = (level == 0) | np.array([p is not None for p in parent], dtype=bool)
    columns = [
        pa.array(opening, pa.binary()), pa.array(parent, pa.binary()), pa.array(level), pa.array(least[of]), pa.array(least[under], mask=unknown),
        *map(pa.array, (count[of], n_children, leaves[of], saved)), pa.array(ends, pa.string()), pa.array(np.full(len(of), place)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["opening", "parent", "depth", "conv_id", "parent_conv_id", *_SUMS, "ends", "place"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per opening, over its texts in order; the texts are only streamed."""
    current, state = None, None
    row = lambda: pa.RecordBatch.from_pydict({"name": pa.array([current], pa.binary()), "digest": [state.hexdigest()]})
    for batch in batches:
        for opening, text in zip(batch.column("opening").to_pylist(), batch.column("ends").to_pylist()):
            if opening != current:
                if state:
                    yield row()
                current, state = opening, hashlib.sha256()
            else:
                state.update(b",")
            state.update(text.encode())
    if state:
        yield row()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening (the first d turns, by role and text) of conversations.

    Takes conv_id (a whole number) and turns, array<struct<role, text>>; a null array has no
    turns, a null role or text is empty.  Rows with equal conv_id count one by one, rows
    without one take no part, and an empty table has no openings.  Other columns are not read.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id (null for the empty
    opening), n_convs, n_children, n_leaves (below or at it, openings that nothing continues),
    saved_tokens (code points of its and all longer openings' last turns, for each conversation
    but the first) and ends_sha256 (digest of the ids that end here, ascending, with commas).
    """
    placed = sorted_conversations(conversations)
    beside = _neighbours(placed)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, place = None, -1, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_pylist()
            sizes = batch.column("sizes")
            flat, cuts = sizes.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes.value_lengths().to_numpy())[:-1]
            if held is None:
                part = batch.column("part")[0].as_py()
                before, place = beside[part][0], part << 32
            else:
                after = shared_turns(held[1][-1], keys[0])
                yield forest(*held, before, after, place)
                before, place = after, place + 1
            held = batch.column("conv_id").to_numpy(), keys, np.split(flat, cuts)
        if held is not None:
            yield forest(*held, before, beside[part][1], place)

    rows = placed.mapInArrow(grow, _NODE).checkpoint()
    pieces = rows.filter("opening is not null")
    sums = pieces.groupBy("opening", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS))
    texts = pieces.filter("ends != ''").select("opening", "place", "ends").repartition("opening").sortWithinPartitions("opening", "place")
    ends = texts.mapInArrow(_digest_ends, "name binary, digest string")
    whole = sums.join(ends, F.col("opening") == F.col("name"), "left").withColumn("ends", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)))
    columns = ["conv_id", "depth", *_SUMS, "ends"]
    whole = whole.select("opening", "parent", *columns).checkpoint()  # few rows, so the join below can split or send them

    waiting = rows.filter("opening is null and parent is not null").select("parent", *columns).unionByName(whole.select("parent", *columns))
    parents = whole.select(F.col("opening").alias("name"), F.col("conv_id").alias("parent_conv_id"))
    found = waiting.join(parents, F.col("parent") == F.col("name"), "left")
    known = rows.filter("opening is null and parent is null")
    out = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256")]
    return known.select(*out).unionByName(found.select(*out))


def gather_turns(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as one row per conversation: conv_id and turns, for :func:`prefix_tree`.

    Turns are ordered by turn (null first), equal ones by role (system, user, assistant,
    others) and text; repeated rows are repeated turns.  A null role or text is empty.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", turn_rank(F.col("role")).alias("rank"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return grouped.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
