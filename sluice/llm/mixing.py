"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a fixed random order and cut into blocks of
equal numbers of words, smaller ones for a small source.  The mix is a row of
slots, one block each, and a source has as many of them as its target needs.  Slot
``i`` falls on the golden-ratio point ``frac(i * phi)``, and the cumulative slot counts
tell whose share holds that point.  The points are taken on a grid of as many places as
there are slots, so each is hit once: every source gets exactly its slots, and any stretch
of the schedule is close to the target proportions.  The rank of a point inside its
source's share picks the block, starting over after the last one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources import fs

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
BUCKET_ROWS = 2000
LEAST_BLOCKS = 32  # in a source and in its target, if they have as many words
FEW_SOURCES = 10_000  # up to here the table of sources is sent to every task


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], cap: float) -> list[float]:
    """Targets in proportion to ``weights`` that sum to all sizes, none above ``cap`` times its size.

    What a capped source can't take is shared among the others by weight, until none is above.
    """
    targets, free, rest = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, float(sum(sizes))
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > cap * sizes[i]}
        for i in full or free:
            targets[i] = float(cap * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        free -= full
    return targets


def _before(df: DataFrame, bucket: str, order: list[str], amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the row's source, in order of bucket and ``order``.

    Rows are ordered only within (source, bucket); buckets are ordered by their sums.
    """
    keys = ["source_no", bucket]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(amount).alias("__sum"))
    sums = sums.select(*keys, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    rows = df.withColumn("__inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return rows.join(sums, keys).withColumn(out, F.col("__inside") + F.col("__offset")).drop("__inside", "__offset")


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> pd.DataFrame:
    """Per source (code-point order, null last): source_no, source, source_size, target.

    The result has one row per source, not per document, and is held by the driver.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals = sorted(((r.source, r.source_size) for r in totals), key=lambda x: (x[0] is None, x[0] or ""))
    targets = share_out([s for _, s in totals], [weights[i % len(weights)] for i in range(len(totals))], cap)
    return pd.DataFrame(
        [(i, name, size, target) for i, ((name, size), target) in enumerate(zip(totals, targets, strict=True))],
        columns=["source_no", "source", "source_size", "target"],
    )


def with_slots(sources: pd.DataFrame, block_words: int, cap: float) -> pd.DataFrame:
    """Add each source's block_words (at most the given), blocks and slots.

    The slots take whole passes over the source and then the blocks that come nearest
    to the rest of the target; a source with a target has one slot at least.
    """
    size, target = sources["source_size"].to_numpy(np.int64), sources["target"].to_numpy(float)
    words = np.clip(np.minimum(size, target) // LEAST_BLOCKS, 1, block_words).astype(np.int64)
    blocks = -(-size // words)
    passes, rest = np.divmod(target, np.maximum(size, 1))
    slots = np.maximum(passes * blocks + np.minimum(np.round(rest / words), blocks), target > 0)
    slots = np.minimum(slots, np.floor(cap * blocks)).astype(np.int64)
    return sources.assign(block_words=words, blocks=blocks, slots=slots)


def _largest_quotient(a: int, b: int) -> int:
    """The largest partial quotient of a / b as a continued fraction; the smaller, the more evenly its multiples fall."""
    largest = 0
    while a:
        b, a, largest = a, b % a, max(largest, b // a)
    return largest


def golden_step(n: int) -> int:
    """A whole number near n times the golden ratio, without a common factor with n, whose multiples fall evenly.

    The ratio itself has only ones as partial quotients; the search takes what comes closest to that.
    """
    near = range(max(round(n * GOLDEN) - 50, 1), round(n * GOLDEN) + 51)
    return min((g for g in near if math.gcd(g, n) == 1), key=lambda g: (_largest_quotient(g % n, n), abs(g - n * GOLDEN)))


def schedule(spark: SparkSession, sources: pd.DataFrame) -> DataFrame:
    """The mix: one row per slot, with source_no and block; slots are numbered in the order of the mix."""
    blocks, slots = sources["blocks"].to_numpy(), sources["slots"].to_numpy()
    ends = np.cumsum(slots)
    n = int(ends[-1]) if len(ends) else 0
    step = golden_step(n) if n else 0

    def pick(ids: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in ids:
            slot = part["id"].to_numpy()
            point = (int(slot[0]) * step % n + (slot - slot[0]) * step) % n  # the first product may need more than 64 bits
            chosen = np.searchsorted(ends, point, side="right")
            rank = point - (ends - slots)[chosen]
            yield pd.DataFrame({"slot": slot, "source_no": chosen.astype(np.int32), "block": rank % blocks[chosen]})

    return spark.range(n).mapInPandas(pick, "slot long, source_no int, block long")


def placed_documents(docs: DataFrame, weights: Sequence[float], cap: float, block_words: int, seed: int) -> tuple[DataFrame, pd.DataFrame]:
    """Every row's size, source and ``start`` (words of its source before it), and the table of sources."""
    spark = docs.sparkSession
    fs.ensure_checkpoint_dir(spark)
    # texts are read once; only their sizes go on
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = with_slots(source_targets(sized, weights, cap), block_words, cap)
    shape = "source_no int, s string, source_size long, target double, block_words long, blocks long, slots long"
    known = spark.createDataFrame([tuple(r) for r in sources.astype(object).itertuples(index=False)], shape).drop("blocks", "slots")
    known = F.broadcast(known) if len(sources) <= FEW_SOURCES else known
    placed = (
        sized.join(known, F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.pmod("draw", F.lit(-(-sized.count() // BUCKET_ROWS) or 1)))
    )
    return _before(placed, "bucket", ["draw", "doc_id", "size"], F.col("size"), "start").drop("draw", "bucket"), sources


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3, block_words: int = 256, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document, and where.

    Sources in code-point order (null last) get ``weights``, repeating.  Returns,
    per row of ``docs``: doc_id, source, size (words), source_size, target (words
    of its source in the mix), taken (words the mix takes of it, repeats counted),
    passes (how often the mix takes its first word) and first_slot (the place in the mix where
    it does so first; null if never).  A text that is null or has no word has size 0
    and is never taken.  Repeated rows count each.  An empty table gives an empty plan.
    The same input gives the same plan.
    """
    placed, sources = placed_documents(docs, weights, cap, block_words, seed)
    columns = ["doc_id", "source", "size", "source_size", "target"]
    never = [F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("passes"), F.lit(None).cast("long").alias("first_slot")]
    uses = schedule(docs.sparkSession, sources).groupBy("source_no", "block").agg(F.count("*").alias("uses"), F.min("slot").alias("slot"))
    words, end = F.col("block_words"), F.col("start") + F.col("size")
    first = F.floor(F.col("start") / words)
    spans = placed.filter("size > 0").withColumn("block", F.explode(F.sequence(first, F.floor((end - 1) / words))))
    inside = F.least(end, (F.col("block") + 1) * words) - F.greatest("start", F.col("block") * words)
    begins = F.col("block") == first
    taken = (
        spans.join(uses, ["source_no", "block"], "left")
        .groupBy("source_no", "start", *columns)  # texts with words begin at different places, repeated rows too
        .agg(
            F.coalesce(F.sum(inside * F.col("uses")), F.lit(0)).alias("taken"),
            F.coalesce(F.max(F.when(begins, F.col("uses"))), F.lit(0)).alias("passes"),
            F.max(F.when(begins, F.col("slot"))).alias("first_slot"),
        )
    )
    return taken.drop("source_no", "start").unionByName(placed.filter("size = 0").select(*columns, *never))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes its first word.

    Rows that share a doc_id are each taken as often as the one of them that is taken most.
    Rows without a doc_id are left out.
    """
    plan = mix_plan(docs, **options).filter("passes > 0").select(F.col("doc_id").alias("__id"), "passes")
    kept = docs.join(plan.groupBy("__id").agg(F.max("passes").alias("__passes")), F.col("doc_id") == F.col("__id"))
    return kept.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__passes").cast("int")))).select(*docs.columns)


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: their sizes, their sources' targets, the words taken of each and its place in the mix."""
    plan = mix_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "first_slot")
