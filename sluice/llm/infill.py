"""Fill-in-the-middle examples: a text is cut twice and its middle moves to the end.

The cuts are drawn in units (code points, words or lines).  To find them, a batch of
texts is divided into fixed blocks of bytes, and a Fenwick tree over the blocks holds
how many units begin and how many code points lie in each.  A binary-lifting descent
gives the block of each cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import chunks, use_text_batches, word_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY = "<[PSM]>"
BLOCK = 256


def unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes begin a unit.  Units cover the whole text.

    "chars": code points.  "words": a word and the white space after it; white space at
    the beginning of a text is a unit of its own.  "lines": a line with its line break.
    """
    if unit == "chars":
        return (data & 0xC0) != 0x80
    starts = np.zeros(len(data), dtype=bool)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    if unit == "words":
        starts[word_spans(data, offsets)[0]] = True
    elif unit == "lines":
        starts[1:] |= data[:-1] == 10
    else:
        raise ValueError(f"unknown unit {unit!r}: chars, words or lines")
    return starts


class BlockCounts:
    """Fenwick tree over blocks of BLOCK bytes: unit starts and code points, as two columns."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.blocks = len(data) // BLOCK + 1
        marks = np.zeros((self.blocks * BLOCK, 2), dtype=bool)
        marks[: len(data), 0], marks[: len(data), 1] = starts, (data & 0xC0) != 0x80
        self.marks = marks.reshape(self.blocks, BLOCK, 2)
        self.tree = np.zeros((self.blocks + 1, 2), dtype=np.int64)
        self.tree[1:] = self.marks.sum(axis=1)
        for reach in 2 ** np.arange(self.blocks.bit_length()):  # each node passes its sum on to the next one above it
            nodes = np.arange(reach, self.blocks + 1, 2 * reach)
            nodes = nodes[nodes + reach <= self.blocks]
            self.tree[nodes + reach] += self.tree[nodes]

    def before(self, place: np.ndarray) -> np.ndarray:
        """Units that begin before each byte, and code points before it."""
        block, inside = np.divmod(place, BLOCK)
        found = (self.marks[block] & (np.arange(BLOCK) < inside[:, None])[:, :, None]).sum(axis=1)
        while block.any():
            found += self.tree[block]
            block = block & (block - 1)
        return found

    def code_points_before(self, rank: np.ndarray) -> np.ndarray:
        """Code points before the unit of each rank (from 0, over all texts)."""
        block, rest, points = np.zeros(len(rank), np.int64), rank.copy(), np.zeros(len(rank), np.int64)
        step = 1 << (self.blocks.bit_length() - 1)
        while step:
            ahead = np.minimum(block + step, self.blocks)
            go = (block + step <= self.blocks) & (self.tree[ahead, 0] <= rest)
            rest -= np.where(go, self.tree[ahead, 0], 0)
            points += np.where(go, self.tree[ahead, 1], 0)
            block, step = np.where(go, ahead, block), step >> 1
        here = self.marks[block]
        place = (np.cumsum(here[:, :, 0], axis=1) > rest[:, None]).argmax(axis=1)
        return points + (here[:, :, 1] & (np.arange(BLOCK) < place[:, None])).sum(axis=1)


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str = "chars") -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the code points before each of its cuts (one column per column of ``draws``).

    A text of n units is cut after ``draw % (n + 1)`` of them.
    """
    counts = BlockCounts(data, unit_starts(data, offsets, unit))
    before = counts.before(offsets)
    units, points = np.diff(before, axis=0).T
    after = draws % (units[:, None] + 1)
    cuts = np.repeat(points[:, None], draws.shape[1], axis=1)
    row, column = np.nonzero(after < units[:, None])
    cuts[row, column] = counts.code_points_before(before[row, 0] + after[row, column]) - before[row, 1]
    return units, cuts


def with_infill(
    df: DataFrame, text: str = "text", key: str = "doc_id", out: str = "infill", unit: str = "chars",
    plain: int = 10, suffix_first: int = 20, seed: int = 1,
) -> DataFrame:
    """Add struct ``out``: text, form, units, prefix_chars, middle_chars.

    ``plain`` percent of the texts stay as they are (form "plain"), as do empty texts
    and those that hold a marker.  Of the others, ``suffix_first`` percent get the form
    "spm" (suffix, prefix, middle), the rest "psm".  All draws come from ``seed`` and
    ``key``, so a rerun gives the same output; rows with equal or null keys are cut by
    the same draws.  A null text is empty.  An older column ``out`` is replaced; other columns stay.
    """
    use_text_batches(df.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(F.col("__digest"), 8 * i + 1, 8), 16, 10).cast("long")

    @F.arrow_udf("units long, first long, second long")
    def cut(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        draws = np.column_stack([a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)])
        found = np.zeros((len(texts), 3), dtype=np.int64)
        for first, last, data, offsets in chunks(texts):
            found[first:last, 0], cuts = cut_texts(data, offsets, draws[first:last], unit)
            found[first:last, 1:] = np.sort(cuts, axis=1)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], names=["units", "first", "second"])

    whole, at = F.col("__text"), F.col("__cut")
    df = df.withColumn("__text", F.coalesce(F.col(text), F.lit(""))).withColumn("__digest", digest)
    df = df.withColumn("__cut", cut(whole, draw(0), draw(1)))
    stays = (whole == "") | whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE) | (draw(2) % 100 >= 100 - plain)
    df = df.withColumn("__form", F.when(stays, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    prefix, suffix = F.left(whole, at["first"].cast("int")), F.substr(whole, (at["second"] + 1).cast("int"))
    middle = F.substr(whole, (at["first"] + 1).cast("int"), (at["second"] - at["first"]).cast("int"))
    moved = (
        F.when(F.col("__form") == "plain", whole)
        .when(F.col("__form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    is_cut = F.col("__form") != "plain"
    made = F.struct(
        moved.alias("text"), F.col("__form").alias("form"), at["units"].alias("units"),
        F.when(is_cut, at["first"]).alias("prefix_chars"), F.when(is_cut, at["second"] - at["first"]).alias("middle_chars"),
    )
    return df.withColumn(out, made).drop("__text", "__digest", "__cut", "__form")


def restore(text: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    part = lambda i: F.element_at(F.split(text, _ANY, -1), i)
    return F.when(form == "plain", text).when(form == "psm", F.concat(part(2), part(4), part(3))).otherwise(F.concat(part(3), part(4), part(2)))


def document_infill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its cuts, and digests of output and restored text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    made = with_infill(docs)
    sha = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return made.select(
        "doc_id",
        F.col("infill.units").alias("n"),
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        sha(F.col("infill.text")).alias("output_sha256"),
        sha(restore(F.col("infill.text"), F.col("infill.form"))).alias("restored_sha256"),
    )
