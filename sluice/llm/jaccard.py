"""Similarity join of texts by word n-grams, with R-trees over count vectors.

A text is the set of its word n-grams.  Equal sets are one row from the start.
The n-grams are hashed into GROUPS groups; how many fall into each is the text's
point.  Two texts can't share more n-grams than the sum of the smaller counts of
each group, so an R-tree over the points finds the few pairs that may be similar
enough, and their sets are compared.  Pairs that are already connected are skipped.

Count vectors of unrelated texts lie close together, so an R-tree alone can't say
which machine needs which text.  MinHash bands do: texts that share a band go to
the R-tree of the smallest document id among them.  With 36 bands of 6 values a
pair at a similarity of 0.8 is missed with a probability of 2e-5, one at 0.85
with 4e-8; a text with several similar ones has as many chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import chunks, lower_ascii, mix, run_hashes, span_hashes, use_text_batches, word_spans
from sluice.operators.graph import connected_components
from sluice.sources import fs

GROUPS, BANDS, ROWS = 32, 36, 6
LEAF = 32
_SEEDS = np.random.default_rng(5).integers(0, 2**64, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: each text's distinct n-grams, sorted by hash; A-Z count as a-z.

    A text of fewer words is one n-gram of all of them; one without words has none.
    """
    data = lower_ascii(data)
    begin, end, of_text = word_spans(data, offsets)
    hashes, count = span_hashes(data, begin, end), np.diff(of_text)
    runs = run_hashes(hashes, words)
    many = np.maximum(count - words + 1, 0)
    text = np.repeat(np.arange(len(count)), many)
    found = runs[np.arange(len(text)) + np.repeat(of_text[:-1] - (np.cumsum(many) - many), many)]
    short = np.flatnonzero((count > 0) & (count < words))
    whole = [mix(run_hashes(hashes[of_text[i] : of_text[i + 1]], count[i]) + np.uint64(count[i]))[0] for i in short]
    text, found = np.append(text, short), np.append(found, np.array(whole, dtype=np.uint64))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[fresh], np.searchsorted(text[fresh], np.arange(len(count) + 1))


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                found, bounds = shingle_sets(data, offsets, words)
                size = np.diff(bounds)
                filled = size > 0
                at = bounds[:-1][filled]
                bands, keys = np.zeros((last - first, BANDS), np.uint64), np.zeros((last - first, 2), np.uint64)
                if len(at):
                    for i in range(2):
                        keys[filled, i] = np.add.reduceat(mix(found + np.uint64(i)), at)
                    for band in range(BANDS):
                        value = np.full(len(at), band, np.uint64)
                        for seed in _SEEDS[band]:
                            value = mix(value ^ np.minimum.reduceat(found * seed, at))
                        bands[filled, band] = value
                rows = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(size), pa.array([k.tobytes() for k in keys]), rows.cast(pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return sign


class CountTree:
    """R-tree over count vectors, packed by set size: leaves of LEAF points with the largest count of each group."""

    def __init__(self, points: np.ndarray):
        self.points, self.size = points, points.sum(axis=1)
        self.order = np.lexsort((*points.T[:4], self.size))
        self.starts = np.arange(0, len(points), LEAF)
        self.top = np.maximum.reduceat(points[self.order], self.starts)
        self.least = np.minimum.reduceat(self.size[self.order], self.starts)

    def similar(self, row: int, percent: int) -> np.ndarray:
        """Rows whose overlap with ``row`` may reach the threshold, by the sum of the smaller counts."""
        point, size, share = self.points[row], self.size[row], percent / (100 + percent)
        leaves = np.flatnonzero(np.minimum(self.top, point).sum(axis=1) >= share * (size + self.least) - 1e-6)
        if not len(leaves):
            return leaves
        at = (self.starts[leaves][:, None] + np.arange(LEAF)).ravel()
        rows = self.order[at[at < len(self.order)]]
        return rows[np.minimum(self.points[rows], point).sum(axis=1) >= share * (size + self.size[rows]) - 1e-6]


def similar_links(sets: list[np.ndarray], asking: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row connected to each row by pairs with 100 * shared >= percent * all.

    Every pair with at least one row of ``asking`` counts.
    """
    size = np.array([len(x) for x in sets])
    bounds, every = np.concatenate([[0], np.cumsum(size)]), np.concatenate(sets)
    groups = np.repeat(np.arange(len(sets)), size) * GROUPS + (every >> np.uint64(59)).astype(np.int64)
    tree = CountTree(np.bincount(groups, minlength=len(sets) * GROUPS).reshape(-1, GROUPS).astype(np.int32))
    label = np.arange(len(sets))
    for row in np.flatnonzero(asking):
        rows = tree.similar(row, percent)
        rows = rows[label[rows] != label[row]]
        if not len(rows):
            continue
        ends = np.cumsum(size[rows])
        at = np.arange(ends[-1]) + np.repeat(bounds[rows] - (ends - size[rows]), size[rows])
        place = np.minimum(np.searchsorted(sets[row], every[at]), size[row] - 1)
        shared = np.add.reduceat((sets[row][place] == every[at]).astype(np.int64), ends - size[rows])
        joined = np.unique(label[rows[100 * shared >= percent * (size[row] + size[rows] - shared)]])
        if len(joined):
            label[np.isin(label, np.append(joined, label[row]))] = min(joined[0], label[row])
    return label


def _join_cell(percent: int):
    def join(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["asking", "member"], ascending=[False, True]).drop_duplicates("member").sort_values("member")
        label = similar_links([np.frombuffer(x, np.uint64) for x in cell["shingles"]], cell["asking"].to_numpy(), percent)
        member = cell["member"].to_numpy()
        return pd.DataFrame({"member": member, "root": member[label]})

    return join


def loose_visits(large: DataFrame, loose: DataFrame, tree_rows: int) -> DataFrame:
    """``(cell, member, asking)``: cells in which every loose text meets every text of its group.

    ``large`` has the columns leader, cell and member, ``loose`` leader and member.
    The loose texts of a group are dealt to blocks of about ``tree_rows``, and each block
    visits each of the group's cells by itself, so a cell's size doesn't grow with the group.
    """
    blocks = loose.groupBy("leader").agg(F.ceil(F.count("*") / tree_rows).alias("blocks"))
    block = F.pmod(F.xxhash64("member", F.lit("block")), "blocks")
    cell = F.concat_ws("/", "cell", "block").alias("cell")
    cells = large.select("leader", "cell").distinct()
    visits = loose.join(blocks, "leader").withColumn("block", block).join(cells, "leader").select(cell, "member", F.lit(True).alias("asking"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    hosts = large.join(blocks, "leader").withColumn("block", every_block).select(cell, "member", F.lit(False).alias("asking"))
    return visits.unionByName(hosts)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, tree_rows: int = 2000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the groups of texts connected by similar pairs.

    Two texts are linked when they share at least ``percent`` % of all n-grams of
    both.  ``component_id`` is the smallest doc_id that a document reaches over
    links, or its own.  A text that is null or has no word has no n-gram and no
    link.  doc_id is a whole number; rows with equal ids count as one document's
    and are reported each.

    A group of more than ``tree_rows`` texts is dealt to several R-trees, each with the
    group's first text; texts not connected to it there visit all of the group's trees,
    in blocks of about ``tree_rows``.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    fs.ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_key binary, bands array<long>").checkpoint()
    classes = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands"))
    shared = classes.select("member", F.explode("bands").alias("band"))
    leaders = shared.groupBy("band").agg(F.min("member").alias("leader"), F.max("member").alias("last")).filter("leader < last")
    pairs = shared.join(leaders.select("band", "leader"), "band").select("leader", "member").distinct().checkpoint()
    # a group whose first text also belongs to an earlier group joins that group as a whole
    # (tables of one row per key are checkpointed before they are joined, so that a large group can be split over tasks)
    first = pairs.groupBy("member").agg(F.min("leader").alias("head")).checkpoint()
    pairs = pairs.join(first.withColumnRenamed("member", "leader"), "leader").select(F.col("head").alias("leader"), "member").distinct().checkpoint()
    sizes = pairs.groupBy("leader").agg(F.ceil(F.count("*") / tree_rows).alias("parts"), F.min("member").alias("first")).checkpoint()
    small = -(-pairs.count() // tree_rows) or 1
    placed = pairs.join(sizes, "leader").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("member"), "parts")).otherwise(F.lit(0))
    )
    every_part = F.when((F.col("member") == F.col("first")) & (F.col("parts") > 1), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cell = lambda leader, parts, part: F.when(parts > 1, F.concat_ws("/", leader, part)).otherwise(F.pmod(F.xxhash64(leader), F.lit(small)).cast("string"))
    placed = placed.withColumn("part", F.explode(F.coalesce(every_part, F.array(F.col("part").cast("long")))))
    placed = placed.select("leader", "first", "member", "parts", cell(F.col("leader"), F.col("parts"), F.col("part")).alias("cell")).checkpoint()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                found, bounds = shingle_sets(data, offsets, words)
                sets = pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                rows = [batch.column(c).slice(first, last - first) for c in ("member", "cells")]
                yield pa.RecordBatch.from_arrays([*rows, sets], names=["member", "cells", "shingles"])

    def joined(cells: DataFrame) -> DataFrame:
        """Cells have columns cell, member and asking; returns (cell, member, root)."""
        wanted = cells.groupBy("member").agg(F.collect_set(F.struct("cell", "asking")).alias("cells"))
        texts = docs.join(wanted, F.col("doc_id") == F.col("member")).select("member", "cells", "text")
        sets = texts.mapInArrow(read, "member long, cells array<struct<cell: string, asking: boolean>>, shingles binary")
        rows = sets.select("member", "shingles", F.explode("cells").alias("c")).select("member", "shingles", "c.*")
        return rows.groupBy("cell").applyInPandas(_join_cell(percent), "member long, root long")

    links = joined(placed.select("cell", "member", F.lit(True).alias("asking"))).distinct().checkpoint()
    large = placed.filter("parts > 1")
    if large.limit(1).count():
        tied = links.select("member", F.col("root").alias("first"))
        loose = large.join(tied, ["first", "member"], "left_anti").select("leader", "member").distinct()
        links = links.unionByName(joined(loose_visits(large, loose, tree_rows))).distinct()
    groups = connected_components(links.filter("member != root"), "member", "root")
    member = classes.select("set_key", "member").join(groups.withColumnRenamed("node", "member"), "member", "left")
    member = member.select("set_key", F.coalesce("component", "member").alias("component_id"))
    return signed.join(member, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams overlap by 85% or more."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
