"""Exact top-k inner-product search with two cover trees.

Queries and data are grouped by nearness into cells.  A centre and a radius bound the
inner product of any query and data point of two cells.  Each cell of queries first searches
the data cell that looks best for it; afterwards it meets only those data cells whose bound
reaches the worst k-th score found among its queries.

Where two cells meet, a cover tree is built over each side and both are descended
together: a data node is dropped for a whole query node, at any level, when their bound
is below the worst k-th score of the node's queries.  The best of all cells are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources import fs

DATA_BLOCK, QUERY_BLOCK, LEAF = 4096, 2048, 48
MAX_CELLS = 256  # centres kept on the driver for each side; larger cells are split into blocks
SHRINK = 0.6
ROUNDING = 0.5  # scores are whole numbers, and the rounding of a bound is far smaller


@dataclass
class Node:
    """Points ``rows`` (the first is the centre) within ``radius`` of the centre."""

    rows: np.ndarray
    radius: float
    children: list["Node"]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Each level splits a node into centres that lie farther apart than SHRINK times its radius and cover it.

    Nodes of at most LEAF points, or of equal points, are leaves.  If a node's
    points all lie far apart, the first sqrt(n) centres take the rest by nearness.
    """
    rows = np.arange(len(points)) if rows is None else rows
    away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    radius = float(away.max())
    node = Node(rows, radius, [])
    if len(rows) <= LEAF or radius == 0:
        return node
    nearest, owner, centre = away, np.zeros(len(rows), dtype=np.int64), 0
    for number in range(1, int(np.sqrt(len(rows))) + 2):
        centre = int(nearest.argmax())
        if nearest[centre] <= SHRINK * radius:
            break
        distance = np.linalg.norm(points[rows] - points[rows[centre]], axis=1)
        closer = distance < nearest
        owner[closer], nearest = number, np.minimum(nearest, distance)
    order = np.argsort(owner + nearest / (2 * radius + 1), kind="stable")  # a centre comes first in its part
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    node.children = [cover_tree(points, part) for part in np.split(rows[order], cuts)]
    return node


def highest(centres: np.ndarray, radii: np.ndarray, centre: np.ndarray, radius: float) -> np.ndarray:
    """No point within ``radius`` of ``centre`` has a higher inner product with one within ``radii`` of ``centres``."""
    return centres @ centre + radius * np.linalg.norm(centres, axis=1) + radii * (np.linalg.norm(centre) + radius) + ROUNDING


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int,
           known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``k`` best (score, data id), ties to the smaller id; missing ones have id -1.

    A data row with the query's own id is left out.  ``known`` holds a k-th score that each query has reached
    elsewhere; lower scores may then be missing.
    """
    scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, dtype=np.int64)
    known = np.full(len(queries), -np.inf) if known is None else known

    def worst(group: Node) -> float:
        return np.maximum(scores[group.rows, -1], known[group.rows]).min()

    def limits(group: Node, nodes: list[Node]) -> np.ndarray:
        return highest(data[[n.rows[0] for n in nodes]], np.array([n.radius for n in nodes]), queries[group.rows[0]], group.radius)

    def compare(group: Node, parts: list[np.ndarray]) -> None:
        _merge(scores, ids, group.rows, queries[group.rows], query_ids, data, data_ids, np.concatenate(parts), k)

    def descend(group: Node, nodes: list[Node]) -> None:
        enough = LEAF  # the first few rows give a bound; later ones are compared in larger batches
        while nodes:
            bounds, least = limits(group, nodes), worst(group)
            if group.children:
                below = [c for n, most in zip(nodes, bounds) if most >= least for c in n.children or [n]]
                for child in group.children:
                    descend(child, below)
                return
            inner, batch = [], []
            for i in np.argsort(-bounds):
                if bounds[i] < worst(group):
                    break
                if nodes[i].children:
                    inner += nodes[i].children
                    continue
                batch.append(nodes[i].rows)
                if sum(map(len, batch)) >= enough:
                    compare(group, batch)
                    batch, enough = [], min(2 * enough, 8 * LEAF)
            if batch:
                compare(group, batch)
            nodes = inner

    descend(cover_tree(queries), [cover_tree(data)])
    return scores, ids


def _merge(scores, ids, group, own, query_ids, data, data_ids, rows, k) -> None:
    found = own @ data[rows].T
    found[query_ids[group][:, None] == data_ids[rows]] = -np.inf
    all_scores = np.hstack([scores[group], found])
    all_ids = np.hstack([ids[group], np.broadcast_to(data_ids[rows], found.shape)])
    all_ids = np.where(np.isneginf(all_scores), -1, all_ids)
    best = np.lexsort((all_ids, -all_scores))[:, :k]
    scores[group], ids[group] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _nearest(vector: Column, centres: np.ndarray) -> Column:
    """``cell``, the number of the nearest centre, and ``away``, the distance to it."""

    @F.pandas_udf("cell int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        points = _matrix(vectors, centres.shape[1])
        cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "away": np.linalg.norm(points - centres[cell], axis=1)})

    return nearest(vector)


def _in_cells(rows: DataFrame, count: int, block: int, width: int) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """``rows`` with their cell; then per cell its centre, radius and number of blocks.

    The centres are up to MAX_CELLS rows picked by a hash of their id.
    """
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(min(MAX_CELLS, -(-count // block))).select("vector").toPandas()
    centres = np.unique(_matrix(picked["vector"], width), axis=0)
    placed = rows.withColumn("at", _nearest(F.col("vector"), centres)).select(*rows.columns, "at.cell", "at.away")
    radii, blocks = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    for cell in placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        radii[cell.cell], blocks[cell.cell] = cell.radius, -(-cell.n // block)
    return placed.drop("away"), centres, radii, blocks


def _found_in(meetings: np.ndarray, asked: DataFrame, rows: DataFrame, query_blocks: np.ndarray, data_blocks: np.ndarray, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best of each data block that a query's cell meets (``meetings[query cell, data cell]``)."""
    spark = asked.sparkSession
    pairs = [(int(q), int(d), int(query_blocks[q]), int(data_blocks[d])) for q, d in np.argwhere(meetings)]
    plan = F.broadcast(spark.createDataFrame(pairs, "query_cell int, data_cell int, query_blocks int, data_blocks int"))
    keys = ["query_cell", "data_cell", "query_block", "data_block"]
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    asked = asked.withColumnRenamed("cell", "query_cell").join(plan, "query_cell").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "known", *(F.col(c).alias(c) for c in keys[:2]),
        dealt("query_blocks").alias("query_block"), every("data_blocks").alias("data_block"))
    rows = rows.withColumnRenamed("cell", "data_cell").join(plan, "data_cell").select(
        "vec_id", "vector", "query_cell", "data_cell", every("query_blocks").alias("query_block"), dealt("data_blocks").alias("data_block"))

    def meet(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})
        query_ids = queries["query_id"].to_numpy()
        width = max(queries["query"].map(len).max(), data["vector"].map(len).max())
        known = queries["known"].astype(float).fillna(-np.inf).to_numpy()
        scores, ids = search(_matrix(queries["query"], width), query_ids, _matrix(data["vector"], width), data["vec_id"].to_numpy(), k, known)
        at, nth = np.nonzero(np.isfinite(scores))
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[at, nth], "score": scores[at, nth].astype(np.int64)})

    return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of each query's ``k`` best other rows by inner product.

    ``vectors`` has vec_id and vector (array of whole numbers; a shorter one counts as
    ending in zeros; scores must stay below 2**53).  Ties go to the smaller vec_id; fewer rows
    give fewer results.  Rows with a null id or vector take no part.  Repeated rows are all found, each at
    its own rank; an id is asked once, with its greatest vector.  The queries are a stated subset; the
    work is queries times rows at worst, and much less where vectors lie in clusters.
    """
    spark = vectors.sparkSession
    fs.ensure_checkpoint_dir(spark)
    vectors = vectors.select("vec_id", "vector", is_query.alias("is_query")).filter("vec_id is not null and vector is not null")
    rows = vectors.select("vec_id", "vector")
    asked = vectors.filter("is_query").groupBy("vec_id").agg(F.max("vector").alias("vector")).checkpoint()
    size, questions = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first(), asked.count()
    if not questions:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows, data_centres, data_radii, data_blocks = _in_cells(rows, size.n, DATA_BLOCK, size.width)
    asked, centres, radii, query_blocks = _in_cells(asked, questions, QUERY_BLOCK, size.width)

    first = np.zeros((len(centres), len(data_centres)), dtype=bool)
    first[np.arange(len(centres)), (centres @ data_centres.T).argmax(axis=1)] = True
    near = _best(_found_in(first, asked.withColumn("known", F.lit(None).cast("long")), rows, query_blocks, data_blocks, k), k).checkpoint()

    reached = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("known"))
    asked = asked.join(reached, "vec_id", "left")
    worst = np.full(len(centres), -np.inf)
    for cell in asked.groupBy("cell").agg(F.min("known").alias("known"), F.count_if(F.col("known").isNull()).alias("short")).collect():
        worst[cell.cell] = -np.inf if cell.short else cell.known
    bounds = np.array([highest(data_centres, data_radii, c, r) for c, r in zip(centres, radii)])
    rest = (bounds >= worst[:, None]) & ~first & (query_blocks > 0)[:, None] & (data_blocks > 0)
    far = _found_in(rest, asked, rows, query_blocks, data_blocks, k)
    return _best(near.drop("rank").unionByName(far), k)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null, empty or has a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
