"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping:

1. every node starts with the smallest id among itself and its neighbours;
2. each round a node takes the smallest label among its neighbours' labels,
   then jumps to the label of its label.

At the fixed point neighbours share a label, and that label is the smallest
node of the component.  Pointer jumping shortens long chains, so the number
of rounds grows with the logarithm of the component diameter rather than with
the diameter itself.

Each round is a join of the edges with the current labels plus a
``min`` aggregation (combined map-side, so a high-degree node does not end up
whole in one task).  Labels are checkpointed every round to cut the lineage,
and one small action per round checks convergence.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources import fs


log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component = smallest node id.

    Node ids must be orderable (long ids are cheapest).  Labels only ever get
    smaller, so the rounds end when none changes.
    """
    spark = edges.sparkSession
    fs.ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()

    labels = (
        both.groupBy("u")
        .agg(F.least(F.min("v"), F.first("u")).alias("label"))
        .withColumnRenamed("u", "node")
        .checkpoint()
    )
    for round_no in itertools.count(1):
        neighbour_min = (
            both.join(labels.withColumnRenamed("node", "v").withColumnRenamed("label", "nl"), "v")
            .groupBy("u")
            .agg(F.min("nl").alias("nl"))
            .withColumnRenamed("u", "node")
        )
        step = labels.join(neighbour_min, "node").select(
            "node", F.least("label", "nl").alias("label")
        ).checkpoint()
        jumped = (
            step.alias("a")
            .join(step.alias("b"), F.col("a.label") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .filter(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        log.info("components round %d: %s", round_no, "settled" if changed == 0 else "labels changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
