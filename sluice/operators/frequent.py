"""Exact frequent values (share of all rows at least ``s``) without shuffling every distinct value.

If a value holds at least a share ``s`` of all rows, it holds at least ``s``
of the rows of some task partition: were it below ``s`` in every partition,
its total would be below ``s`` of the total.  So each partition reports only
its locally frequent values (at most ``1/s`` of them), and only those
candidates are counted exactly in a second, narrow pass.  The expensive
shuffle of one partial count per distinct value, which a plain ``groupBy``
needs, never happens.

The per-partition count runs as a vectorised pandas function over the one
column (Arrow batches).  It is a Misra-Gries summary: after each batch only the
``1/s`` largest counts stay, less the largest count left out.  So a partition
takes time in proportion to its rows and little memory, however many distinct
values it has, and no locally frequent value is lost.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _local_candidates(column: str, min_share: float):
    room = math.ceil(1 / min_share)

    def run(batches):
        counts = pd.Series(dtype="int64")
        total = cut = 0
        for pdf in batches:
            values = pdf[column]
            total += len(values)
            found = values.dropna().value_counts()
            counts = pd.concat([counts, found]).groupby(level=0, sort=False).sum() if len(counts) else found
            if len(counts) > room:
                # As much is taken from room + 1 counts or more, so ``cut`` is
                # at most total / (room + 1), which is below min_share * total.
                least = int(counts.nlargest(room + 1).iloc[-1])
                cut += least
                counts = counts[counts > least] - least
        # min_share * total can round above the exact bound (0.07 * 100 is
        # 7.000000000000001), which would drop a value the final share test
        # keeps; a slightly lower local bar only adds candidates.
        frequent = counts[counts + cut >= min_share * total * (1 - 1e-9)]
        if len(frequent):
            yield pd.DataFrame({column: frequent.index.astype(object)})

    return run


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """``(column, n, share)`` for every non-null value with ``n / rows >= min_share``; exact."""
    data_type = df.schema[column].dataType
    values = df.select(column)
    schema = T.StructType([T.StructField(column, data_type)])
    candidates = values.mapInPandas(_local_candidates(column, min_share), schema).distinct()
    total = values.select(F.count(F.lit(1))).scalar()
    counted = values.join(F.broadcast(candidates), column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(column, "n", (F.col("n") / total).alias("share")).filter(F.col("share") >= F.lit(min_share))
