"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's potentials come from its own features and
those of the lines before and after it; neighbouring labels influence each other.
Forward-backward gives each line's probability of being good, and their mean,
weighted by line length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import chunks, lower_ascii, span_hashes, use_text_batches, word_spans

_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (9, 11, 12, 13, 32),
    "stop": b".,;:'\"()-?", "loud": b"!", "other": b"#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = len(_CLASSES) + 6
_MEMBER = np.zeros((len(_CLASSES), 256), dtype=np.uint8)
for _i, _bytes in enumerate(_CLASSES.values()):
    _MEMBER[_i, list(_bytes)] = 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, first line of each text)``.  An empty text has one empty line.

    A line is described by its shares of character classes, its length, its mean
    word length, its share of words seen just before, and whether it repeats the
    line before; then the same of both neighbours (zeros at the ends of a text).
    """
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([breaks, offsets[:-1]]))  # a text of n breaks has n + 1 lines
    ends = np.append(starts[1:], offsets[-1])
    first = np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(offsets) - 1)
    bounds = np.append(first, len(starts))
    # a break at the very end of a text begins an empty line there, before the next text's first line
    size = ends - starts
    known = np.maximum(size, 1)
    own = np.zeros((len(starts), FEATURES))
    for i, member in enumerate(_MEMBER):
        sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
        own[:, i] = (sums[ends] - sums[starts]) / known
    begin, end, _ = word_spans(data, offsets)
    words = span_hashes(lower_ascii(data), begin, end)
    of_line = np.searchsorted(begin, np.append(starts, offsets[-1]))
    count = np.diff(of_line)
    again = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) > 1:
        order = np.argsort(words, kind="stable")
        near = (words[order[1:]] == words[order[:-1]]) & (order[1:] - order[:-1] <= 40)
        seen = np.zeros(len(words), dtype=np.int64)
        seen[order[1:][near]] = 1
        again[1:] = np.cumsum(seen)
    own[:, -6] = np.log1p(size) / 5
    own[:, -5] = np.minimum(size / np.maximum(count, 1), 30) / 10
    own[:, -4] = (again[of_line[1:]] - again[of_line[:-1]]) / np.maximum(count, 1)
    own[:, -3] = size == 0
    own[:, -2] = np.log1p(count) / 5
    own[:, -1] = 1
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([own, before, after]), size, bounds


@dataclass(frozen=True)
class LineField:
    """``weights``: potential of "good" per feature; ``bonds[a, b]``: potential of label b after a.

    ``scale`` and ``shift`` turn the weighted mean of the lines' log odds into the document's.
    """

    weights: np.ndarray
    bonds: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, bounds: np.ndarray, pairs: bool = False):
        """Each line's probability of being good; with ``pairs`` also the expected label pairs per text."""
        unary = np.zeros((len(features), 2))
        unary[:, 1] = features @ self.weights
        bond = np.exp(self.bonds)
        unary = np.exp(unary - unary.max(axis=1, keepdims=True))
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        starts, length = bounds[:-1][order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        ahead, back = np.empty_like(unary), np.ones_like(unary)
        for t, n in enumerate(active):  # all texts that have a line t, at once
            at = starts[:n] + t
            a = unary[at] if t == 0 else unary[at] * (ahead[at - 1] @ bond)
            ahead[at] = a / a.sum(axis=1, keepdims=True)
        total = np.zeros((len(starts), 2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            right = unary[at] * back[at]
            if pairs:
                joint = ahead[at - 1][:, :, None] * bond * right[:, None, :]
                total[: active[t]] += joint / joint.sum(axis=(1, 2), keepdims=True)
            b = right @ bond.T
            back[at - 1] = b / b.sum(axis=1, keepdims=True)
        good = ahead * back
        good = good[:, 1] / good.sum(axis=1)
        return (good, total[np.argsort(order)]) if pairs else good

    def scores(self, features: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' marginals, calibrated, per text."""
        weight = size + 1.0
        mean = np.add.reduceat(self.marginals(features, bounds) * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-(self.scale * np.log(mean / (1 - mean)) + self.shift)))


def fit(features: np.ndarray, size: np.ndarray, bounds: np.ndarray, good: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> LineField:
    """Fit by gradient steps on the likelihood of "every line carries its document's label".

    Texts count alike whatever their number of lines, and both labels weigh the same.
    """
    length = np.diff(bounds)
    share = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1)) / length
    line_share, label = np.repeat(share, length), np.repeat(good, length).astype(float)
    true_pairs = np.zeros((len(good), 2, 2))
    true_pairs[np.arange(len(good)), good, good] = length - 1
    theta = np.zeros(features.shape[1] + 4)
    speed, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        p, found = LineField(theta[:-4], theta[-4:].reshape(2, 2)).marginals(features, bounds, pairs=True)
        slope = np.append(features.T @ ((p - label) * line_share), ((found - true_pairs) * share[:, None, None]).sum(axis=0).ravel())
        slope += decay * theta
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta - 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    field = LineField(theta[:-4], theta[-4:].reshape(2, 2))
    # calibration of the mean, by Newton steps of a logistic regression with equal weight for both labels
    raw = np.clip(field.scores(features, size, bounds), 1e-6, 1 - 1e-6)
    x, beta = np.column_stack([np.log(raw / (1 - raw)), np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ beta))
        w = share * length
        beta = beta - np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (w * (p - good)) + 1e-3 * (beta - [1, 0]))
    return LineField(field.weights, field.bonds, float(max(beta[0], 0.05)), float(beta[1]))


def training_sample(labelled: DataFrame, documents: int) -> DataFrame:
    """At most ``documents`` labelled rows (text, quality), drawn by a hash of the row's other columns.

    Equal texts are drawn one by one, so copies and null texts keep their share.
    Rows without other columns are drawn by their texts.
    """
    labelled = labelled.filter("quality in (0, 1)")
    others = [c for c in labelled.columns if c not in ("text", "quality")] or ["text"]
    drawn = labelled.select("text", "quality", F.xxhash64(*others).alias("__draw"))
    # first a few more than needed, so that few texts are sorted
    share = min(1.0, (1.2 * documents + 200) / max(labelled.count(), 1))
    near = drawn.filter(F.col("__draw") <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1)))
    return near.orderBy("__draw", F.xxhash64("text"), "quality").limit(documents).select("text", "quality")


def learn_quality(labelled: DataFrame, documents: int = 4000) -> LineField:
    """Learn from the columns text and quality (1 good, 0 bad; null teaches nothing).

    At most ``documents`` rows are used (see :func:`training_sample`); only their
    line features reach the driver.  Without both labels every score is the
    prior of an untrained field, 0.5.
    """
    use_text_batches(labelled.sparkSession)
    sample = training_sample(labelled, documents)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_numpy().astype(np.int64)
            for first, last, data, offsets in chunks(batch.column("text")):
                features, size, bounds = line_features(data, offsets)
                rows = [(features[a:b].astype(np.float32).tobytes(), size[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quality[first:last]), pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows])],
                    names=["good", "features", "size"],
                )

    found = sample.mapInArrow(read, "good long, features binary, size binary").toPandas()
    if found["good"].nunique() < 2:
        return LineField(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    sizes = [np.frombuffer(x, np.int64) for x in found["size"]]
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, 3 * FEATURES).astype(float)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sizes])])
    return fit(features, np.concatenate(sizes), bounds, found["good"].to_numpy())


def with_quality(docs: DataFrame, field: LineField, out: str = "quality_score") -> DataFrame:
    """Add the quality (0 to 1) of every row's whole text; a null text counts as empty."""
    use_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for first, last, data, offsets in chunks(texts):
            scores[first:last] = shared.value.scores(*line_features(data, offsets))
        return pa.array(scores)

    return docs.withColumn(out, judge(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one document in three is kept out of learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    field = learn_quality(docs.join(labels.filter(~aside), "doc_id"))
    score = F.col("quality_score")
    return with_quality(docs, field).select(
        "doc_id", aside.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
