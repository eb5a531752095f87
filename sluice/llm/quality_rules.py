"""Quality rules learned as gradient-boosted trees over document statistics.

Two plain rules come first: a text that is too short or repeats itself fails.  The rest
is judged by small trees, fitted to labelled documents on simple statistics.  On chosen
statistics the score can only fall as they grow, so that more symbols or more repeated
lines never make a text look better.  All trees lie in shared arrays of nodes, and a
batch of texts walks down all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import SPACE, chunks, mix, run_hashes, span_hashes, sums_by_text, use_text_batches, word_spans

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REPEAT_WINDOW = 5
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: What the trees see, and how the score may move as it grows: -1 only down, 0 freely.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "capitals": -1, "digits": 0, "exclamations": -1, "stops": 0, "words_per_line": 0, "distinct_words": 0,
}


def _repeats(values: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it occurred there before."""
    keys = values ^ mix(of_text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, before = np.zeros((2, len(values)), dtype=bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(counts, features)`` of each text, in the order of COUNTS and FEATURES."""
    n = len(offsets) - 1
    begin, end, first = word_spans(data, offsets)
    words, n_words = span_hashes(data, begin, end), np.diff(first)
    word_text = np.repeat(np.arange(n), n_words)
    total = lambda mask: sums_by_text(mask, offsets)
    _, word_before = _repeats(words, word_text)

    # words inside any window of REPEAT_WINDOW words that the text has twice
    runs = run_hashes(words, REPEAT_WINDOW)
    whole = np.flatnonzero(word_text[: len(runs)] == word_text[REPEAT_WINDOW - 1 :][: len(runs)])
    starts = whole[_repeats(runs[whole], word_text[whole])[0]]
    open_windows = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(open_windows, starts, 1)
    np.add.at(open_windows, starts + REPEAT_WINDOW, -1)
    covered = np.cumsum(open_windows)[:-1] > 0

    # lines with a word; the line break is no part of a line
    line = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    line_end = np.append(line[1:], len(data))
    filled = np.searchsorted(begin, line_end) > np.searchsorted(begin, line)
    line, line_end = line[filled], line_end[filled]
    line_end = line_end - (data[line_end - 1] == 10)
    line_text = np.searchsorted(offsets, line, side="right") - 1
    _, line_before = _repeats(span_hashes(data, line, line_end), line_text)
    per_text = lambda texts: np.bincount(texts, minlength=n)

    word_chars = total(~SPACE[data] & ((data & 0xC0) != 0x80))
    symbols, dup_lines, repeat_words = total(SYMBOLS[data]), per_text(line_text[line_before]), per_text(word_text[covered])
    counts = np.column_stack([n_words, word_chars, symbols, dup_lines, repeat_words]).astype(np.int64)
    w, c, lines = np.maximum(n_words, 1), np.maximum(word_chars, 1), np.maximum(per_text(line_text), 1)
    stops = total((data == 44) | (data == 46))
    features = np.column_stack([
        np.log1p(n_words), word_chars / w, symbols / w, dup_lines / lines, repeat_words / w,
        total((data >= 65) & (data <= 90)) / c, total((data >= 48) & (data <= 57)) / c, total(data == 33) / w,
        stops / w, np.log1p(n_words / lines), 1 - per_text(word_text[word_before]) / w,
    ])
    return counts, features


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; the right child follows the left one, and a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float = 0.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good text, per row."""
        at, row = np.tile(self.roots, (len(features), 1)), np.arange(len(features))[:, None]
        for _ in range(self.depth):
            at = self.left[at] + (features[row, self.feature[at]] > self.threshold[at])
        return 1 / (1 + np.exp(-(self.prior + self.value[at].sum(axis=1))))


def fit_trees(
    features: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 64, least: float = 1.0, decay: float = 1.0,
) -> Trees:
    """Boost trees on the log loss, both labels weighing the same.

    A split on a statistic with a direction must order its sides that way, and whatever
    grows below it stays on its own side of the mean of both, so the whole tree is monotonic.
    """
    n, width = features.shape
    if min(good.sum(), n - good.sum()) == 0:  # nothing to tell apart
        none = np.zeros(0, np.int64)
        return Trees(none, none, none, none, none, depth)
    nodes: list[list] = []  # feature, threshold, left, value
    roots, margin = [], np.zeros(n)
    weight = np.where(good == 1, 0.5 / good.sum(), 0.5 / (n - good.sum())) * n
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in features.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, features.T)])
    cell = binned + np.arange(width) * bins
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = weight * (p - good), weight * p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, np.inf, len(nodes), 0.0])
        open_nodes = [(roots[-1], np.arange(n), -np.inf, np.inf)]
        for level in range(depth + 1):
            below = []
            for node, rows, low, high in open_nodes:
                best = lambda g, h: np.clip(-g / (h + decay), low, high)
                gain = lambda g, h, v: -(g * v + 0.5 * (h + decay) * v**2)
                g_all, h_all = slope[rows].sum(), bend[rows].sum()
                value = best(g_all, h_all)
                nodes[node][3] = float(value) * rate
                if level < depth:
                    sums = [np.bincount(cell[rows].ravel(), np.repeat(x[rows], width), width * bins).reshape(width, bins).cumsum(axis=1) for x in (slope, bend)]
                    (g, h), (g2, h2) = sums, (g_all - sums[0], h_all - sums[1])
                    v, v2 = best(g, h), best(g2, h2)
                    won = gain(g, h, v) + gain(g2, h2, v2) - gain(g_all, h_all, value)
                    won[(directions[:, None] * (v2 - v) < 0) | (h < least) | (h2 < least)] = 0
                    f, cut = np.unravel_index(won.argmax(), won.shape)
                    if won[f, cut] > 1e-6 and cut < len(edges[f]):
                        left = len(nodes)
                        nodes[node][:3] = [int(f), float(edges[f][cut]), left]
                        nodes += [[0, np.inf, left, 0.0], [0, np.inf, left + 1, 0.0]]
                        middle, lower = (v[f, cut] + v2[f, cut]) / 2, binned[rows, f] <= cut
                        bounds = {0: [(low, high)] * 2, -1: [(middle, high), (low, middle)], 1: [(low, middle), (middle, high)]}[int(directions[f])]
                        below += [(left, rows[lower], *bounds[0]), (left + 1, rows[~lower], *bounds[1])]
                        continue
                margin[rows] += nodes[node][3]
            open_nodes = below
    feature, threshold, left, value = (np.array(x) for x in zip(*nodes))
    return Trees(feature.astype(np.int64), threshold.astype(float), left.astype(np.int64), value.astype(float), np.array(roots, np.int64), depth)


def learn_rules(docs: DataFrame, labels: DataFrame, documents: int = 4000) -> Trees:
    """Fit trees to at most ``documents`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad; null teaches nothing).  Only the
    statistics of the drawn texts reach the driver.  Without both labels every score is 0.5.
    """
    use_text_batches(docs.sparkSession)
    drawn = labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("quality").cast("long").alias("quality"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                _, features = text_statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality")[first:last], *(pa.array(f.astype(float)) for f in features.T)], names=["good", *FEATURES]
                )

    found = texts.mapInArrow(read, "good long, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    found = found.sort_values(list(found.columns))  # the same trees however the rows arrive
    return fit_trees(found[list(FEATURES)].to_numpy(float), found["good"].to_numpy(np.int64), np.array(list(FEATURES.values())))


def with_rules(docs: DataFrame, trees: Trees, out: str = "rules", least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Add struct ``out``: the counts of each whole text, base_failed, score and kept.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of
    them in repeated windows.  ``kept``: not base_failed, and a score of 0.5 at least.  A
    null text is empty and fails.  An older column ``out`` is replaced; other columns stay.
    """
    use_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    names = [*COUNTS, "score"]

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", score double")
    def judge(texts: pa.Array) -> pa.Array:
        counts, scores = np.zeros((len(texts), len(COUNTS)), dtype=np.int64), np.zeros(len(texts))
        for first, last, data, offsets in chunks(texts):
            counts[first:last], features = text_statistics(data, offsets)
            scores[first:last] = shared.value.scores(features)
        return pa.StructArray.from_arrays([pa.array(c) for c in [*counts.T, scores]], names=names)

    judged = docs.withColumn("__judged", judge(F.col("text")))
    x = F.col("__judged")
    failed = (x["n_words"] < least_words) | (100 * x["n_repeat_words"] > most_repeated * x["n_words"])
    kept = ~failed & (x["score"] >= 0.5)
    return judged.withColumn(out, F.struct(*(x[c].alias(c) for c in names), failed.alias("base_failed"), kept.alias("kept"))).drop("__judged")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document, whether it fails the plain rules, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    trees = learn_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_rules(docs, trees).select("doc_id", *(f"rules.{c}" for c in COUNTS), "rules.base_failed", "rules.kept", "rules.score")
