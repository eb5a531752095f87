import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.quality_rules import COUNTS, FEATURES, fit_trees, learn_rules, rule_verdicts, text_statistics, with_rules

WORD = r"[^\x20\x09-\x0D]+"


def counted(text):
    """The counts of one text, by plain string work."""
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(WORD, x))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(covered)


ODD = [
    None, "", " \n ", "x", "a\na\n\na ", "a b c d e a b c d e", "a a a a a a", "ü# |\nü# |\rü# |", "\nend", "end", "one\n", "one",
    "w " * 30_000, "é" * 70_000, "p q r s", "p q r s", "1 2 3 4 5\n1 2 3 4 5\n", "<b>&amp;</b> 5% $",
]


def test_counts_equal_plain_string_work(spark, sf_dir):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()] + ODD * 3
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    trees = learn_rules(docs, spark.createDataFrame([], "doc_id long, quality long"))
    for r in with_rules(docs, trees).select("text", "n_words", "rules.base_failed", *(F.col(f"rules.{c}").alias(f"r_{c}") for c in COUNTS)).collect():
        found = counted(r.text)
        assert tuple(r)[3:] == found and r[1] == "kept"
        assert r.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])


def test_held_out_documents_are_judged_well(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    judged = with_rules(docs, learn_rules(docs, labels.filter(~aside))).join(labels.filter(aside), "doc_id")
    rows = judged.select("rules.kept", "rules.base_failed", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.93


def test_scores_only_fall_as_bad_signs_grow():
    draw = np.random.default_rng(5)
    features = draw.random((800, len(FEATURES)))
    directions = np.array(list(FEATURES.values()))
    # labels that go against the constraint for some rows
    good = ((features[:, 2] < 0.5) ^ (features[:, 0] > 0.8) ^ (draw.random(800) < 0.1)).astype(np.int64)
    trees = fit_trees(features, good, directions)
    assert np.mean((trees.scores(features) >= 0.5) == good) > 0.7
    for column in np.flatnonzero(directions):
        moved = np.repeat(features[:200, None], 21, axis=1)
        moved[:, :, column] = np.linspace(0, 1, 21)
        scores = trees.scores(moved.reshape(-1, len(FEATURES))).reshape(200, 21)
        assert (np.diff(scores, axis=1) <= 1e-12).all()


def test_empty_table_and_empty_batch(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_rules(docs, learn_rules(docs, spark.createDataFrame([], "doc_id long, quality long"))).collect() == []
    counts, features = text_statistics(np.zeros(0, np.uint8), np.array([0, 0]))
    assert counts.tolist() == [[0] * len(COUNTS)] and features.shape == (1, len(FEATURES))


def test_verdicts_are_the_same_again(spark, sf_dir):
    first, second = (sorted(rule_verdicts(spark, sf_dir).collect()) for _ in range(2))
    assert first == second and all(not (r.base_failed and r.kept) for r in first)
