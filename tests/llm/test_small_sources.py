"""Sources of few words in the mix."""

from sluice.llm import mixing


def test_small_sources_reach_their_targets(spark):
    words = {f"large {i}": 9000 for i in range(5)} | {f"small {i:02}": 20 + 16 * i for i in range(15)}
    rows = [(len(name) * 10_000 + n * 100 + i, "w " * 10, name) for n, name in enumerate(words) for i in range(words[name] // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).toPandas().groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert len(plan) == 20 and (abs(plan["taken"] - plan["target"]) <= 1 + plan["target"] / 20).all()
    assert mixing.mixed_documents(docs).select("source").distinct().count() == 20
