"""Which labelled texts document quality is learned from."""

from sluice.llm import quality


def test_sample_is_bounded_and_null_texts_keep_their_share(spark):
    rows = [(i, None if i % 10 == 0 else "same" if i % 2 else f"text {i}", i % 3 % 2) for i in range(20_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = [r.text for r in quality.training_sample(labelled, 1000).collect()]
    assert len(found) == 1000
    assert 60 <= found.count(None) <= 140 and 420 <= found.count("same") <= 580
    assert quality.training_sample(labelled, 50_000).count() == 20_000
