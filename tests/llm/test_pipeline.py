"""The stages of the corpus pipeline on made-up documents, and all of them on the table."""

import random
from collections import Counter

import corpus_pipeline
from sluice.llm.pieces import load_model

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def text(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrd", k=draw.randrange(2, 8))) for _ in range(words))


def rows_of(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_one_document_of_each_group_stays(spark, sf_dir):
    a, b, c = text(1), text(2), text(3)
    near = a.replace(a.split()[60], "changed", 1)
    rows = [(5, a), (3, near), (9, a), (7, b), (7, b), (8, c), (8, text(4)), (None, a), (None, text(5)), (11, None), (12, ""), (13, "two words")]
    docs = spark.createDataFrame([(i, t, "en", "s", None, "kept") for i, t in rows], SHAPE)
    kept = corpus_pipeline.one_of_each_group(spark, docs, sf_dir)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(3, near), (7, b), (8, c), (8, text(4)), (None, a), (None, text(5)), (11, None), (12, ""), (13, "two words")])


def test_repeated_passages_go_and_the_rest_stays(spark, sf_dir):
    shared, rest = text(1, 60), text(2, 30)
    docs = spark.createDataFrame([(1, f"{text(3, 20)} {shared}", "en", "s", 1, "x"), (2, f"{rest} {shared}", "en", "s", 1, "x"),
                                  (3, shared, "en", "s", 1, "x"), (4, None, "en", "s", 1, "x"), (None, shared, "en", "s", 1, "x")], SHAPE)
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_passages(spark, docs, sf_dir).collect()}
    assert set(kept) == {1, 2, 4, None} and kept[2][0].strip() == rest and kept[2][1] == len(kept[2][0]) and kept[None][0] == shared


def test_all_stages(spark, sf_dir):
    sf_dir = sf_dir.replace("sf0.01", "sf0.001")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, sf_dir).checkpoint()
        assert stage.columns == docs.columns and stage.count() > 0
    found = corpus_pipeline.run(spark, sf_dir)
    assert found.columns == ["doc_id", "lang", "source", "piece_ids", "n_pieces"]
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in stage.collect())
    texts = {r.doc_id: r.text for r in stage.collect()}
    model = load_model()
    import pyarrow as pa

    assert all(t == texts[r.doc_id] for r, t in zip(rows, model.decode(pa.array([r.piece_ids for r in rows]))))
