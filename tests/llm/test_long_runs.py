"""Piece encoding of long texts without spaces, and of the same text in different runs."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm.pieces import load_model, scored_model, with_pieces


@pytest.fixture(scope="module")
def model(spark, sf_dir, tmp_path_factory):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scored_model(docs, scores=str(tmp_path_factory.mktemp("scores") / "s"))


def test_runs_are_segmented_alike_alone_and_together(model):
    draw = random.Random(2)
    runs = ["".join(draw.choices("abcde the inationé𝕏▁\t", k=draw.randrange(1, 90))).encode() for _ in range(300)]
    data, length = np.frombuffer(b"".join(runs), np.uint8), np.array([len(r) for r in runs])
    starts, order = np.cumsum(length) - length, np.argsort(-length, kind="stable")
    together = model._segment_together(data, starts[order], length[order])
    for run, at in zip(runs, starts):
        assert (model._segment_one(run) == together[at : at + len(run)]).all()
    assert (model._segment(data, starts, length) == together).all()


def test_a_long_text_without_spaces_is_fast(model):
    for text in ("a" * 80_000, "".join(random.Random(1).choices("abcdefghijé", k=80_000))):
        model.encode(pa.array([text[:100]]))
        begun = time.process_time()
        ids = model.encode(pa.array([text, "a b"]))
        assert time.process_time() - begun < 1
        assert model.decode(ids) == [text, "a b"]


def test_saved_scores_give_a_text_the_same_ids_in_every_run(spark, tmp_path):
    shared = "the station and the nation"
    first, second = ([(1, shared), (2, other * 50)] for other in ("station nation ", "sta tion th e "))
    ids = []
    for rows in (first, second):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        ids.append(with_pieces(docs, scored_model(docs, scores=str(tmp_path / "scores"))).filter("doc_id = 1").first().piece_ids)
    assert ids[0] == ids[1] and len(ids[0]) > 0
    assert load_model().ranked
