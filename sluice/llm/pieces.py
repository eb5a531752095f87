"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

The best segmentation of a text is the one whose pieces have the highest sum of
log scores.  Pieces start at most at a space, never go over one, so the runs
between spaces are segmented on their own and equal runs only once per batch;
all of them advance through the trie and the Viterbi table together.

A model file made by byte-pair merges holds merge ranks, not log scores; sums of
ranks mean nothing.  :func:`learn_scores` gives its pieces log probabilities
from how often the texts to encode use them.  Saved as a table, these scores are the
model of all later runs, so that a text gets the same ids in every one of them.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.textbytes import CHUNK_BYTES, chunks, span_hashes, use_text_batches
from sluice.sources import fs

SPACE, MARKER = 0x20, "▁"
FEW_RUNS = 64  # as many of the longest runs are segmented one by one
FALLBACK_COST = 10.0  # below the lowest score of any piece, for a character that no piece holds


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, check, value)``: state s goes on byte c to t = base[s] + c if check[t] == s; value[t] is a piece or -1."""
    tree: list[dict[int, int]] = [{}]
    ends = {}
    for piece, number in pieces.items():
        at = 0
        for byte in piece:
            if byte not in tree[at]:
                tree.append({})
                tree[at][byte] = len(tree) - 1
            at = tree[at][byte]
        ends[at] = number
    size = 4 * len(tree) + 1024
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    todo = [(-len(tree[0]), 0, 0)]  # nodes with many branches are placed first, the others fill the gaps
    reached: dict[int, int] = {}
    while todo:
        branches, node, state = heapq.heappop(todo)
        if not branches:
            break
        codes = sorted(tree[node])
        slot = max(reached.get(branches, 1), codes[0] + 1)
        while any(check[slot - codes[0] + c] != -1 for c in codes):
            slot += 1
        reached[branches], base[state] = slot, slot - codes[0]
        for c in codes:
            to, child = base[state] + c, tree[node][c]
            check[to], value[to] = state, ends.get(child, -1)
            heapq.heappush(todo, (-len(tree[child]), child, to))
    return tuple(np.array(x, dtype=np.int32) for x in (base, check, value))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0]+1, ..., then those of the next run, and so on."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES: short rows in small batches would cost a full pass each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= CHUNK_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


@dataclass(frozen=True)
class PieceModel:
    """``text`` and ``bounds`` hold the bytes of every piece, a space standing for the white-space marker.

    ``ranked`` tells that ``scores`` are merge ranks and not log probabilities.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    runs: bool
    ranked: bool = False

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(data, starts, ends, filled, lead)``: the runs that no piece goes beyond.

        Every text that isn't empty (``filled``) gets a space in front, at ``lead``.
        """
        filled = np.flatnonzero(np.diff(offsets) > 0)
        lead = offsets[:-1][filled]
        data = np.insert(data, lead, SPACE)
        lead = lead + np.arange(len(lead))
        begins = np.zeros(len(data), bool)
        if self.runs:
            space = data == SPACE
            begins[1:] = space[1:] & ~space[:-1]
        begins[lead] = True
        starts = np.flatnonzero(begins)
        return data, starts, np.append(starts[1:], len(data)), filled, lead

    @cached_property
    def _lists(self) -> tuple[list, list, list, list]:
        """Trie and scores as lists, which are faster to read one by one."""
        return self.base.tolist(), self.check.tolist(), self.value.tolist(), self.scores.tolist()

    def _segment_one(self, run: bytes) -> np.ndarray:
        """What :meth:`_segment` returns, for one run."""
        base, check, value, scores = self._lists
        lowest, n = float(self.scores.min()) - FALLBACK_COST, len(run)
        best, back, piece = [-np.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        for at in range(n):
            so_far, state, single = best[at], 0, False
            if so_far == -np.inf:
                continue
            first = run[at]
            alone = min(at + (1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4), n)
            for to in range(at, n):
                ahead = base[state] + run[to]
                if check[ahead] != state:
                    break
                state, number = ahead, value[ahead]
                if number >= 0:
                    single = single or to + 1 == alone
                    if so_far + scores[number] > best[to + 1]:
                        best[to + 1], back[to + 1], piece[to + 1] = so_far + scores[number], at, number
            if not single and so_far + lowest > best[alone]:
                best[alone], back[alone], piece[alone] = so_far + lowest, at, -1
        out = np.full(n, -1, np.int64)
        while n:
            at = back[n]
            if piece[n] < 0:
                out[at:n] = self.byte_ids[list(run[at:n])]
            else:
                out[at] = piece[n]
            n = at
        return out

    def _segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per byte of ``data``: the id of the piece that starts there, or -1.

        All runs advance together.  The few longest would leave the others behind, so they are segmented one by one.
        """
        order = np.argsort(-lengths, kind="stable")
        limit = max(int(lengths[order[FEW_RUNS]]) if len(order) > FEW_RUNS else 0, FEW_RUNS)
        alone = np.searchsorted(-lengths[order], -limit, side="left")
        out = self._segment_together(data, starts[order[alone:]], lengths[order[alone:]])
        for run in order[:alone]:
            here = slice(starts[run], starts[run] + lengths[run])
            out[here] = self._segment_one(data[here].tobytes())
        return out

    def _segment_together(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Segments runs in order of falling length, all at once."""
        best = np.full(len(data) + len(begin) + 1, -np.inf)  # before byte i of run r: at begin + r + i
        from_byte, piece = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int64)
        table = begin + np.argsort(np.argsort(begin))
        best[table] = 0.0
        width = np.ones(256, np.int64)
        width[0xC0:0xE0], width[0xE0:0xF0], width[0xF0:] = 2, 3, 4
        lowest = self.scores.min() - FALLBACK_COST

        def offer(rows, at, ahead, score, number):
            to = table[rows] + at + ahead
            better = score > best[to]
            to, rows = to[better], rows[better]
            best[to], from_byte[to], piece[to] = score[better], at, number[better] if np.ndim(number) else number

        for at in range(int(length[0]) if len(length) else 0):
            rows = np.arange(np.searchsorted(-length, -at, side="left"))
            rows = rows[best[table[rows] + at] > -np.inf]
            so_far, first = best[table[rows] + at], data[begin[rows] + at]
            alone = np.minimum(width[first], length[rows] - at)
            live, state, single = np.arange(len(rows)), np.zeros(len(rows), np.int32), np.zeros(len(rows), bool)
            ahead = 0
            while len(live):
                live_rows = rows[live]
                inside = length[live_rows] > at + ahead
                live, state = live[inside], state[inside]
                to = self.base[state] + data[begin[rows[live]] + at + ahead]
                known = self.check[to] == state
                live, state = live[known], to[known]
                ahead += 1
                number = self.value[state]
                hit = number >= 0
                found = live[hit]
                offer(rows[found], at, ahead, so_far[found] + self.scores[number[hit]], number[hit])
                single[found[alone[found] == ahead]] = True
            for ahead in range(1, 5):
                lone = np.flatnonzero(~single & (alone == ahead))
                if len(lone):
                    offer(rows[lone], at, ahead, so_far[lone] + lowest, -1)
        out = np.full(len(data), -1, np.int64)
        rows, at = np.arange(len(begin)), length.copy()
        while len(rows):
            back, number = from_byte[table[rows] + at], piece[table[rows] + at]
            out[begin[rows] + back] = number
            lone = number < 0
            bytes_at = _ragged(begin[rows[lone]] + back[lone], (at - back)[lone])
            out[bytes_at] = self.byte_ids[data[bytes_at]]
            rows, at = rows[back > 0], back[back > 0]
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text; none for an empty or null one."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in chunks(texts):
            data, starts, ends, filled, lead = self._split(data, offsets)
            _, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            own = _ragged(starts[one], (ends - starts)[one])
            length = (ends - starts)[one]
            chosen = self._segment(data[own], np.cumsum(length) - length, length)
            numbers = chosen[chosen >= 0].astype(np.int32)
            known = np.concatenate([[0], np.cumsum(chosen >= 0)])[np.append(0, np.cumsum(length))]
            many = np.diff(known)[which]
            ids.append(numbers[_ragged(known[:-1][which], many)])
            total = np.zeros(len(offsets) - 1, np.int64)
            if len(filled):
                total[filled] = np.add.reduceat(many, np.searchsorted(starts, lead))
            counts.append(total)
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    def decode(self, ids: pa.Array) -> list[str | None]:
        """The text of each list of ids, without the leading space; malformed byte pieces become U+FFFD."""
        out: list[str | None] = []
        for row in ids:
            number = np.asarray(row.values.to_numpy(zero_copy_only=False) if row.is_valid else [], dtype=np.int64)
            text = self.text[_ragged(self.bounds[number], self.bounds[number + 1] - self.bounds[number])].tobytes()
            out.append(text.removeprefix(b" ").decode("utf-8", "replace") if row.is_valid else None)
        return out


def load_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file on the driver (default: the 32,000-piece model in TOKENIZER_DIR).

    A text's own U+2581 is written as bytes, so it isn't taken for a space when decoded.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text, scores, known, byte_ids = [], np.zeros(len(model)), {}, np.zeros(256, np.int64)
    for i in range(len(model)):
        piece, scores[i] = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            text.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            text.append(b"")
        else:
            text.append(piece.replace(MARKER, " ").encode())
            known[text[-1]] = i
    runs = not any(b" " in piece.lstrip(b" ") for piece in known)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in text])])
    ranked = bool((scores == np.round(scores)).all())  # log probabilities aren't all whole numbers
    return PieceModel(*double_array(known), scores, byte_ids, np.frombuffer(b"".join(text), np.uint8), bounds, runs, ranked)


def learn_scores(docs: DataFrame, model: PieceModel, rounds: int = 4) -> PieceModel:
    """The model with each piece's log probability in the column text of all ``docs``.

    Expectation-maximisation with best segmentations: the first round counts the
    pieces of segmentations into as few pieces as possible, each later round those
    of the best ones under the scores so far.  A piece that is never used counts as
    half a use.  The texts are read once, into a table of their distinct runs.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    fs.ensure_checkpoint_dir(spark)
    usable = np.unique(model.value[model.value >= 0])
    frame = spark.sparkContext.broadcast(model)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                data, starts, ends, _, _ = frame.value._split(data, offsets)
                _, one, uses = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                length = (ends - starts)[one]
                own = data[_ragged(starts[one], length)]
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                runs = pa.Array.from_buffers(pa.string(), len(one), [None, pa.py_buffer(bounds), pa.py_buffer(own)])
                yield pa.RecordBatch.from_arrays([runs, pa.array(uses.astype(np.int64))], names=["run", "uses"])

    runs = docs.select("text").mapInArrow(split, "run string, uses long").groupBy("run").agg(F.sum("uses").alias("uses")).checkpoint()

    def counted(scores: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(scores)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scored, total = replace(frame.value, scores=shared.value), np.zeros(len(shared.value), np.int64)
            for batch in _gathered(batches):
                uses = batch.column("uses").to_numpy()
                for first, last, data, offsets in chunks(batch.column("run")):
                    chosen = scored._segment(data, offsets[:-1], np.diff(offsets))
                    found = chosen >= 0
                    np.add.at(total, chosen[found], np.repeat(uses[first:last], np.diff(offsets))[found])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

        total = np.zeros(len(scores), np.int64)
        for row in runs.mapInArrow(count, "piece long, uses long").groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
            total[row.piece] = row.uses
        shared.destroy()
        return total[usable]

    scores = np.zeros(len(model.scores))
    scores[usable] = -np.log(len(usable))
    for _ in range(rounds):
        uses = counted(scores) + 0.5
        scores = np.zeros(len(model.scores))
        scores[usable] = np.log(uses / uses.sum())
    return replace(model, scores=scores, ranked=False)


def scored_model(docs: DataFrame, path: str | None = None, scores: str | None = None) -> PieceModel:
    """The model of a file, with scores learned from ``docs`` if the file has none.

    ``scores`` names a folder for learned scores: the first run saves them there, and later
    ones load them whatever their documents are.
    """
    model, spark = load_model(path), docs.sparkSession
    if not model.ranked:
        return model
    if scores and fs.exists(spark, f"{scores}/_SUCCESS"):
        saved = sorted(tuple(r) for r in spark.read.parquet(scores).select("piece", "score").collect())
        if len(saved) != len(model.scores):
            raise ValueError(f"{scores} holds scores of another model")
        return replace(model, scores=np.array([s for _, s in saved]), ranked=False)
    learned = learn_scores(docs, model)
    if scores:
        rows = [(i, float(s)) for i, s in enumerate(learned.scores)]
        spark.createDataFrame(rows, "piece int, score double").coalesce(1).write.parquet(scores)
    return learned


def with_pieces(docs: DataFrame, model: PieceModel, out: str = "piece_ids", restored: str | None = None) -> DataFrame:
    """Add the piece ids of every whole text; a null or empty text has none.

    ``restored`` names a column that tells whether decoding gives the text back
    (the empty text for null).  Columns of these names are replaced.
    """
    use_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(out, restored or out)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last, _, _ in chunks(texts):
                part = batch.slice(first, last - first)
                own = texts.slice(first, last - first)
                ids = shared.value.encode(own)
                part = part.append_column(out, ids)
                if restored:
                    back = pa.array(shared.value.decode(ids), own.type)
                    part = part.append_column(restored, pc.equal(back, own.fill_null("")))
                yield part

    extra = [T.StructField(out, T.ArrayType(T.IntegerType()))]
    if restored:
        extra.append(T.StructField(restored, T.BooleanType()))
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *extra]))


def with_text(encoded: DataFrame, model: PieceModel, ids: str = "piece_ids", out: str = "text") -> DataFrame:
    """Add the text that the piece ids stand for; null ids give null."""
    use_text_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.decode(column), type=pa.string())

    return encoded.withColumn(out, decode(F.col(ids)))


def encoded_documents(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, scores: str | None = None
) -> DataFrame:
    """Encode every document and decode it again: its piece ids, their number, and whether the text came back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = scored_model(docs, model_path, scores)
    found = with_pieces(docs, model, restored="restored")
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
