"""Removal of passages that an earlier document already has, found with FM-indexes.

A passage is a run of ``window`` words.  Its anchor is the smallest hash among its
runs of GRAM words, so equal passages have equal anchors wherever they stand.
Only text around anchors that occur in several documents goes on: each anchor
belongs to one shard, which thus gets every copy of a passage.  The shard builds a
compressed FM-index (the Burrows-Wheeler transform of its texts in a wavelet
matrix) and streams the same texts through it: backward search yields all places
of each passage, and the smallest document id among them decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import chunks, mix, run_hashes, span_hashes, use_text_batches, word_spans
from sluice.sources import fs

GRAM = 10  # words in a symbol of the index; also in an anchor
SHARD_STRETCHES = 2000
HOT_ANCHOR = 3000  # places with the same anchor, beyond which its passages are dealt one by one
_PLACE = np.uint64((1 << 28) - 1)


def stretches(words: np.ndarray, of_text: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(text, first, last, anchor)``: runs of passage starts first..last (word numbers) that share an anchor."""
    grams = run_hashes(words, GRAM)
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    # hash and inverted place in one number: the minimum is the smallest hash, of equal ones the rightmost
    low = (grams & ~_PLACE) | (_PLACE - np.arange(len(grams), dtype=np.uint64))
    span, reach = window - GRAM + 1, 1
    while 2 * reach <= span:
        low, reach = np.minimum(low[: len(low) - reach], low[reach:]), 2 * reach
    low = np.minimum(low[: len(words) - window + 1], low[span - reach :][: len(words) - window + 1])
    place = (_PLACE - (low & _PLACE)).astype(np.int64)
    text = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + window <= of_text[text + 1])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    place, text = place[inside], text[inside]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    return text[new], inside[new], inside[np.append(new[1:], len(inside)) - 1], grams[place[new]]


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(one, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, int(len(one) - one.sum())))
            symbols = np.concatenate([symbols[~one], symbols[one]])
        found, first = np.unique(symbols, return_index=True)
        self.start = np.zeros(largest + 1, np.int64)
        self.start[found] = first

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        for bit, packed, counts, zeros in self.levels:
            word, rest = end >> 6, (end & 63).astype(np.uint64)
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            end = np.where(symbol >> bit & 1, zeros + ones, end - ones)
        return end - self.start[symbol]


class PassageIndex:
    """FM-index of word sequences whose symbols are runs of GRAM words.

    A sequence is written GRAM times, once from each of its first GRAM words on,
    so that a passage is a row of window / GRAM symbols wherever it begins.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        length = np.diff(bounds)
        owner = np.repeat(np.arange(len(length)), length)
        at = np.arange(len(words)) - bounds[owner]
        whole = np.flatnonzero(at + GRAM <= length[owner])
        _, names = np.unique(run_hashes(words, GRAM)[whole], return_inverse=True)
        self.name = np.zeros(len(words), np.int64)
        self.name[whole] = names + 1
        # the last GRAM places of a sequence, and one past each of them, end its GRAM copies
        ends = np.repeat(np.arange(len(length)), GRAM)
        place = np.concatenate([bounds[owner[whole]] + at[whole], bounds[1:][ends] - GRAM + 1 + np.tile(np.arange(GRAM), len(length))])
        owner = np.concatenate([owner[whole], ends])
        at = place - bounds[owner]
        symbols = np.concatenate([names + 1, np.zeros(len(ends), np.int64)])
        order = np.lexsort((at // GRAM, at % GRAM, owner))
        symbols, self.source = symbols[order], owner[order]
        stop = np.flatnonzero(symbols == 0)
        left = stop[np.searchsorted(stop, np.arange(len(symbols)))] - np.arange(len(symbols))
        rank, reach = symbols, 1
        while reach <= left.max(initial=0):
            after = np.where(left >= reach, np.append(rank[reach:], np.zeros(reach, np.int64)), 0)
            _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        before = np.append(0, symbols[:-1])[self.suffixes]
        largest = int(symbols.max(initial=0))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.transform = WaveletMatrix(before, largest)

    def places(self, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with the passage at each start, by backward search.

        The last symbol is laid over the passage's end, so any window of at least GRAM words works
        if it is a multiple of GRAM.
        """
        steps = range(window - GRAM, -1, -GRAM)
        last = self.name[starts + steps[0]]
        low, high = self.smaller[last], self.smaller[last + 1]
        for step in steps[1:]:
            symbol = self.name[starts + step]
            low, high = (self.smaller[symbol] + self.transform.rank(symbol, x) for x in (low, high))
        return low, high


def repeated_starts(words: np.ndarray, bounds: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """True at every word where a passage begins that also stands in a document with a smaller id."""
    index = PassageIndex(words, bounds)
    owner = np.repeat(np.arange(len(docs)), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + window <= bounds[1:][owner])
    low, high = index.places(starts, window)
    ranges, which = np.unique(low, return_inverse=True)
    until = np.zeros(len(ranges), np.int64)
    until[which] = high
    ids = np.append(docs[index.source[index.suffixes]], np.iinfo(np.int64).max)
    first = np.minimum.reduceat(ids, np.column_stack([ranges, until]).ravel())[::2]
    out = np.zeros(len(words), bool)
    out[starts] = first[which] < docs[owner[starts]]
    return out


def _search(window: int):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start"])
        sizes = shard["words"].map(len).to_numpy() // 8
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        found = repeated_starts(np.frombuffer(b"".join(shard["words"]), np.uint64), bounds, shard["doc_id"].to_numpy(), window)
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))  # no passage begins at a stretch's last word
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(bounds, first, side="right") - 1
        shift = shard["start"].to_numpy()[row] - bounds[row]
        return pd.DataFrame({"id": shard["doc_id"].to_numpy()[row], "first": first + shift, "last": last + shift + window - 1})

    return search


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end, of_text = word_spans(data, offsets)
    return span_hashes(data, begin, end), of_text


def repeated_spans(docs: DataFrame, window: int = 50, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """``(id, spans)``: per document with repeated passages, the word ranges first <= word < last they cover.

    Documents that repeat an earlier one word for word are settled first and have
    one span.  An anchor that occurs more than ``hot_anchor`` times would fill a
    shard alone; its passages are hashed and each finds its smallest document by aggregation.
    """
    if window % GRAM or window < 2 * GRAM:
        raise ValueError(f"window must be a multiple of {GRAM}, {2 * GRAM} at least")
    use_text_batches(docs.sparkSession)
    fs.ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null and text is not null")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                words, of_text = _words(data, offsets)
                text, _, _, anchor = stretches(words, of_text, window)
                place = (np.arange(len(words)) - np.repeat(of_text[:-1], np.diff(of_text))).astype(np.uint64)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(words ^ mix(place + np.uint64(salt))))])[of_text] for salt in (1, 1 << 40)]
                key = np.column_stack([np.diff(s) for s in sums])
                cuts = np.searchsorted(text, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, last - first),
                        pa.array(np.diff(of_text)),
                        pa.array([k.tobytes() for k in key], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(anchor.view(np.int64))),
                    ],
                    names=["id", "n", "whole", "anchors"],
                )

    marked = docs.mapInArrow(mark, "id long, n long, whole binary, anchors array<long>").filter(F.col("n") >= window).checkpoint()
    firsts = marked.groupBy("whole").agg(F.min("id").alias("id"))
    copies = marked.join(firsts.withColumnRenamed("id", "first_id"), "whole").filter("id > first_id")
    copies = copies.select("id", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n").alias("last"))).alias("spans"))
    anchors = marked.join(firsts, ["whole", "id"], "left_semi").select("id", F.explode("anchors").alias("anchor"))
    common = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("many")).filter("a < b")
    common = common.withColumn("hot", F.col("many") > hot_anchor).select("anchor", "hot", "many").checkpoint()
    total = {r.hot: r.n for r in common.groupBy("hot").agg(F.sum("many").alias("n")).collect()}
    shards = -(-total.get(False, 0) // SHARD_STRETCHES) or 1
    wanted = anchors.join(common.drop("many"), "anchor").groupBy("id", "hot").agg(F.collect_set("anchor").alias("anchors")).checkpoint()

    def chosen(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """``(words, ids, start, first, last, anchor)``: the stretches of the batch whose anchor its row names."""
        ids, wanted_here = batch.column("id").to_numpy(), batch.column("anchors")
        for begin, end, data, offsets in chunks(batch.column("text")):
            words, of_text = _words(data, offsets)
            text, first, last, anchor = stretches(words, of_text, window)
            here = wanted_here.slice(begin, end - begin)
            known = mix(here.flatten().to_numpy().view(np.uint64) ^ mix(here.value_parent_indices().to_numpy().astype(np.uint64)))
            kept = np.isin(mix(anchor ^ mix(text.astype(np.uint64))), known)
            text, first, last, anchor = (x[kept] for x in (text, first, last, anchor))
            yield words, ids[begin + text], first - of_text[text], first, last, anchor

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ids, start, first, last, anchor in chosen(batch):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((anchor % np.uint64(shards)).astype(np.int64)),
                        pa.array(ids),
                        pa.array(start),
                        pa.array([words[a : b + window].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
                    ],
                    names=["shard", "doc_id", "start", "words"],
                )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document and different passage, with the places where it begins."""
        for batch in batches:
            for words, ids, start, first, last, _ in chosen(batch):
                if not len(ids):
                    continue
                many = last - first + 1
                inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                passage, ids, start = run_hashes(words, window)[np.repeat(first, many) + inside], np.repeat(ids, many), np.repeat(start, many) + inside
                order = np.lexsort((start, passage, ids))
                passage, ids, start = passage[order], ids[order], start[order]
                new = np.flatnonzero(np.append(True, (passage[1:] != passage[:-1]) | (ids[1:] != ids[:-1])))
                starts = pa.ListArray.from_arrays(pa.array(np.append(new, len(ids)).astype(np.int32)), pa.array(start))
                yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(passage[new].view(np.int64)), starts], names=["id", "passage", "starts"])

    texts = lambda hot: docs.join(wanted.filter(F.col("hot") == hot), "id").select("id", "text", "anchors")
    stretched = texts(False).mapInArrow(cut, "shard long, doc_id long, start long, words binary")
    found = stretched.groupBy("shard").applyInPandas(_search(window), "id long, first long, last long")
    found = found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    if total.get(True):
        passages = texts(True).mapInArrow(single, "id long, passage long, starts array<long>")
        smallest = passages.groupBy("passage").agg(F.min("id").alias("smallest"))
        again = passages.join(smallest, "passage").filter("id > smallest")
        spans = F.transform("starts", lambda x: F.struct(x.alias("first"), (x + window).alias("last")))
        found = found.unionByName(again.select("id", spans.alias("spans")))
        found = found.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return found.unionByName(copies.dropDuplicates(["id"]))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out, counts, gone = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last, data, offsets in chunks(texts):
        begin, _, of_text = word_spans(data, offsets)
        here = spans.slice(first, last - first)
        row, ranges = here.value_parent_indices().to_numpy(), here.flatten()
        edge = np.zeros(len(begin) + 1, np.int64)
        np.add.at(edge, of_text[row] + ranges.field("first").to_numpy(), 1)
        np.add.at(edge, of_text[row] + ranges.field("last").to_numpy(), -1)
        removed = np.cumsum(edge)[:-1] > 0
        # a removed word goes with the space behind it
        text = np.repeat(np.arange(last - first), np.diff(of_text))
        until = np.minimum(np.append(begin[1:], len(data)), offsets[1:][text])
        cut = np.zeros(len(data) + 1, np.int64)
        np.add.at(cut, begin[removed], 1)
        np.add.at(cut, until[removed], -1)
        kept = np.cumsum(cut)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[offsets]
        rest = data[kept].tobytes()
        out += [rest[a:b].decode() for a, b in zip(left, left[1:])]
        counts.append(np.diff(of_text))
        gone.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[of_text]))
    text = pa.array(out, pa.string())
    return pa.StructArray.from_arrays([text, pa.array(np.concatenate(counts)), pa.array(np.concatenate(gone))], names=["text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """All rows with repeated passages taken out of text, plus n_words (before) and n_removed.

    A word goes if it lies in a run of ``window`` words of its text that also stands
    in a document with a smaller doc_id.  What is removed from that other document
    doesn't matter, and repeats within one text stay.  Words are runs of characters
    other than ASCII white space, compared exactly.  A null text stays null with 0
    words; a null doc_id neither loses nor takes anything.  doc_id (a whole number)
    names a row; rows that repeat an id must repeat its text.
    """
    spans = repeated_spans(docs, window).select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    none = F.array().cast("array<struct<first: bigint, last: bigint>>")
    rows = docs.join(spans, F.col("doc_id") == F.col("__id"), "left")
    without = F.arrow_udf(_without, "text string, n_words long, n_removed long")
    rows = rows.withColumn("__left", without(F.col("text"), F.coalesce("__spans", none)))
    kept = [F.when(F.col("text").isNotNull(), F.col("__left.text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return rows.select(*kept, F.col("__left.n_words").alias("n_words"), F.col("__left.n_removed").alias("n_removed"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the 50-word passages that an earlier one has; report counts and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))
