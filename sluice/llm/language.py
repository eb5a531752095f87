"""Language identification with bit-sliced Bloom filters of n-grams.

Every language has a Bloom filter of its frequent 4-byte n-grams.  The filters
lie side by side: slot ``s`` holds one bit per language, so that ANDing an
n-gram's slots returns at once all languages that contain it.  A text's bits are
counted per language, the hits expected from false positives are taken off, and
the language with the most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textbytes import chunks, sums_by_text, use_text_batches

UNKNOWN = "und"
SLOTS_BITS = 20
_HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:97] = 32
_LETTERS[123:128] = 32


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, grams, offsets)``: the 4-byte n-grams of lower-cased texts, with a space at both ends.

    ASCII characters other than letters count as spaces; n-grams with two spaces in a row are 0.
    """
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    for first, last, _, _ in chunks(texts):
        part = pc.utf8_lower(texts.slice(first, last - first).cast(pa.large_string()).fill_null(""))
        part = pc.binary_join_element_wise(nothing, part, nothing, space)
        for begin, end, data, offsets in chunks(part):
            b = np.zeros(len(data) + 3, dtype=np.uint32)
            b[:-3] = _LETTERS[data]
            blank = b == 32
            grams = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
            grams[(blank[:-3] & blank[1:-2]) | (blank[1:-2] & blank[2:-1]) | (blank[2:-1] & blank[3:])] = 0
            for back in range(1, 4):  # n-grams that run into the next text
                at = offsets[1:] - back
                grams[at[at >= 0]] = 0
            yield first + begin, first + end, grams, offsets


def _slots(grams: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return ((grams ^ (grams >> 15)) * _HASHES[:, None]) >> np.uint32(32 - SLOTS_BITS)


@dataclass(frozen=True)
class LanguageFilters:
    """``bits``: one row of slots per 64 languages; ``fill``: each language's false-positive rate."""

    languages: list[str]
    bits: np.ndarray
    fill: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: number of the language, and the share of its n-grams that the language holds."""
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for first, last, grams, offsets in _grams(texts):
            used = grams != 0
            places = np.concatenate([[0], np.cumsum(used)])[offsets]
            slots = _slots(grams[used])
            total = np.maximum(np.diff(places), 1)
            hits = np.empty((len(self.languages), last - first))
            for i, fill in enumerate(self.fill):
                if i % 64 == 0:
                    row = self.bits[i // 64]
                    masks = row[slots[0]] & row[slots[1]] & row[slots[2]]
                found = sums_by_text(((masks >> np.uint64(i % 64)) & np.uint64(1)).astype(np.uint8), places)
                hits[i] = np.maximum(found - total * fill, 0) / (1 - fill)
            best[first:last] = hits.argmax(axis=0)
            score[first:last] = np.minimum(hits.max(axis=0) / total, 1)
        return best, score


def learn_filters(docs: DataFrame, per_language: int = 4000, least_rate: float = 1e-5, least_share: float = 0.1) -> LanguageFilters:
    """Learn the filters from the columns text and lang; rows with a null in either teach nothing.

    About ``per_language`` texts of each language are read, chosen by a hash of
    the text.  A language's filter holds the n-grams that make up at least
    ``least_rate`` of its own (100,000 n-grams at most, whatever the input) and
    are at least ``least_share`` as frequent in it as in any other language.
    Languages are ordered by their number of texts, which decides ties.
    """
    use_text_batches(docs.sparkSession)
    docs = docs.select("text", "lang").filter("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageFilters([UNKNOWN], np.zeros((1, 1 << SLOTS_BITS), np.uint64), np.zeros(1))
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    sample = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)
    number = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([number[x] for x in batch.column("lang").to_pylist()], dtype=np.uint64)
            for first, last, grams, offsets in _grams(batch.column("text")):
                tagged = np.repeat(langs[first:last], np.diff(offsets)) << np.uint64(32) | grams.astype(np.uint64)
                values, times = np.unique(tagged[grams != 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((values >> np.uint64(32)).astype(np.int32)), pa.array((values & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(times)],
                    names=["lang_no", "gram", "times"],
                )

    found = sample.mapInArrow(count, "lang_no int, gram long, times long").groupBy("lang_no", "gram").agg(F.sum("times").alias("times"))
    fs_totals = {r.lang_no: r.n for r in found.groupBy("lang_no").agg(F.sum("times").alias("n")).collect()}
    totals = F.create_map(*[F.lit(x) for k, n in fs_totals.items() for x in (k, float(n))]) if fs_totals else F.lit(None)
    bits = np.zeros((-(-len(languages) // 64), 1 << SLOTS_BITS), dtype=np.uint64)
    if fs_totals:
        frequent = found.withColumn("rate", F.col("times") / totals[F.col("lang_no")]).filter(F.col("rate") >= least_rate).toPandas()
        top = frequent.groupby("gram")["rate"].transform("max")
        for i, part in frequent[frequent["rate"] >= least_share * top].groupby("lang_no"):
            slots = _slots(part["gram"].to_numpy().astype(np.uint32)).ravel()
            bits[i // 64, slots] |= np.uint64(1 << (i % 64))
    fill = np.array([((bits[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** len(_HASHES) for i in range(len(languages))])
    return LanguageFilters(languages, bits, fill)


def with_language(docs: DataFrame, filters: LanguageFilters, pred: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row, judged by the whole text.

    A text that is null or has no letter is ``und`` with score 0.  Only the text is looked at.
    """
    use_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf(f"{pred} string, {score} double")
    def judge(texts: pa.Array) -> pa.Array:
        best, share = shared.value.predict(texts)
        letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        names = pa.array([*shared.value.languages, UNKNOWN]).take(pa.array(np.where(letters, best, len(shared.value.languages))))
        return pa.StructArray.from_arrays([names, pa.array(np.where(letters, share, 0.0))], names=[pred, score])

    out = docs.withColumn("__language", judge(F.col("text")))
    return out.withColumns({pred: F.col("__language")[pred], score: F.col("__language")[score]}).drop("__language")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents kept aside: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one document in four is kept out of learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aside = held_out(F.col("doc_id"), 4, 2)
    out = with_language(docs.select("doc_id", "text"), learn_filters(docs.filter(~aside)))
    return out.select("doc_id", aside.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
