"""Vectorised work on the UTF-8 bytes of many texts at once, inside tasks.

The functions take NumPy arrays over all bytes (or words) of a batch, with
``offsets`` telling where each text begins; the last offset is the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 300_000  # small enough for the arrays over it to stay in the processor's cache
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = 0x9E3779B97F4A7C13
_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def use_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python ``rows`` at a time, unless the session has its own setting; they are long rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(rows))


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, data, offsets)`` for runs of texts of about CHUNK_BYTES; null is empty.

    A text is never cut; a longer one makes a chunk of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of non-space bytes, and the number of the first word of each text."""
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1] | edge[1:-1]
    end[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        steps = np.full((2, max(n, CHUNK_BYTES + 1)), 1, dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)
        _powers[:] = [np.multiply.accumulate(s) for s in steps]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Element i: a hash of words i .. i+length-1 in order (for every i that has them all)."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    done, covered, power, reach, factor = None, 0, words, 1, _MULTIPLIER
    with np.errstate(over="ignore"):
        while covered < length:
            if length & reach:
                if done is None:
                    done = power
                else:
                    n = min(len(done), len(power) - covered)
                    done = done[:n] + power[covered : covered + n] * np.uint64(pow(_MULTIPLIER, covered, 2**64))
                covered += reach
            if covered < length:
                power = power[: len(power) - reach] + power[reach:] * np.uint64(factor)
                factor, reach = factor * factor % 2**64, 2 * reach
    return mix(done[: len(words) - length + 1])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; other bytes stay."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text; 0 for an empty one."""
    sums = np.zeros(len(values) + 1, dtype=np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
