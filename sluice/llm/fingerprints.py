"""Document fingerprints by winnowing.

A text is cut into words, every run of ``k`` words is hashed, and from every
window of ``window`` consecutive hashes the smallest is kept (the rightmost of
equal ones) with its position.  Two texts that share a run of
``k + window - 1`` words therefore always share a kept hash.

Everything is built from Spark SQL array functions.  Window minima and run
hashes are formed by doubling: a span of 8 joins two spans of 4, and so on, so
the work per word grows with log(window), not with the window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 27  # up to 134 million words in a text
HASH_BITS = 63 - POSITION_BITS


def _with_spans(df: DataFrame, values: str, length: int, join: Callable[[Column, Column], Column], out: str) -> DataFrame:
    """Add array ``out``: element i is ``join`` over ``values`` i .. i+length-1, or over all values if there are fewer.

    Every step is a column of its own, so that it is computed once.
    """
    shifted = lambda name, by: F.slice(name, F.lit(by + 1), F.lit(1 << 30))
    done, covered, power, reach, made = None, 0, values, 1, []
    while covered < length:
        if length & reach:
            step = F.col(power) if done is None else F.zip_with(done, shifted(power, covered), join)
            covered += reach
            done = f"__{out}_{covered}"
            df = df.withColumn(done, step)
            made.append(done)
        if covered < length:
            wider = f"__{out}_of_{2 * reach}"
            df = df.withColumn(wider, F.zip_with(power, shifted(power, reach), join))
            made.append(wider)
            power, reach = wider, 2 * reach
    n = F.size(values)
    return df.withColumn(out, F.slice(done, F.lit(1), F.greatest(n - (length - 1), F.least(n, F.lit(1))))).drop(*made)


def with_fingerprint(
    df: DataFrame, text: str = "text", out: str = "fingerprint", k: int = 5, window: int = 8
) -> DataFrame:
    """Add ``out``: array<struct<position int, hash bigint>>, the kept hashes in text order.

    Words are lower-cased runs without white space; runs of more than 12
    characters count as several words, so that text without spaces is covered
    too.  A text of fewer than ``k`` words is hashed as a whole.  A null or
    blank text gets an empty fingerprint.  Other columns stay as they are.
    """
    names = [f"__{out}_{x}" for x in ("words", "hashes", "runs", "packed", "minima")]
    words, hashes, runs, packed, minima = names
    last = F.lit((1 << POSITION_BITS) - 1).cast("long")
    # hash and inverted position in one number: the smallest is the smallest hash, of equal ones the rightmost
    pack = lambda x, i: F.shiftleft(x.bitwiseAND(F.lit((1 << HASH_BITS) - 1)), POSITION_BITS).bitwiseOR(last - i)
    df = df.withColumn(words, F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\S{1,12})"), F.lit(1)))
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    df = _with_spans(df, hashes, k, lambda a, b: F.xxhash64(a, b), runs)
    df = _with_spans(df.withColumn(packed, F.transform(runs, pack)), packed, window, lambda a, b: F.least(a, b), minima)
    kept = F.transform(
        F.array_distinct(minima),
        lambda x: F.struct((last - x.bitwiseAND(last)).cast("int").alias("position"), F.shiftright(x, POSITION_BITS).alias("hash")),
    )
    return df.withColumn(out, kept).drop(*names)


def as_text(hashes: Column) -> Column:
    """Kept hashes as one string of fixed-width hexadecimal numbers."""
    width = HASH_BITS // 4
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), width, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Of two arrays of kept hashes, each without repeats: the shared ones over all, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))
