"""Plate normalisation: the key under which plate spellings count as one plate.

The key is the plate after Unicode NFKC normalisation (full-width and other
compatibility forms become plain letters and digits), keeping only letters
and decimal digits of any script, in upper case.  Case, spaces, dashes and
width do not matter; accents do ("Ä" stays distinct from "A").

Spark has no Unicode normalisation function, so this is a vectorised pandas
UDF.  Callers apply it to distinct spellings, not to every record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalize_plate(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    kept = "".join(ch for ch in folded if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd")
    return kept.upper()


@pandas_udf(T.StringType())
def _unicode_key(plates: pd.Series) -> pd.Series:
    return plates.map(normalize_plate)


def is_ascii(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"^\p{ASCII}*$"))


def ascii_key(text: Column) -> Column:
    """The key of a plate of ASCII characters, which needs no normalisation."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]", ""))


def with_plate_key(plates: DataFrame, column: str, out: str = "plate_key") -> DataFrame:
    """Add each plate's key; only plates with other than ASCII characters go to Python."""
    plain = plates.filter(F.col(column).isNull() | is_ascii(F.col(column))).withColumn(out, ascii_key(F.col(column)))
    return plain.unionByName(plates.filter(~is_ascii(F.col(column))).withColumn(out, _unicode_key(column)))
