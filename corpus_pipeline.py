"""From raw documents to training tokens: the stages of the corpus, in order.

Every stage takes (spark, docs, tables_dir) and returns a table that is written
as Parquet and read again as the next stage's documents, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.jaccard import similar_documents
from sluice.llm.language import UNKNOWN, learn_filters, with_language
from sluice.llm.mixing import mixed_documents
from sluice.llm.passages import without_repeats
from sluice.llm.pieces import scored_model, with_pieces
from sluice.sources import fs

LEAST_LANGUAGE_SHARE = 0.25  # of a text's n-grams, in the language it is taken for


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters or in no known language; fill in missing languages."""
    judged = with_language(docs, learn_filters(docs), "__lang", "__share")
    kept = judged.filter((F.col("__lang") != UNKNOWN) & (F.col("__share") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "__lang")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts connected by a similarity of 0.8 or more over five-word n-grams, keep the one with the smallest id.

    Rows without an id are no one's copy and stay.  Of rows that share id and text one stays;
    rows that share an id but not the text stay or go together.
    """
    groups = similar_documents(docs.filter("doc_id is not null"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col("__id"), "left_semi").unionByName(docs.filter("doc_id is null"))
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out 50-word passages that an earlier document has; drop documents of which nothing is left.

    Texts that were empty before stay.  Rows without an id stay whole, and rows that share an id must share the text.
    """
    rest = without_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents without words or without an id are left out.
    """
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into piece ids; the columns are doc_id, lang, source, piece_ids and n_pieces.

    A null text has no pieces.  Every row is encoded, repeated ones too.
    """
    found = with_pieces(docs.select("doc_id", "lang", "source", "text"), scored_model(docs))
    return found.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mixing", mixed_to_weights),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go under spark.checkpoint.dir."""
    folder = fs.fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
