"""Personal data on request: policies erased from every table, and an extract that names nobody."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timecols import utc_date
from sluice.operators.validate import split
from sluice.plans.shipped import SHIPPED_CHECKS
from sluice.sources import fs, snapshots
from sluice.sources.readers import load_table, parse_object
from sluice.sources.tableset import TableSet

NUMBERED = {"policy_master": "master_rows", "policy_submissions": "submission_rows", "quarantined_policies": "quarantine_rows"}
LINE_KEY = ["batch_id", "line_no"]
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SHARES = 16  # tasks that the rows of one policy number, or the lines with one word, are dealt over


def _upper(text: Column) -> Column:
    """``text`` with a-z, and no other letters, in upper case; ASCII texts need no look at single characters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.upper(text)).otherwise(F.translate(text, ascii_lowercase, ascii_uppercase))


def compared_number(number: Column) -> Column:
    """A policy number without outer white space and with a-z in upper case."""
    return _upper(F.trim(number, F.lit(WHITE_SPACE)))


def join_spread(rows: DataFrame, wanted: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with the much smaller ``wanted`` by ``column``, with every value's rows dealt over several tasks.

    One fleet policy may hold a tenth of a table, and one word may stand in every line.  Each
    share of the rows, those without a value too, meets its own copy of ``wanted``.
    """
    copies = wanted.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = rows.withColumn("_share", F.floor(F.rand(0) * SHARES).cast("int"))
    return dealt.join(copies, [column, "_share"], how).drop("_share")


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Z0-9]+"), F.lit(0)))


def sought_words(requests: DataFrame) -> DataFrame:
    """``(request, word)``: the word to look each policy number up by, among those in it.

    Rare words come first, by the power of ten of the numbers that share them, then long ones.  A year or a
    product code stands in many numbers and most lines, and would pair each of these lines with each number.
    """
    words = requests.select("request", F.explode(_words(F.col("request"))).alias("word"))
    shared = words.groupBy("word").agg(F.count("*").alias("requests"))
    rank = F.struct(F.floor(F.log10("requests")), -F.length("word"), "word")
    return join_spread(words, shared, "word").groupBy("request").agg(F.min_by("word", rank).alias("word"))


def words_like(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``words`` whose word has the length and the first character of some word in ``wanted``.

    However many words are wanted, they have few lengths and first characters, so these are broadcast.
    """
    form = {"_length": F.length("word"), "_initial": F.left("word", F.lit(1))}
    forms = wanted.select(*(c.alias(n) for n, c in form.items())).distinct()
    return words.withColumns(form).join(F.broadcast(forms), [*form], "left_semi").drop(*form)


def lines_that_name(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """``(batch_id, line_no, request)`` for every line that holds a requested policy number.

    Either it is the policy_number of the line's JSON object, or it stands anywhere in the
    line, in any case, with no letter or digit beside it.  Such a number has all its words in common with
    the line, so lines are looked up by one of its words and then searched.  A number without any
    A-Z or 0-9 is only looked for as the policy_number.
    """
    named = parse_object(F.col("line"), T.StructType([T.StructField("policy_number", T.StringType())]))["policy_number"]
    stated = join_spread(lines.select(*LINE_KEY, compared_number(named).alias("request")), requests, "request", "left_semi")
    wanted = sought_words(requests).checkpoint()
    words = lines.select(*LINE_KEY, F.explode(_words(_upper(F.col("line")))).alias("word"))
    near = join_spread(words_like(words, wanted), wanted, "word").select(*LINE_KEY, "request").distinct()
    quoted = F.concat(F.lit(r"(?<![A-Z0-9])\Q"), F.replace("request", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Z0-9])"))
    found = near.join(lines.dropDuplicates(LINE_KEY), LINE_KEY).filter(F.regexp_like(_upper(F.col("line")), quoted))
    return stated.unionByName(found.select(*LINE_KEY, "request")).distinct()


def policy_erasure(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Erase every policy that the master lists as inactive, and tell how many rows of each table that took.

    Writes the master, both feeds and the quarantine without the covered rows, and the
    returned counts as table ``erasures``, all made visible by one commit under
    ``state_dir``.  So a run that stopped can be repeated and counts everything again.  Later runs start
    from the tables under ``state_dir``.  The tables and versions read are left as they are: whoever
    owns that storage has to drop them to complete the erasure.
    """
    fs.ensure_checkpoint_dir(spark)
    state = TableSet(spark, state_dir or fs.fresh_folder(spark, "erasure"))

    def table(name: str) -> DataFrame:
        kept = state.read(name)
        return load_table(spark, tables_dir, name) if kept is None else kept

    inactive = table("policy_master").filter("not is_active")
    requests = inactive.select(compared_number(F.col("policy_number")).alias("request")).filter("request <> ''").distinct().checkpoint()
    change, proof = state.begin(), requests
    for name, column in NUMBERED.items():
        rows = table(name).withColumn("request", compared_number(F.col("policy_number")))
        covered = rows.groupBy("request").agg(F.count("*").alias(column))
        proof = proof.join(covered, "request", "left")
        change.replace(name, join_spread(rows, requests, "request", "left_anti").drop("request"))

    lines = table("policy_lines")
    named = lines_that_name(lines, requests).checkpoint()
    copies = lines.join(named.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi").groupBy(*LINE_KEY).agg(F.count("*").alias("copies"))
    proof = proof.join(named.join(copies, LINE_KEY).groupBy("request").agg(F.sum("copies").alias("line_rows")), "request", "left")
    change.replace("policy_lines", lines.join(named, LINE_KEY, "left_anti"))

    counts = ["master_rows", "submission_rows", "line_rows", "quarantine_rows"]
    proof = change.append("erasures", proof.select(F.col("request").alias("policy_number"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)))
    change.commit()
    return proof


def token(text: Column, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA256) of a text.  The secret travels inside the function, so no plan or log shows it."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.digest(secret, t.encode(), hashlib.sha256).hex(), na_action="ignore")

    return digest(text)


def rounded_down(value: Column, step: int) -> Column:
    """The multiple of ``step`` at or below a double; NaN and infinities stay."""
    nearest = F.rint(value / step)
    return (nearest - (nearest > value / step).cast("double")) * step


def pseudonymised_policy_extract(spark: SparkSession, tables_dir: str, secret: bytes | None = None, extract_root: str | None = None,
                                 fewest_policies: int = 5) -> DataFrame:
    """Accepted records with tokens for policy and plate, coarse values, and no rare combination of them.

    Records whose age, premium, make and month together occur with fewer than
    ``fewest_policies`` policies are withheld.  Tokens are stable for one ``secret``; without one given, a
    new one is drawn, and tokens can be matched within this extract only.  The extract at
    ``extract_root`` is replaced atomically.
    """
    accepted, _ = split(load_table(spark, tables_dir, "policy_submissions"), SHIPPED_CHECKS)
    coarse = {
        "age_from": F.col("driver_age") - F.pmod("driver_age", F.lit(10)),
        "premium_from": rounded_down(F.col("premium"), 500),
        "make": F.col("vehicle.make"),
        "event_month": F.trunc(utc_date("event_time"), "month"),
    }
    rows = accepted.select("submission_id", "policy_number", "plate_number", *(c.alias(n) for n, c in coarse.items())).dropDuplicates(["submission_id"])
    shared = rows.groupBy(*coarse).agg(F.count_distinct("policy_number").alias("policies")).filter(F.col("policies") >= fewest_policies)
    shared = shared.select(*(F.col(n).alias(f"shared_{n}") for n in coarse))
    same = [F.col(n).eqNullSafe(F.col(f"shared_{n}")) for n in coarse]
    secret = secret or secrets.token_bytes(32)
    extract = rows.join(shared, same, "left_semi").select(
        token(F.col("policy_number"), secret).alias("policy_token"), token(F.col("plate_number"), secret).alias("plate_token"), *coarse)
    return spark.read.parquet(snapshots.publish(extract, extract_root or fs.fresh_folder(spark, "policy_extract")))
