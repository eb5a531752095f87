"""Sources: turn a ``{name, path, format}`` entry into a DataFrame.

Any Spark file format can be named (case-insensitive).  A source may declare
a ``schema`` (DDL text or ``StructType``), which skips schema inference and
turns absent fields and type mismatches into nulls, and reader ``options``.

JSON Lines are the common input.  With a declared schema there is one row per
non-blank line: a missing key or a value of another type is null.  A line that
is not exactly one complete JSON object gives a row whose fields are all null,
with the raw text in ``_corrupt_record`` when the schema has that column.
(Spark's own reader would take the first object of a line and drop what
follows it.)  A source with reader options is left to Spark's reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CORRUPT_COLUMN = "_corrupt_record"

# The three policy fields read as text: a JSON string's content, a number's
# literal text, null for JSON null or a missing key.
POLICY_TEXT_FIELDS = ["policy_number", "driver_age", "plate_number"]
POLICY_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in POLICY_TEXT_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)
# The declared typed form: driver_age only takes a JSON integer that fits 64 bits.
POLICY_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("policy_number", T.StringType()),
        T.StructField("driver_age", T.LongType()),
        T.StructField("plate_number", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

FORMAT_READ_DEFAULTS = {
    # Keep null apart from "" and keep leading/trailing spaces.
    "csv": {
        "header": "true",
        "nullValue": "\\N",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # An absent element is null, an empty one "", and outer spaces belong to the text.
    "xml": {"rowTag": "record", "ignoreSurroundingSpaces": "false"},
}
# Reading back CSV written by this package: quoted values may hold line breaks.
# multiLine makes each file one split, which suits Spark's own bounded part files.
CSV_READ_BACK = {"multiLine": "true"}


class SourceError(ValueError):
    """A source entry that cannot be read."""


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def resolve_path(path: str, base_path: str | None) -> str:
    if base_path is None or "://" in path or path.startswith("/") or path.startswith("file:"):
        return path
    return f"{base_path.rstrip('/')}/{path}"


def read_source(spark: SparkSession, spec: dict, *, base_path: str | None = None) -> DataFrame:
    """Read one source entry ``{name, path, format[, schema][, options]}``.

    A path or pattern that matches nothing raises :class:`SourceError` instead
    of giving no rows.  Listing is left to Spark's file index.
    """
    from pyspark.errors import AnalysisException

    fmt = str(spec["format"]).lower()
    path = resolve_path(spec["path"], base_path)
    given = {k: str(v) for k, v in (spec.get("options") or {}).items()}
    opts = {**FORMAT_READ_DEFAULTS.get(fmt, {}), **given}
    schema = spec.get("schema")
    as_lines = fmt == "json" and schema is not None and not given
    reader = spark.read.format("text" if as_lines else fmt)
    if schema is not None and not as_lines:
        reader = reader.schema(schema)
    elif fmt == "csv":
        # without a schema or a word about headers, columns are _c0, _c1, ..
        opts = {**opts, "inferSchema": "true", "header": "false", **given}
    try:
        found = reader.options(**opts).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise SourceError(f"source {spec.get('name')!r}: nothing matches {path}") from exc
        raise
    return parse_lines(found, schema) if as_lines else found


def parse_lines(lines: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Rows of ``schema`` from raw text lines (column ``value``), batch or streaming; blank lines give no row."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = T.StructType([f for f in schema.fields if f.name != CORRUPT_COLUMN])
    parsed = lines.filter(~is_blank(F.col("value"))).withColumn("_object", parse_object(F.col("value"), fields))
    broken = F.when(F.col("_object").isNull(), F.col("value"))
    return parsed.select(*[(broken if f.name == CORRUPT_COLUMN else F.col("_object")[f.name]).alias(f.name) for f in schema.fields])


def read_policy_lines(spark: SparkSession, path: str, *, typed: bool = False) -> DataFrame:
    """Policy JSON Lines with a declared schema (no inference pass), and ``corrupt``: the line is no JSON object.

    With ``typed=True`` driver_age is a bigint, and null where the value isn't one.
    """
    schema = POLICY_TYPED_SCHEMA if typed else POLICY_TEXT_SCHEMA
    df = read_source(spark, {"name": path, "path": path, "format": "json", "schema": schema})
    return df.withColumn("corrupt", F.col(CORRUPT_COLUMN).isNotNull())


def parse_object(line: Column, schema: T.StructType | T.MapType) -> Column:
    """The fields of a line that is exactly one complete JSON object; null for any other line.

    Spark's parser stops at the end of the first value, so the line is read inside an
    object and inside an array of one: no text after the value fits both.
    """
    inside = F.from_json(
        F.concat(F.lit('{"v":'), line, F.lit("}")), T.StructType([T.StructField("v", schema)]), {"allowSingleQuotes": "false"}
    )["v"]
    return F.when(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, inside)


def is_json_object(line: Column) -> Column:
    """True when the line is exactly one complete JSON object, with nothing before or after it."""
    return parse_object(line, T.MapType(T.StringType(), T.StringType())).isNotNull()


def is_blank(line: Column) -> Column:
    """Empty or only white space (any Unicode white space counts for JSON too)."""
    return F.regexp_like(line, F.lit("(?U)^\\s*$")) | line.isNull()
