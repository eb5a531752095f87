"""Sinks: write a DataFrame to every path of a ``{input, name, paths, format, saveMode}`` entry.

* Format and save mode are case-insensitive.  Save modes are Spark's:
  ``overwrite``, ``append``, ``ignore``, ``error``/``errorifexists``/``default``.
  Anything else raises before a byte is written.
* Every listed path is written, in order.
* JSON output is JSON Lines; its part files are renamed to ``*.jsonl``.  Only
  file suffixes change, never folder names.
* Formats that need flat columns (CSV, text) get nested columns as JSON text.
* XML has one element per non-null value, so null and ``""`` stay apart.
  Characters that XML cannot hold (most control characters) become U+FFFD.
  A file has at most 100,000 records unless ``maxRecordsPerFile`` is given.
* Writes stay parallel.  With ``singleFile: true``, JSON Lines and text on local
  or mounted folders are written to their one file by many tasks
  (:mod:`sluice.sources.one_file`).  Other formats and stores, and sinks with
  ``options`` or ``partitionBy``, get a final exchange into a single task.
* ``partitionBy`` writes one folder per value; with ``overwrite`` only the
  partitions present in the data are replaced.
* Row counts are collected while writing (``observe``), without another job.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources import fs, one_file

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists", "default")
FILE_FORMATS = ("json", "parquet", "orc", "csv", "text")

FORMAT_WRITE_DEFAULTS = {
    # Nulls as \N, empty strings quoted, spaces kept: "" and null stay apart.
    "csv": {
        "header": "true",
        "nullValue": "\\N",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # One task reads a whole XML file, so none may grow with the data.
    "xml": {"rowTag": "record", "rootTag": "records", "maxRecordsPerFile": "100000"},
}
NOT_IN_XML = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


class SinkError(ValueError):
    """A sink entry that cannot or must not be written."""


@dataclass
class WriteResult:
    sink: str
    path: str
    rows: int
    skipped: bool = False


def normalize_mode(mode: str) -> str:
    m = str(mode).lower()
    if m not in SAVE_MODES:
        raise SinkError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return m


def xml_text(value: Column, dtype: T.DataType) -> Column:
    """The value with every character that XML cannot hold replaced, in nested text too."""
    if isinstance(dtype, T.StringType):
        return F.regexp_replace(value, NOT_IN_XML, "\ufffd")
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: xml_text(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[xml_text(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    return value


def flatten_for(fmt: str, df: DataFrame) -> DataFrame:
    """Make columns fit the format: JSON text for nested ones in flat formats, and clean text for XML."""
    if fmt == "xml":
        return df.select(*[xml_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    if fmt not in ("csv", "text"):
        return df
    nested = (T.ArrayType, T.StructType, T.MapType)
    cols = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def rename_json_parts(spark, folder: str, suffix: str = ".jsonl", skip: frozenset = frozenset()) -> int:
    """Rename ``part-*.json[.codec]`` files in ``folder`` to use ``suffix``.

    Files named in ``skip`` (those present before this write) are left alone.
    """
    renamed = 0
    for name, full in fs.list_files(spark, folder):
        if not name.startswith("part-") or full in skip:
            continue
        stem, dot, rest = name.partition(".json")
        if not dot or (rest and not rest.startswith(".")):
            continue
        new_name = stem + suffix + rest
        target = full[: len(full) - len(name)] + new_name
        if fs.rename(spark, full, target):
            renamed += 1
    return renamed


def write_frame(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str = "overwrite",
    *,
    options: dict | None = None,
    single_file: bool = False,
    partition_by: list[str] | None = None,
    jsonl_suffix: bool = True,
    sink_name: str = "",
) -> WriteResult:
    """Write ``df`` to one path and return the number of rows written."""
    spark = df.sparkSession
    fmt = str(fmt).lower()
    mode = normalize_mode(mode)
    if mode == "ignore" and fs.exists(spark, path):
        log.info("sink %s: %s exists, ignored", sink_name, path)
        return WriteResult(sink_name, path, 0, skipped=True)
    if single_file and fmt in ("json", "text") and not options and not partition_by and one_file.writable_in_place(spark, path):
        if mode in ("overwrite", "append") or not fs.exists(spark, path):  # else Spark's writer below refuses
            rows = _write_one_file(df, path.rstrip("/"), fmt, mode, jsonl_suffix)
            log.info("sink %s: wrote %d rows to one file in %s (%s, %s)", sink_name, rows, path, fmt, mode)
            return WriteResult(sink_name, path, rows)
    out = flatten_for(fmt, df)
    if single_file:
        out = out.repartition(1)
    obs = Observation(f"sink-{sink_name}-{uuid.uuid4().hex}")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode).format(fmt)
    opts = dict(FORMAT_WRITE_DEFAULTS.get(fmt, {}))
    if single_file:
        opts.pop("maxRecordsPerFile", None)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        opts.setdefault("partitionOverwriteMode", "dynamic")
    rename = fmt == "json" and jsonl_suffix
    before = frozenset(_all_files(spark, path)) if rename and mode == "append" else frozenset()
    writer.options(**opts).save(path)
    rows = int(obs.get.get("rows", 0))
    if rename:
        folders = [path]
        if partition_by:
            folders = _leaf_folders(spark, path)
        for folder in folders:
            try:
                rename_json_parts(spark, folder, skip=before)
            except Exception as exc:  # no JVM gateway (e.g. Spark Connect): keep .json
                log.warning("could not rename JSON parts in %s: %s", folder, exc)
                break
    log.info("sink %s: wrote %d rows to %s (%s, %s)", sink_name, rows, path, fmt, mode)
    return WriteResult(sink_name, path, rows)


def _write_one_file(df: DataFrame, path: str, fmt: str, mode: str, jsonl_suffix: bool) -> int:
    """Write ``df`` in parallel to one file in ``path``, by way of a folder beside it that is removed again."""
    spark = df.sparkSession
    parent, _, name = path.rpartition("/")
    staged = f"{parent}/_{name}-{uuid.uuid4().hex}" if parent else f"_{name}-{uuid.uuid4().hex}"
    suffix = ".txt" if fmt == "text" else ".jsonl" if jsonl_suffix else ".json"
    try:
        rows = write_frame(df, f"{staged}/parts", fmt, "error", options={"compression": "gzip"}, jsonl_suffix=False).rows
        file = f"{staged}/{one_file.new_name(suffix)}"
        one_file.join_parts(spark, f"{staged}/parts", file)
        one_file.publish(spark, file, path, mode)
    finally:
        fs.remove_own(spark, staged)
    return rows


def _all_files(spark, root: str) -> list[str]:
    if not fs.exists(spark, root):
        return []
    fsys, p = fs._fs_path(spark, root)
    out = []
    it = fsys.listFiles(p, True)
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def _leaf_folders(spark, root: str) -> list[str]:
    fsys, p = fs._fs_path(spark, root)
    out = []
    it = fsys.listFiles(p, True)
    seen = set()
    while it.hasNext():
        parent = str(it.next().getPath().getParent().toString())
        if parent not in seen:
            seen.add(parent)
            out.append(parent)
    return out


def overlaps(spark, sink_path: str, source_path: str) -> bool:
    """True if a sink path is, contains or lies inside a source path or the fixed part of a source pattern."""
    static = source_path
    if fs.has_glob(source_path):
        static = source_path[: min(source_path.find(ch) for ch in "*?[{" if ch in source_path)]
        static = static.rsplit("/", 1)[0] if not static.endswith("/") else static
    target, source = fs.qualify(spark, sink_path), fs.qualify(spark, static)
    return target == source or target.startswith(source + "/") or source.startswith(target + "/")


def check_not_a_source(spark, sink_path: str, source_paths: list[str], sink_name: str = "") -> None:
    """Refuse a sink path that is, contains or lies inside a source path.

    Overwriting a folder that a lazy plan still reads deletes the input first.
    """
    for src in source_paths:
        if overlaps(spark, sink_path, src):
            raise SinkError(f"sink {sink_name!r} path {sink_path} overlaps source path {src}")


def write_sink(df: DataFrame, spec: dict, *, base_path: str | None = None) -> list[WriteResult]:
    """Write one sink entry to each of its ``paths``, in order."""
    from sluice.sources.readers import resolve_path

    paths = spec.get("paths") or []
    if not paths:
        raise SinkError(f"sink {spec.get('name')!r} has no paths")
    results = []
    for p in paths:
        results.append(
            write_frame(
                df,
                resolve_path(p, base_path),
                spec["format"],
                spec.get("saveMode", "error"),
                options=spec.get("options"),
                single_file=bool(spec.get("singleFile", False)),
                partition_by=spec.get("partitionBy"),
                sink_name=spec.get("name", ""),
            )
        )
    return results
