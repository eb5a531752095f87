"""One large text file, written by many tasks.

Spark's writers make one file per task, so a single file would have to go through a single task.
On local and mounted folders a file can be written at several places at once instead.
Tasks first write compressed parts, whose text sizes give each part its place in the file,
and then all unpack their parts there.  No task handles more than its own part.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from sluice.sources import fs

BLOCK = 1 << 20


def writable_in_place(spark: SparkSession, path: str) -> bool:
    """True on local and mounted folders; other stores take a file from one writer only."""
    return fs.qualify(spark, path).startswith("file:")


def join_parts(spark: SparkSession, folder: str, target: str) -> None:
    """Write the text of all gzip part files in ``folder``, in order of their names, to the new file ``target``."""
    local: Callable[[str], str] = lambda path: "/" + path.removeprefix("file:").lstrip("/")
    parts = [local(full) for name, full in sorted(fs.list_files(spark, folder)) if name.startswith("part-")]
    joined, block = local(fs.qualify(spark, target)), BLOCK

    def size(part: str) -> int:
        import gzip

        with gzip.open(part) as text:
            return sum(len(data) for data in iter(lambda: text.read(block), b""))

    def place(part_at: tuple[str, int]) -> None:
        import gzip
        import os

        part, at = part_at
        # A repeated task writes the same bytes to the same place.
        with gzip.open(part) as text, os.fdopen(os.open(joined, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(at)
            for data in iter(lambda: text.read(block), b""):
                out.write(data)

    context, places, end = spark.sparkContext, [], 0
    for part, length in zip(parts, context.parallelize(parts, len(parts)).map(size).collect()):
        places.append((part, end))
        end += length
    context.parallelize(places, len(places)).foreach(place)


def publish(spark: SparkSession, file: str, folder: str, mode: str) -> None:
    """Move the complete ``file`` into ``folder`` under its own name, after clearing the folder if ``mode`` says so."""
    if mode != "append" or not fs.exists(spark, folder):
        # Spark's writer applies the save mode; without rows, a partitioned write makes no data file.
        empty = spark.createDataFrame([], "value string, part int").write.partitionBy("part").mode(mode)
        empty.options(**{"partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}).text(folder)
    if not fs.rename(spark, file, f"{folder}/{file.rpartition('/')[2]}"):
        raise OSError(f"could not publish {file} in {folder}")
    if not fs.exists(spark, f"{folder}/_SUCCESS"):
        fs.add_text(spark, folder, "_SUCCESS", "")


def new_name(suffix: str) -> str:
    return f"part-00000-{uuid.uuid4()}{suffix}"
