"""File-system helpers over Hadoop's FileSystem, so they work on any store Spark reads.

Only metadata operations (exists, list, rename) run on the driver; data is
always read and written by Spark tasks.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from typing import Iterator

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_glob(path: str) -> bool:
    return any(ch in path for ch in "*?[{")


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """(name, full path) of the plain files directly in ``folder``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return iter(())
    return iter(
        (s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """The names of the folders directly in ``folder``."""
    fs, p = _fs_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def list_folder_values(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The integer values ``v`` of the ``key=v`` subfolders directly in ``folder``."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    prefix = f"{key}="
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs_path(spark, src)
    return bool(fs.rename(p, _jvm(spark).org.apache.hadoop.fs.Path(dst)))


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a temporary folder that the calling function has made itself under a new random name."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def set_modified(spark: SparkSession, path: str, seconds: int) -> None:
    """Set a file's modification time, on stores that keep one."""
    fs, p = _fs_path(spark, path)
    fs.setTimes(p, seconds * 1000, -1)


def publish_text(spark: SparkSession, folder: str, text: str) -> str:
    """Add a small text record (a pointer or a mark) to ``folder``; the newest one wins.

    Each record is a new file named ``<UTC time>-<random>``, so nothing is overwritten or deleted.
    """
    from datetime import datetime, timezone

    name = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return add_text(spark, folder, name, text)


def add_text(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Add the text file ``name`` to ``folder``; FileExistsError if it is there already.

    It is written under a temporary name and published by rename, so readers
    never see a part of it.
    """
    fsys, _ = _fs_path(spark, folder)
    jvm = _jvm(spark)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{uuid.uuid4().hex}.tmp")
    out = fsys.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if fsys.exists(target):
        raise FileExistsError(target.toString())
    if not fsys.rename(tmp, target):
        raise OSError(f"could not publish {target}")
    return str(target.toString())


def latest_text(spark: SparkSession, folder: str) -> str | None:
    """The newest record added by :func:`publish_text` to ``folder``, or None."""
    names = sorted(n for n, _ in list_files(spark, folder) if not n.startswith("."))
    return read_text(spark, f"{folder}/{names[-1]}") if names else None


def read_text(spark: SparkSession, path: str) -> str | None:
    fsys, p = _fs_path(spark, path)
    if not fsys.exists(p):
        return None
    jvm = _jvm(spark)
    stream = fsys.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme included), for comparing paths."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    On a cluster it must be set (to a store all executors see).  In local
    mode, when unset, a fresh temporary folder is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one job run."""
    return f"{scratch_root(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, under the scratch root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark) + "/checkpoints")
