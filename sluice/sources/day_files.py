"""Records kept as files per UTC day of arrival, and the merging of a day's small files into few large ones.

A day is one table of a :class:`~sluice.sources.tableset.TableSet`, named ``received_date=<day>``: its
commit record tells which folder holds the day.  Merged files go to new folders, and one
commit then points all merged days at them.  So a reader finds a day's old files or its new
ones, and a run that stops before the commit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.timecols import utc_date
from sluice.sources import fs
from sluice.sources.tableset import TableSet
from sluice.sources.writers import write_frame

DAY, PIECE = "received_date", "piece"
UTC_HOUR = "floor(unix_micros(received_at) / 3600000000)"


def _stored(state: TableSet, days: list[str] | None = None) -> DataFrame | None:
    """The rows of the given days, or of all; None without any."""
    names = [n for n in state.folders if n.startswith(f"{DAY}=")] if days is None else [f"{DAY}={d}" for d in days]
    folders = [f"{state.root}/{folder}" for name in names for folder in state.folders[name]]
    return state.spark.read.option("recursiveFileLookup", "true").parquet(*folders) if folders else None


def read_days(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame | None:
    """The records of the given days (``yyyy-MM-dd``), or of all days, as of the newest commit."""
    return _stored(TableSet(spark, root), days)


def add_days(rows: DataFrame, root: str, piece: str = UTC_HOUR) -> TableSet:
    """Add records to the days they arrived on, in one file per day and value of ``piece``."""
    state = TableSet(rows.sparkSession, root)
    return _write(state, rows.withColumns({DAY: utc_date("received_at"), PIECE: F.expr(piece)}), replace=False)


def _write(state: TableSet, rows: DataFrame, replace: bool) -> TableSet:
    change = state.begin()
    folder = f"days/{change.run}"
    write_frame(rows.repartition(DAY, PIECE), f"{state.root}/{folder}", "parquet", "error", partition_by=[DAY, PIECE], sink_name=folder)
    for name in fs.list_folders(state.spark, f"{state.root}/{folder}"):
        if name.startswith(f"{DAY}="):
            change.folders[name] = ([] if replace else change.folders.get(name, [])) + [f"{folder}/{name}"]
    return change.commit()


def _files(rows: DataFrame) -> DataFrame:
    """``(file, received_date, n)``: the records of each file."""
    files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
    return files.withColumn(DAY, F.regexp_extract("file", f"{DAY}=([0-9-]+)/", 1).cast("date"))


def merge_small_files(spark: SparkSession, root: str, most_rows: int = 1_000_000) -> DataFrame:
    """Rewrite each day into the fewest files of at most ``most_rows`` records; days already so stay as they are.

    Returns per day its records, read back afterwards, and its files before and after.  A record's new file follows from its place
    in the day (the records of earlier files and its own row number), so nothing is sorted, and
    no task holds more than the files it writes.  Replaced folders are left for their owner to remove once no reader uses them.
    """
    fs.ensure_checkpoint_dir(spark)
    state = TableSet(spark, root)
    rows = _stored(state)
    if rows is None:
        return spark.createDataFrame([], f"{DAY} date, rows long, files_before long, files_after long")
    files = _files(rows).checkpoint()
    days = files.groupBy(DAY).agg(F.count("*").alias("files_before"), F.sum("n").alias("total"), F.max("n").alias("largest"))
    loose = days.filter((F.col("files_before") > F.ceil(F.col("total") / most_rows)) | (F.col("largest") > most_rows))
    names = [str(r[0]) for r in loose.select(DAY).collect()]
    if names:
        earlier = Window.partitionBy(DAY).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        starts = files.select("file", DAY, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
        old = _stored(state, names)
        placed = old.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).join(starts, "file")
        piece = F.floor((F.col("start") + F.col("row")) / most_rows).cast("int")
        state = _write(state, placed.select(*old.columns, DAY, piece.alias(PIECE)), replace=True)
    after = _files(_stored(state)).groupBy(DAY).agg(F.sum("n").alias("rows"), F.count("*").alias("files_after"))
    return after.join(days.select(DAY, "files_before"), DAY).select(DAY, "rows", "files_before", "files_after")
