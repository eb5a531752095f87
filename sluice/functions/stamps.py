"""The run's ingestion time and the field functions a flow document can name.

One run has one run time.  It is fixed once, formatted on the driver as
``yyyy-MM-dd HH:mm:ss`` in UTC and added as a literal, so every row of every
output of the run carries the same stamp whatever the session time zone and
however many actions the run takes.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def resolve_run_time(run_time: datetime | str | None = None) -> datetime:
    """The run time as an aware UTC datetime; ``None`` means now.

    Naive datetimes and ``yyyy-MM-dd HH:mm:ss`` strings are taken as UTC.
    """
    if run_time is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    if isinstance(run_time, str):
        run_time = datetime.fromisoformat(run_time)
    if run_time.tzinfo is None:
        return run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc)


def format_stamp(run_time: datetime | str | None) -> str:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, seconds truncated, no zone text."""
    return resolve_run_time(run_time).strftime(STAMP_FORMAT)


# Field functions: name -> builder(run_time) -> Column.  Names are case-sensitive.
FieldFunction = Callable[[datetime], Column]

FIELD_FUNCTIONS: dict[str, FieldFunction] = {
    "current_timestamp": lambda run_time: F.lit(format_stamp(run_time)),
}


def register_field_function(name: str, builder: FieldFunction) -> None:
    FIELD_FUNCTIONS[name] = builder
