"""Check rows against rules and split them into accepted and rejected sets.

All functions are lazy and add only narrow operators (``Project`` and
``Filter``) to the plan: no shuffle, no Python UDF, no Spark job.

* :func:`annotate` adds ``validation_errors``: the failures of a row in check
  order, as ``array<struct<field, rule, message>>`` (empty when none).  Every
  check is evaluated; there is no short-circuit.
* :func:`split` returns the accepted rows (no error column) and the rejected
  rows (with the error list).  Each side filters on the rule conditions
  themselves, never on the size of a computed array, so the predicates reach
  the file scan and the accepted side never builds an error list.
* :func:`error_rows` gives one row per error with its 0-based position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.rules import ERRORS_TYPE, BoundCheck, Check, bind, error_struct

ERRORS_COLUMN = "validation_errors"


def _empty_errors() -> Column:
    return F.array().cast(ERRORS_TYPE)


def errors_column(bound: list[BoundCheck]) -> Column:
    """The ordered error list of a row as one expression."""
    if not bound:
        return _empty_errors()
    parts = [F.when(b.fails, F.array(error_struct(b))).otherwise(_empty_errors()) for b in bound]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def any_failure(bound: list[BoundCheck]) -> Column:
    """True when at least one check fails; never null."""
    if not bound:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [b.fails for b in bound])


def failure_flag(df: DataFrame, checks: list[Check], *, strict: bool = True) -> Column:
    return any_failure(bind(df, checks, strict=strict))


def failure_count(bound: list[BoundCheck]) -> Column:
    """Number of failed checks of a row, as an int."""
    if not bound:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [b.fails.cast("int") for b in bound])


def _without_errors(df: DataFrame) -> DataFrame:
    # An incoming error column (re-validating rejects) is replaced, never merged.
    return df.drop(ERRORS_COLUMN) if ERRORS_COLUMN in df.columns else df


def annotate(df: DataFrame, checks: list[Check], *, strict: bool = True) -> DataFrame:
    """Add ``validation_errors`` (replacing any existing one) to every row."""
    base = _without_errors(df)
    bound = bind(base, checks, strict=strict)
    return base.withColumn(ERRORS_COLUMN, errors_column(bound))


def split(df: DataFrame, checks: list[Check], *, strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return ``(accepted, rejected)``.

    Accepted rows keep their columns and have no error column.  Rejected rows
    keep their original values and get a non-empty ``validation_errors``.
    Together they are the input as a bag, and no row is on both sides.
    """
    base = _without_errors(df)
    bound = bind(base, checks, strict=strict)
    failing = any_failure(bound)
    accepted = base.filter(~failing)
    rejected = base.filter(failing).withColumn(ERRORS_COLUMN, errors_column(bound))
    return accepted, rejected


def with_outcome(
    df: DataFrame,
    checks: list[Check],
    *,
    strict: bool = True,
    outcome: str = "outcome",
    errors: str | None = ERRORS_COLUMN,
    count: str | None = None,
) -> DataFrame:
    """Tag every row with ``outcome`` ("accepted"/"rejected") in one pass.

    ``errors`` names the error-list column (null when accepted), ``count`` an
    optional column with the number of failed checks.
    """
    base = _without_errors(df)
    bound = bind(base, checks, strict=strict)
    failing = any_failure(bound)
    cols = {outcome: F.when(failing, F.lit("rejected")).otherwise(F.lit("accepted"))}
    if errors:
        cols[errors] = F.when(failing, errors_column(bound))
    if count:
        cols[count] = failure_count(bound)
    return base.withColumns(cols)


def error_rows(
    df: DataFrame,
    checks: list[Check],
    keep: list[str],
    *,
    strict: bool = True,
    pos: str = "pos",
) -> DataFrame:
    """One row per failed check: ``keep`` columns, ``pos`` and field/rule/message.

    Rows without errors are filtered out before the error list is built, so
    the filter can be pushed to the scan.
    """
    base = _without_errors(df)
    bound = bind(base, checks, strict=strict)
    failing = base.filter(any_failure(bound))
    exploded = failing.select(
        *[F.col(c) for c in keep],
        F.posexplode(errors_column(bound)).alias(pos, "_error"),
    )
    return exploded.select(*keep, pos, "_error.field", "_error.rule", "_error.message")
