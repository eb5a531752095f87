"""Per-field validation rules as Spark boolean expressions.

A rule is named by a token ``name`` or ``name:param``.  The text before the
first colon selects the rule and the whole token is what an error reports.
Every rule builds a *failure* condition: a ``Column`` that is true when the
value breaks the rule.  Conditions are plain Catalyst expressions, so they
stay inside whole-stage code generation and simple ones (null and equality
tests) are pushed down to Parquet and ORC scans.

Built-in rules:

``notNull``      fails on null.
``notEmpty``     fails on null; on ``""`` for strings (no trimming, so ``" "``
                 and ``"null"`` pass); on zero length for arrays, maps and
                 binary.  Other scalars (numbers, booleans, dates) fail only
                 on null, which is what comparing their text with ``""``
                 would give.
``min:p``        fails when the value is below ``p``; text is read as a number,
                 and text that is no number passes, here and in ``max``.
``max:p``        fails when the value is above ``p`` (NaN is above every number).
``maxLength:n``  fails when the text is longer than ``n`` characters.
``pattern:r``    fails when the text does not wholly match Java regex ``r``.
``inSet:a|b``    fails when the value is not exactly one of the listed items.

For the parameterised rules a null value passes: their condition is unknown
and is turned into "no error", so a row is never lost from both sides of a
split.  Further rules can be added with :func:`register_rule`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

ERROR_TYPE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
ERRORS_TYPE = T.ArrayType(ERROR_TYPE, containsNull=False)


class RuleError(ValueError):
    """A rule token or field that cannot be turned into a check."""


@dataclass(frozen=True)
class Check:
    """One rule token applied to one field, as written in a flow document."""

    field: str
    token: str

    @property
    def rule_name(self) -> str:
        return self.token.split(":", 1)[0]

    @property
    def param(self) -> str | None:
        parts = self.token.split(":", 1)
        return parts[1] if len(parts) == 2 else None


# A rule builder takes (value column, its Spark type, parameter, field text)
# and returns (failure condition, error message).
RuleBuilder = Callable[[Column, T.DataType, "str | None", str], "tuple[Column, str]"]

_RULES: dict[str, RuleBuilder] = {}
# Rules whose condition can be null and must be read as "no error".
_NULLABLE_CONDITION: set[str] = set()


def register_rule(name: str, builder: RuleBuilder, *, null_passes: bool = True) -> None:
    """Register a rule under ``name`` (case-sensitive).

    ``builder(value, dtype, param, field)`` returns the failure condition and
    the message.  With ``null_passes`` the condition is wrapped so that an
    unknown (null) result adds no error.
    """
    _RULES[name] = builder
    if null_passes:
        _NULLABLE_CONDITION.add(name)
    else:
        _NULLABLE_CONDITION.discard(name)


def known_rules() -> list[str]:
    return sorted(_RULES)


def _is_collection(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ArrayType, T.MapType))


def _not_null(value: Column, dtype: T.DataType, param: str | None, field: str):
    return value.isNull(), f"{field} is null"


def _not_empty(value: Column, dtype: T.DataType, param: str | None, field: str):
    if isinstance(dtype, T.StringType):
        cond = value.isNull() | (value == F.lit(""))
    elif _is_collection(dtype):
        cond = value.isNull() | (F.size(value) == 0)
    elif isinstance(dtype, T.BinaryType):
        cond = value.isNull() | (F.length(value) == 0)
    else:
        cond = value.isNull()
    return cond, f"{field} is empty"


def _numeric_param(param: str | None, token: str) -> Column:
    if param is None or param.strip() == "":
        raise RuleError(f"rule {token!r} needs a numeric parameter")
    try:
        number = float(param)
    except ValueError as exc:
        raise RuleError(f"rule {token!r} needs a numeric parameter") from exc
    return F.lit(int(number)) if number.is_integer() and "." not in param and "e" not in param.lower() else F.lit(number)


def _number(value: Column, dtype: T.DataType) -> Column:
    """Text is compared as a number; text that is no number is unknown and passes."""
    return value.try_cast("double") if isinstance(dtype, T.StringType) else value


def _min(value: Column, dtype: T.DataType, param: str | None, field: str):
    return _number(value, dtype) < _numeric_param(param, f"min:{param}"), f"{field} is below {param}"


def _max(value: Column, dtype: T.DataType, param: str | None, field: str):
    return _number(value, dtype) > _numeric_param(param, f"max:{param}"), f"{field} is above {param}"


def _max_length(value: Column, dtype: T.DataType, param: str | None, field: str):
    try:
        limit = int(param or "")
    except ValueError as exc:
        raise RuleError(f"rule maxLength:{param} needs an integer parameter") from exc
    return F.char_length(value.cast("string")) > F.lit(limit), f"{field} is longer than {limit} characters"


def _pattern(value: Column, dtype: T.DataType, param: str | None, field: str):
    if param is None:
        raise RuleError("rule pattern needs a regular expression")
    # Anchored so the whole value must match; \z also refuses a trailing newline.
    anchored = "^(?:" + param + ")\\z"
    return ~value.cast("string").rlike(anchored), f"{field} does not match {param}"


def _in_set(value: Column, dtype: T.DataType, param: str | None, field: str):
    items = (param or "").split("|")
    return ~value.cast("string").isin(items), f"{field} is not one of {param}"


register_rule("notNull", _not_null, null_passes=False)
register_rule("notEmpty", _not_empty, null_passes=False)
register_rule("min", _min)
register_rule("max", _max)
register_rule("maxLength", _max_length)
register_rule("pattern", _pattern)
register_rule("inSet", _in_set)


def checks_from_spec(validations: list[dict]) -> list[Check]:
    """Flatten ``[{field, validations: [token, ...]}, ...]`` into checks.

    Order is declaration order.  A repeated ``(field, token)`` pair is kept
    once, at its first position, because it can only ever report the same
    error twice.
    """
    seen: set[tuple[str, str]] = set()
    out: list[Check] = []
    for entry in validations:
        field = entry["field"]
        for token in entry["validations"]:
            key = (field, token)
            if key not in seen:
                seen.add(key)
                out.append(Check(field, token))
    return out


def unique_checks(checks: list[Check]) -> list[Check]:
    seen: set[tuple[str, str]] = set()
    out: list[Check] = []
    for c in checks:
        if (c.field, c.token) not in seen:
            seen.add((c.field, c.token))
            out.append(c)
    return out


def field_type(df: DataFrame, field: str) -> T.DataType:
    """Spark type of ``field`` (``a.b`` reaches into struct ``a``); analysis only, no job."""
    try:
        return df.select(F.col(field)).schema.fields[0].dataType
    except Exception as exc:  # AnalysisException: unknown column
        raise RuleError(f"field {field!r} is not a column of the input") from exc


@dataclass(frozen=True)
class BoundCheck:
    """A check resolved against a schema: its failure condition and error text."""

    check: Check
    fails: Column
    message: str


def bind(df: DataFrame, checks: list[Check], *, strict: bool = True) -> list[BoundCheck]:
    """Resolve checks against ``df``'s schema.

    Unknown rule names raise :class:`RuleError`; with ``strict=False`` they are
    logged and skipped instead.
    """
    bound: list[BoundCheck] = []
    for check in unique_checks(checks):
        builder = _RULES.get(check.rule_name)
        if builder is None:
            if strict:
                raise RuleError(f"unknown rule {check.token!r} on field {check.field!r}")
            log.warning("skipping unknown rule %r on field %r", check.token, check.field)
            continue
        dtype = field_type(df, check.field)
        cond, message = builder(F.col(check.field), dtype, check.param, check.field)
        if check.rule_name in _NULLABLE_CONDITION:
            cond = F.coalesce(cond, F.lit(False))
        bound.append(BoundCheck(check, cond, message))
    return bound


def error_struct(b: BoundCheck) -> Column:
    return F.struct(
        F.lit(b.check.field).alias("field"),
        F.lit(b.check.token).alias("rule"),
        F.lit(b.message).alias("message"),
    )
