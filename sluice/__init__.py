"""sluice: declarative policy-record intake and data-quality checks on Spark.

Records are read with Spark's file sources, checked against per-field rules,
split into accepted and rejected sets (rejects carry an ordered list of
``{field, rule, message}`` errors), stamped with the run's ingestion time and
written to their own destinations.  Every step is a lazy DataFrame function
built from Spark SQL expressions, so Catalyst plans the whole job and the work
scales out with the cluster.
"""

from sluice.functions.rules import Check, checks_from_spec, register_rule
from sluice.operators.validate import annotate, error_rows, failure_flag, split, with_outcome

__all__ = [
    "Check",
    "annotate",
    "checks_from_spec",
    "error_rows",
    "failure_flag",
    "register_rule",
    "split",
    "with_outcome",
]
