"""The motor-policy intake job as shipped: its checks and its flow document.

The job reads policy records, checks three rules, splits accepted from
rejected rows, stamps both with the ingestion time and writes both.
"""

from __future__ import annotations

import copy

from sluice.functions.rules import Check

# The shipped checks, in the order their errors are reported.
SHIPPED_VALIDATIONS = [
    {"field": "policy_number", "validations": ["notEmpty"]},
    {"field": "plate_number", "validations": ["notEmpty"]},
    {"field": "driver_age", "validations": ["notNull"]},
]
SHIPPED_CHECKS = [
    Check("policy_number", "notEmpty"),
    Check("plate_number", "notEmpty"),
    Check("driver_age", "notNull"),
]
# The age range applied by the chained flow to rows the shipped checks accept.
AGE_RANGE_CHECKS = [Check("driver_age", "min:18"), Check("driver_age", "max:99")]

STAMP_FIELDS = [{"name": "ingestion_dt", "function": "current_timestamp"}]


def intake_document(
    source_path: str,
    ok_path: str,
    ko_path: str,
    *,
    source_name: str = "policy_inputs",
    source_format: str = "json",
    sink_format: str = "json",
    save_mode: str = "overwrite",
    schema=None,
    validations: list[dict] | None = None,
    flow_name: str = "policy_intake",
) -> dict:
    """The shipped flow: validate, stamp both sides, write both sides."""
    source = {"name": source_name, "path": source_path, "format": source_format}
    if schema is not None:
        source["schema"] = schema
    return {
        "dataflows": [
            {
                "name": flow_name,
                "sources": [source],
                "transformations": [
                    {
                        "name": "validation",
                        "type": "validate_fields",
                        "params": {"input": source_name,
                                   "validations": copy.deepcopy(validations or SHIPPED_VALIDATIONS)},
                    },
                    {
                        "name": "stamp_accepted",
                        "type": "add_fields",
                        "params": {"input": "validation_ok", "addFields": copy.deepcopy(STAMP_FIELDS)},
                    },
                    {
                        "name": "stamp_rejected",
                        "type": "add_fields",
                        "params": {"input": "validation_ko", "addFields": copy.deepcopy(STAMP_FIELDS)},
                    },
                ],
                "sinks": [
                    {
                        "input": "stamp_accepted",
                        "name": "raw-ok",
                        "paths": [ok_path],
                        "format": sink_format,
                        "saveMode": save_mode,
                    },
                    {
                        "input": "stamp_rejected",
                        "name": "raw-ko",
                        "paths": [ko_path],
                        "format": sink_format,
                        "saveMode": save_mode,
                    },
                ],
            }
        ]
    }
