"""End-to-end flow runs from JSON Lines files to files, on made-up policy records."""

import glob
import itertools
import json
import os

import pytest

# Made up for the tests: every kind of value of each field, and whether it breaks the field's shipped rule.
TEXTS = [("absent", True), (None, True), ("", True), (" ", False), ("null", False), ("K7", False)]
AGES = [("absent", True), (None, True), (0, False), (44, False)]
MESSAGES = {"policy_number": "policy_number is empty", "plate_number": "plate_number is empty", "driver_age": "driver_age is null"}


def truth_table():
    """``(record, messages)`` for every combination of values."""
    for values in itertools.product(TEXTS, TEXTS, AGES):
        fields = dict(zip(MESSAGES, values))
        yield {f: v for f, (v, _) in fields.items() if v != "absent"}, [MESSAGES[f] for f, (_, breaks) in fields.items() if breaks]


CASES = list(truth_table())
GOOD = [record for record, messages in CASES if not messages]
BAD = [record for record, messages in CASES if messages]
RUN_TIME = "2026-03-01 08:00:00"


def land(folder, rows, name="records.jsonl"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


ERR = "array<struct<field:string,rule:string,message:string>>"
FIELDS = "policy_number string, plate_number string, driver_age bigint"


def test_append_renames_only_new_parts(spark, tmp_path):
    out = str(tmp_path / "out")
    os.makedirs(out)
    # A made-up earlier file that this write did not create.
    with open(os.path.join(out, "part-old.json"), "w") as f:
        f.write('{"a": 1}\n')
    from sluice.sources.writers import write_frame

    write_frame(spark.createDataFrame([(2,)], "a long"), out, "json", "append")
    names = sorted(os.listdir(out))
    assert "part-old.json" in names
    assert any(n.startswith("part-") and n.endswith(".jsonl") for n in names)
