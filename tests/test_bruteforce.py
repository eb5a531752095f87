"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

import json
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from sluice.functions.rules import Check
from sluice.plans import dry_run, flows, records, sketches


def table(sf_dir, name):
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()


def value(row, field):
    v = row
    for part in field.split("."):
        v = None if v is None else v[part]
    return v


def fails(v, token):
    name, _, p = token.partition(":")
    if name == "notNull":
        return v is None
    if name == "notEmpty":
        return v is None or (isinstance(v, (str, list)) and len(v) == 0)
    if v is None:
        return False
    if name == "min":
        return not (isinstance(v, float) and math.isnan(v)) and v < float(p)
    if name == "max":
        return (isinstance(v, float) and math.isnan(v)) or v > float(p)
    if name == "maxLength":
        return len(v) > int(p)
    if name == "pattern":
        return re.fullmatch(p, v) is None
    if name == "inSet":
        return v not in p.split("|")
    raise AssertionError(token)


def test_rule_catalog_validation(spark, sf_dir):
    rules = sorted((r for r in table(sf_dir, "validation_rules") if r["active"] and r["step_name"] == "policy_check"),
                   key=lambda r: (r["ordinal"], r["rule_id"]))
    seen, checks = set(), []
    for r in rules:
        if (r["field"], r["rule"]) not in seen:
            seen.add((r["field"], r["rule"]))
            checks.append((r["field"], r["rule"]))

    want = []
    for row in table(sf_dir, "policy_submissions"):
        pos = 0
        for field, token in checks:
            if fails(value(row, field), token):
                want.append((row["submission_id"], pos, field, token))
                pos += 1
    got = [(r.submission_id, r.pos, r.field, r.rule) for r in records.rule_catalog_validation(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want)


def test_rule_catalog_light_check_skips_its_typo(spark, sf_dir, caplog):
    rules = sorted((r for r in table(sf_dir, "validation_rules") if r["active"] and r["step_name"] == "light_check"),
                   key=lambda r: (r["ordinal"], r["rule_id"]))
    checks = [c for c in dict.fromkeys((r["field"], r["rule"]) for r in rules) if c[1].split(":")[0] in SHIPPED_RULE_NAMES]
    assert len(checks) < len({(r["field"], r["rule"]) for r in rules})
    want = []
    for row in table(sf_dir, "policy_submissions"):
        row = {k.lower(): v for k, v in row.items()}
        failed = [c for c in checks if fails(value(row, c[0].lower()), c[1])]
        want += [(row["submission_id"], pos, *c) for pos, c in enumerate(failed)]
    got = [(r.submission_id, r.pos, r.field, r.rule) for r in records.rule_catalog_light_check(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want) and "skipping unknown rule" in caplog.text


def test_rule_change_dry_run(spark, sf_dir):
    broker = {b["batch_id"]: b["broker_id"] for b in table(sf_dir, "intake_batches")}
    rules = sorted((r for r in table(sf_dir, "validation_rules") if r["active"] and r["step_name"] == "policy_check"),
                   key=lambda r: (r["ordinal"], r["rule_id"]))
    rules = list(dict.fromkeys((r["field"], r["rule"]) for r in rules if r["rule"].split(":")[0] in SHIPPED_RULE_NAMES))
    now = [("policy_number", "notEmpty"), ("plate_number", "notEmpty"), ("driver_age", "notNull")]
    counts, causes = defaultdict(Counter), defaultdict(Counter)
    for row in table(sf_dir, "policy_submissions"):
        b = broker.get(row["batch_id"])
        before, failed = any(fails(row[f], t) for f, t in now), [c for c in rules if fails(value(row, c[0].lower()), c[1])]
        counts[b].update(rows=1, now=before, then=bool(failed), rejected=bool(failed) and not before, accepted=before and not failed)
        if failed and not before:
            causes[b].update(failed)
    want = {}
    for b, n in counts.items():
        main = max(rules, key=lambda c: (causes[b][c], -rules.index(c))) if n["rejected"] else (None, None)
        want[b] = (n["rows"], n["now"], n["then"], n["rejected"], n["accepted"], *main)
    assert {r.broker_id: tuple(r)[1:] for r in dry_run.rule_change_dry_run(spark, sf_dir).collect()} == want


def test_equal_causes_of_new_rejections_go_to_the_first_rule(spark):
    rows = [(1, "a", 5, None), (1, "", 200, None), (1, "a", 200, None), (2, "b", 30, "x")]
    checks = [Check("age", "max:99"), Check("age", "min:18"), Check("age", "bogus"), Check("note", "notNull")]
    counts, rules = dry_run.compare_rules(spark.createDataFrame(rows, "g int, p string, age int, note string"), [Check("p", "notEmpty")], checks, "g")
    assert [c.token for c in rules.values()] == ["max:99", "min:18", "notNull"]
    assert sorted(map(tuple, counts.collect())) == [(1, 3, 1, 3, 2, 0, 1, 1, 2), (2, 1, 0, 0, 0, 0, 0, 0, 0)]


# The rule names the library ships.
SHIPPED_RULE_NAMES = {"notNull", "notEmpty", "min", "max", "maxLength", "pattern", "inSet"}


def test_rule_catalog_audit(spark, sf_dir):
    subs = table(sf_dir, "policy_submissions")
    schema = pq.read_schema(os.path.join(sf_dir, "policy_submissions.parquet"))

    def resolve(field):
        fields, names = list(schema), []
        for part in field.split("."):
            match = [f for f in fields if f.name.lower() == part.lower()]
            if len(match) != 1:
                return None
            names.append(match[0].name)
            kind = match[0].type
            fields = [kind.field(i) for i in range(kind.num_fields)] if hasattr(kind, "num_fields") else []
        return ".".join(names)

    rules = sorted((r for r in table(sf_dir, "validation_rules") if r["active"]),
                   key=lambda r: (r["step_name"], r["ordinal"], r["rule_id"]))
    want, seen = [], set()
    for r in rules:
        column = resolve(r["field"])
        if r["rule"].split(":")[0] not in SHIPPED_RULE_NAMES:
            status, failing = "unknown rule", None
        elif column is None:
            status, failing = "unknown field", None
        else:
            status = "repeat" if (r["step_name"], r["field"], r["rule"]) in seen else "applied"
            failing = sum(fails(value(row, column), r["rule"]) for row in subs)
        seen.add((r["step_name"], r["field"], r["rule"]))
        want.append((r["step_name"], r["rule_id"], r["field"], r["rule"], status, column, len(subs), failing))
    got = [(r.step_name, r.rule_id, r.field, r.rule, r.status, r.column_name, r.rows, r.failing_rows)
           for r in records.rule_catalog_audit(spark, sf_dir).collect()]
    assert got == want
    assert {w[4] for w in want} >= {"applied", "unknown rule"}


def kind_of(value):
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return value.kind


class Num:
    def __init__(self, text, kind):
        self.kind = kind


def test_flow_rule_tokens(spark, sf_dir):
    want = []
    for d in table(sf_dir, "flow_definitions"):
        try:
            doc = json.loads(d["document"])
        except ValueError:
            continue
        for flow in doc.get("dataflows", []):
            for step in flow.get("transformations", []):
                if step.get("type") != "validate_fields":
                    continue
                pos = 0
                for entry in step.get("params", {}).get("validations", []):
                    for token in entry.get("validations", []):
                        name, sep, param = token.partition(":")
                        want.append((d["flow_id"], flow["name"], step["name"], entry["field"], pos, token, name,
                                     param if sep else None))
                        pos += 1
    got = [tuple(r) for r in flows.flow_rule_tokens(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_flow_document_check_finds_the_known_defects(spark, sf_dir):
    got = {(r.flow_id, r.problem) for r in flows.flow_document_check(spark, sf_dir).collect()}
    docs = {d["flow_name"]: d["flow_id"] for d in table(sf_dir, "flow_definitions")}
    assert (docs["motor-intake-cut"], "unparseable") in got
    assert (docs["motor-intake-typo"], "unknown_rule") in got
    assert (docs["motor-intake-unknowns"], "unknown_function") in got
    assert (docs["motor-intake-broken"], "missing_key") in got
    assert all(fid != docs["motor-intake"] for fid, _ in got)


def accepted_rows(sf_dir):
    return [r for r in table(sf_dir, "policy_submissions")
            if r["policy_number"] not in (None, "") and r["plate_number"] not in (None, "") and r["driver_age"] is not None]


def test_quantiles_within_one_percent_of_rank(spark, sf_dir):
    groups = {}
    for r in accepted_rows(sf_dir):
        groups.setdefault(r["channel"], []).append(r["driver_age"])
    for r in sketches.driver_age_quantiles_by_channel(spark, sf_dir).collect():
        ages = sorted(groups[r.channel])
        assert r.rows == len(ages)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(ages))
            ranks = [i + 1 for i, a in enumerate(ages) if a == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(ages))


def test_error_sample_is_about_one_percent_per_field(spark, sf_dir):
    total = records.validate_errors(spark, sf_dir).groupBy("field").count().collect()
    sample = {r.field: r["count"] for r in sketches.sample_errors_for_review(spark, sf_dir).groupBy("field").count().collect()}
    for r in total:
        n = r["count"]
        assert abs(sample.get(r.field, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
