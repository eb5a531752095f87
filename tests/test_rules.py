"""Rule semantics on small made-up rows, including the odd values they must handle."""

import math

import pytest

from sluice.functions.rules import Check, RuleError
from sluice.operators.validate import annotate, error_rows, split


def errors_of(df, checks, **kw):
    out = annotate(df, checks, **kw).orderBy("id").collect()
    return [[(e["field"], e["rule"], e["message"]) for e in r["validation_errors"]] for r in out]


def test_string_truth_table(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "null"), (5, "x")], "id int, s string")
    assert errors_of(df, [Check("s", "notNull")]) == [[("s", "notNull", "s is null")], [], [], [], []]
    assert errors_of(df, [Check("s", "notEmpty")]) == [[("s", "notEmpty", "s is empty")], [("s", "notEmpty", "s is empty")], [], [], []]


def test_other_scalars_fail_not_empty_only_when_null(spark):
    rows = [(1, 0, 0.0, False), (2, None, math.nan, None), (3, 5, None, True)]
    df = spark.createDataFrame(rows, "id int, n bigint, d double, b boolean")
    checks = [Check("n", "notEmpty"), Check("d", "notEmpty"), Check("b", "notEmpty")]
    got = errors_of(df, checks)
    assert [[f for f, _, _ in e] for e in got] == [[], ["n", "b"], ["d"]]


def test_collections_fail_not_empty_when_null_or_empty(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [1])], "id int, a array<bigint>")
    assert [len(e) for e in errors_of(df, [Check("a", "notEmpty")])] == [1, 1, 0]


def test_nested_field_null_parent_and_null_child_fail(spark):
    df = spark.createDataFrame([(1, None), (2, (None,)), (3, (7,))], "id int, o struct<k:bigint>")
    assert [len(e) for e in errors_of(df, [Check("o.k", "notNull")])] == [1, 1, 0]


def test_repeated_tokens_kept_once_but_whole_tokens_differ(spark):
    df = spark.createDataFrame([(1, None)], "id int, v bigint")
    got = errors_of(df, [Check("v", "notNull"), Check("v", "notNull"), Check("v", "notNull:x")])
    assert [r for _, r, _ in got[0]] == ["notNull", "notNull:x"]


def test_no_rules_accepts_everything_and_duplicates_stay(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id int, s string")
    ok, ko = split(df, [])
    assert ok.count() == 2 and ko.count() == 0
    ok, ko = split(df, [Check("s", "notEmpty")])
    assert ok.count() == 2 and ko.count() == 0


def test_revalidation_replaces_incoming_errors(spark):
    df = spark.createDataFrame([(1, None, [("old", "r", "m")]), (2, "x", [("old", "r", "m")])],
                               "id int, s string, validation_errors array<struct<field:string,rule:string,message:string>>")
    ok, ko = split(df, [Check("s", "notNull")])
    assert "validation_errors" not in ok.columns and ok.count() == 1
    assert [e["field"] for e in ko.first()["validation_errors"]] == ["s"]


def test_range_rules_let_nulls_through(spark):
    df = spark.createDataFrame([(1, None), (2, 17), (3, 18), (4, 100)], "id int, age bigint")
    ok, ko = split(df, [Check("age", "min:18"), Check("age", "max:99")])
    assert sorted(r.id for r in ok.collect()) == [1, 3]
    assert sorted(r.id for r in ko.collect()) == [2, 4]


def test_pattern_length_and_set_rules(spark):
    df = spark.createDataFrame([(1, "ABC-1234"), (2, "abc-1234"), (3, "ABC-1234\n"), (4, None)], "id int, p string")
    ok, _ = split(df, [Check("p", "pattern:[A-Z]{3}-[0-9]{4}")])
    assert sorted(r.id for r in ok.collect()) == [1, 4]
    ok, _ = split(df, [Check("p", "maxLength:8")])
    assert sorted(r.id for r in ok.collect()) == [1, 2, 4]
    ok, _ = split(df, [Check("p", "inSet:ABC-1234|x")])
    assert sorted(r.id for r in ok.collect()) == [1, 4]


def test_nan_is_above_every_number(spark):
    df = spark.createDataFrame([(1, math.nan), (2, 5.0)], "id int, d double")
    _, ko = split(df, [Check("d", "max:10")])
    assert [r.id for r in ko.collect()] == [1]


def test_unknown_rule_raises_or_is_skipped(spark):
    df = spark.createDataFrame([(1, None)], "id int, s string")
    with pytest.raises(RuleError):
        split(df, [Check("s", "notnull")])
    ok, _ = split(df, [Check("s", "notnull")], strict=False)
    assert ok.count() == 1


def test_absent_column_raises(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(RuleError):
        split(df, [Check("driver_age", "notNull")])


def test_error_rows_positions_follow_check_order(spark):
    df = spark.createDataFrame([(1, None, None)], "id int, a string, b string")
    rows = error_rows(df, [Check("a", "notEmpty"), Check("b", "notNull")], ["id"]).orderBy("pos").collect()
    assert [(r.pos, r.field) for r in rows] == [(0, "a"), (1, "b")]


def test_validation_plan_has_no_shuffle_or_python(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", None)], "id int, s string, n bigint").write.parquet(path)
    ok, ko = split(spark.read.parquet(path), [Check("s", "notEmpty"), Check("n", "notNull")])
    for df in (ok, ko):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan
        assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan


def test_building_a_split_starts_no_job(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", None)], "id int, s string, n bigint").write.parquet(path)
    df = spark.read.parquet(path)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("split-build", "building a split")
    try:
        ok, ko = split(df, [Check("s", "notEmpty"), Check("n", "notNull"), Check("n", "min:1")])
        annotate(df, [Check("s", "notEmpty")])
        assert tracker.getJobIdsForGroup("split-build") == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_catalogue_audit_reports_rules_it_cannot_apply(spark, tmp_path):
    from sluice.plans.records import rule_catalog_audit

    folder = str(tmp_path)
    # Made-up records and catalogue: a null, an empty string, a repeated rule,
    # a typo, a missing column, a bad parameter and an inactive rule.
    spark.createDataFrame(
        [("P1", 30), (None, None), ("", 17)], "policy_number string, driver_age bigint"
    ).write.parquet(f"{folder}/policy_submissions.parquet")
    spark.createDataFrame(
        [
            (1, "f", "s", "policy_number", "notEmpty", 1, True),
            (2, "f", "s", "POLICY_NUMBER", "notNull", 2, True),
            (3, "f", "s", "policy_number", "notEmpty", 3, True),
            (4, "f", "s", "driver_age", "notnull", 4, True),
            (5, "f", "s", "premium", "notNull", 5, True),
            (6, "f", "s", "driver_age", "min:eighteen", 6, True),
            (7, "f", "s", "driver_age", "min:18", 7, True),
            (8, "f", "s", "driver_age", "notNull", 8, False),
        ],
        "rule_id long, flow_name string, step_name string, field string, rule string, ordinal int, active boolean",
    ).write.parquet(f"{folder}/validation_rules.parquet")
    got = [(r.rule_id, r.status, r.column_name, r.rows, r.failing_rows)
           for r in rule_catalog_audit(spark, folder).collect()]
    assert got == [
        (1, "applied", "policy_number", 3, 2),
        (2, "applied", "policy_number", 3, 1),
        (3, "repeat", "policy_number", 3, 2),
        (4, "unknown rule", "driver_age", 3, None),
        (5, "unknown field", None, 3, None),
        (6, "bad parameter", "driver_age", 3, None),
        (7, "applied", "driver_age", 3, 1),
    ]
