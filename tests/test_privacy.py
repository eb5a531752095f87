"""Erasure finds a policy however it is written; the extract gives no one away."""

from pyspark.sql import functions as F

from sluice.plans import privacy
from sluice.plans.sql import EXTRACT_VALUES_SQL
from tests.compare import assert_same


def test_lines_are_found_by_any_spelling_and_only_by_the_whole_number(spark):
    # made-up lines, some of them deliberately broken
    lines = {
        1: '{"policy_number": " mtr-1 "}', 2: '{"policy_number": "MTR-12"}', 3: '{oops MTR-1', 4: '{"comment": "replaces mtr-1."}',
        5: "XMTR-1", 6: '{"policy_number": 77}', 7: "", 8: None, 9: '{"policy_number": "MTR\\u002d1"}', 10: r"a\Eb", 11: "mtr 1",
    }
    rows = spark.createDataFrame([(1, n, line) for n, line in lines.items()] + [(1, 3, lines[3])], "batch_id long, line_no long, line string")
    requests = spark.createDataFrame([("MTR-1",), ("77",), ("A\\EB",)], "request string")
    found = {(r.line_no, r.request) for r in privacy.lines_that_name(rows, requests).collect()}
    assert found == {(1, "MTR-1"), (3, "MTR-1"), (4, "MTR-1"), (9, "MTR-1"), (6, "77"), (10, "A\\EB")}


def test_numbers_compare_without_outer_white_space_and_with_a_to_z_in_upper_case(spark):
    inner = [(f"{chr(c)}ab {chr(c)}{chr(c)}",) for c in range(1, 0x3100)]
    rows = spark.createDataFrame([*inner, (None,), ("",), (" \r\n",), ("stra\xdfe \u0131",)], "t string")
    plain = F.translate(F.regexp_replace("t", r"(?U)^\s+|\s+$", ""), privacy.ascii_lowercase, privacy.ascii_uppercase)
    assert rows.filter(~privacy.compared_number(F.col("t")).eqNullSafe(plain)).count() == 0
    plan = rows.select(privacy.compared_number(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan


def test_numbers_are_looked_up_by_a_word_that_few_of_them_share(spark):
    looked_up = {f"MTR-2024-{n}": str(n) for n in range(10, 40)} | {"MTR-2024-00017": "00017", "CAR-FL-00017": "00017", "MTR-2024": "2024"}
    requests = spark.createDataFrame([(r,) for r in (*looked_up, "--")], "request string")
    assert {r.request: r.word for r in privacy.sought_words(requests).collect()} == looked_up


def test_only_words_of_a_wanted_form_are_looked_up(spark):
    words = spark.createDataFrame([(1, "POLICY"), (1, "NUMBER"), (1, "000017"), (1, "000018"), (1, "17"), (1, "100017"), (2, None), (2, "000017")], "line_no long, word string")
    wanted = spark.createDataFrame([("A-000017", "000017"), ("B-X1", "X1")], "request string, word string")
    assert sorted(privacy.words_like(words, wanted).collect()) == [(1, "000017"), (1, "000018"), (2, "000017")]


def test_rows_of_one_policy_are_dealt_over_several_tasks(spark):
    rows = spark.range(8000).selectExpr("id", "case when id % 4 = 0 then null when id % 100 = 1 then 'other' else 'fleet' end as request")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        for wanted, how, count in (("fleet", "left_semi", 5920), ("other", "left_anti", 7920), ("fleet", "inner", 5920)):
            requests = spark.createDataFrame([(wanted,)], "request string")
            found = privacy.join_spread(rows, requests, "request", how)
            sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == count == found.select("id").distinct().count() and max(sizes) < count / 2
            assert found.columns == ["request", "id"]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_extract_values_match_sql(spark, sf_dir):
    extract = privacy.pseudonymised_policy_extract(spark, sf_dir)
    assert_same(extract.drop("policy_token", "plate_token"), EXTRACT_VALUES_SQL, sf_dir)


def test_tokens_are_stable_for_one_secret_and_hidden_in_plans(spark):
    texts = spark.createDataFrame([("AAA-1",), ("AAA-1",), ("aaa-1",), (None,)], "t string")
    secret = b"made up for this test"
    tokens = lambda key: [r[0] for r in texts.select(privacy.token(F.col("t"), key)).collect()]
    first = tokens(secret)
    assert first == tokens(secret) and first[0] == first[1] != first[2] and first[3] is None
    assert not set(first[:3]) & set(tokens(b"another made-up secret"))
    plan = texts.select(privacy.token(F.col("t"), secret))._jdf.queryExecution().toString()
    assert secret.decode() not in plan


def test_values_are_rounded_down(spark):
    values = [-0.5, 0.0, 499.99, 500.0, 1e9 + 1, float("inf"), float("nan"), None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i")
    got = [r[0] for r in rows.select(privacy.rounded_down(F.col("v"), 500)).collect()]
    assert got[:6] == [-500.0, 0.0, 0.0, 500.0, 1e9, float("inf")] and got[6] != got[6] and got[7] is None
