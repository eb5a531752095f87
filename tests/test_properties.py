"""Properties of the split on random small made-up batches (hypothesis)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.functions.rules import Check
from sluice.operators.validate import annotate, split

TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "null", "ABC-123", "x"]))
AGE = st.one_of(st.none(), st.integers(min_value=-5, max_value=130))
ROWS = st.lists(st.tuples(st.integers(0, 5), TEXT, TEXT, AGE), min_size=0, max_size=25)
CHECKS = [Check("p", "notEmpty"), Check("q", "notEmpty"), Check("a", "notNull"), Check("a", "min:18")]
SCHEMA = "id int, p string, q string, a bigint"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, order=st.permutations(CHECKS))
def test_split_properties(spark, rows, order):
    df = spark.createDataFrame(rows, SCHEMA)
    ok, ko = split(df, CHECKS)
    ko_values = ko.drop("validation_errors")
    assert bag(ok) + bag(ko_values) == bag(df)
    assert all(len(r.validation_errors) > 0 for r in ko.collect())
    assert annotate(ok, CHECKS).filter("size(validation_errors) > 0").count() == 0
    first = {tuple(r[:4]): sorted(map(tuple, r.validation_errors)) for r in annotate(df, CHECKS).collect()}
    again = {tuple(r[:4]): sorted(map(tuple, r.validation_errors)) for r in annotate(df, list(order)).collect()}
    assert first == again
