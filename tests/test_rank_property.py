"""Property: the count-based rank equals a brute-force competition rank for
any scores (ties, nulls, negatives, bucket edges)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreline.operators.ranking import competition_rank

scores = st.one_of(
    st.none(),
    st.integers(min_value=-3, max_value=3).map(float),
    st.floats(min_value=-50, max_value=50, allow_nan=False, allow_subnormal=False).map(lambda x: round(x, 6)),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), scores), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_rank_matches_brute_force(spark, data):
    df = spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(data)], "id int, p string, s double")
    got = {r["id"]: r["rank"] for r in competition_rank(df, "s", ["p"]).collect()}
    for i, (p, s) in enumerate(data):
        peers = [x for q, x in data if q == p]
        if s is None:
            want = 1 + sum(1 for x in peers if x is not None)
        else:
            want = 1 + sum(1 for x in peers if x is not None and round(x, 6) > round(s, 6))
        assert got[i] == want, (i, p, s)


def test_rows_with_few_different_scores_stay_where_they_are(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS round", "CAST(id % 7 AS DOUBLE) AS score")
    plan = competition_rank(rows, "score", ["round"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
