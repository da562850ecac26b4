"""Plan shape of the score views, and results independent of partitioning."""

import pytest

from conftest import sf_dir
from scoreline.plans import scores
from scoreline.sources.tables import QuizTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_plans_stay_on_the_jvm_without_cartesian_products(spark):
    t = QuizTables.from_dir(spark, sf_dir("sf0.01"))
    views = scores.leaderboard(t)
    plans = {name: _plan(df) for name, df in views.items()}
    plans["relational_ranking"] = _plan(scores.relational_ranking(t.answers, t.activities, t.rounds, t.users))
    for name, plan in plans.items():
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name} uses {bad}"
    acts = _plan(scores.activity_scores(t.answers, t.activities))
    assert "ReadSchema: struct<activityId:bigint,userId:bigint,scoreOfAccuracy:double>" in acts


@pytest.mark.parametrize("partitions", [1, 3])
def test_views_do_not_depend_on_partition_count(spark, partitions):
    t = QuizTables.from_dir(spark, sf_dir("sf0.01"))
    baseline = sorted(scores.leaderboard(t)["user_scores"].collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = sorted(scores.leaderboard(QuizTables.from_dir(spark, sf_dir("sf0.01")))["user_scores"].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again == baseline
