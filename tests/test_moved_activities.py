"""Round scores kept current when an activity changes its round. All rows are made up."""

import datetime as dt

from scoreline.plans import scores
from scoreline.plans.cdc import history_schema
from scoreline.sources.tables import QuizTables
from scoreline.specs import ACTIVITIES, ANSWERS, GROUPS, ROUNDS, USERS
from scoreline.streaming.refresh import IncrementalRoundScores


class SilentHistory:
    """An ingest job whose events don't say where an activity was before."""

    def __init__(self, spark):
        self.spark = spark

    def read_history(self, spec):
        return self.spark.createDataFrame([], history_schema(spec))


def tables(spark, rounds_of):
    at = dt.datetime(2026, 5, 1)
    return QuizTables(
        groups=spark.createDataFrame([(1, "g")], GROUPS.schema),
        users=spark.createDataFrame([(u, 1, "u", None) for u in (1, 2)], USERS.schema),
        rounds=spark.createDataFrame([(10, "a", 1.0), (20, "b", 2.0)], ROUNDS.schema),
        activities=spark.createDataFrame([(a, r, 1.0) for a, r in rounds_of.items()], ACTIVITIES.schema),
        answers=spark.createDataFrame([(a, u, 50.0 + a + u, at, "True") for a in (101, 102) for u in (1, 2)], ANSWERS.schema),
    )


def test_scores_follow_an_activity_to_its_new_round(spark, scratch):
    kept = IncrementalRoundScores(spark, f"{scratch}/round_scores")
    for n, rounds_of in enumerate([{101: 10, 102: 10}, {101: 20, 102: 10}, {101: 20, 102: 20}, {101: 20}, {101: 10, 102: 20}]):
        now = tables(spark, rounds_of)
        kept.update(SilentHistory(spark), n, now)
        full = scores.round_scores(scores.activity_scores(now.answers, now.activities), now.rounds)
        columns = ["userId", "roundId", "roundScore", "rank"]
        assert sorted(kept.read().select(columns).collect()) == sorted(full.select(columns).collect())
