"""Hand-derived scores for a tiny quiz: ties, nulls, a zero weight, a null
bonus, an unknown group and an unknown activity. All rows are made up for the
test."""

import datetime as dt

import pytest

from scoreline.plans import scores
from scoreline.plans.quality import constraint_report
from scoreline.sources.tables import QuizTables
from scoreline.specs import ACTIVITIES, ANSWERS, GROUPS, ROUNDS, USERS


@pytest.fixture(scope="module")
def tables(spark):
    t0 = dt.datetime(2026, 3, 1)
    answers = [
        (101, 1, 50.0, "True"), (101, 1, 80.0, "False"), (102, 1, 40.0, "True"), (101, 2, 50.0, "True"),
        (101, 3, None, "False"), (102, 3, 60.0, "True"), (101, 5, 100.0, "True"), (201, 1, 70.0, "True"),
        (201, 2, 0.0, "False"), (301, 4, 90.0, "True"), (999, 1, 100.0, "True"),
    ]
    return QuizTables(
        groups=spark.createDataFrame([(0, "Evens"), (1, "Odds"), (2, "Empty")], GROUPS.schema),
        users=spark.createDataFrame(
            [(u, g, f"User {u}", None) for u, g in [(1, 1), (2, 0), (3, 1), (4, 0), (5, 9), (6, 0)]], USERS.schema
        ),
        rounds=spark.createDataFrame([(10, "First", 2.0), (20, "Second", None), (30, "Third", 5.0)], ROUNDS.schema),
        activities=spark.createDataFrame(
            [(101, 10, 1.0), (102, 10, 3.0), (201, 20, 2.0), (301, 30, 0.0), (302, 30, 1.0)], ACTIVITIES.schema
        ),
        answers=spark.createDataFrame(
            [(a, u, s, t0 + dt.timedelta(minutes=i), ok) for i, (a, u, s, ok) in enumerate(answers)], ANSWERS.schema
        ),
    )


def test_activity_scores(tables):
    got = {
        (r["userId"], r["activityId"]): (r["roundId"], r["activityScore"], r["activityWeight"])
        for r in scores.activity_scores(tables.answers, tables.activities).collect()
    }
    assert got == {
        (1, 101): (10, 80.0, 1.0), (1, 102): (10, 120.0, 3.0), (2, 101): (10, 50.0, 1.0),
        (3, 101): (10, None, 1.0), (3, 102): (10, 180.0, 3.0), (5, 101): (10, 100.0, 1.0),
        (1, 201): (20, 140.0, 2.0), (2, 201): (20, 0.0, 2.0), (4, 301): (30, 0.0, 0.0),
    }


def test_round_user_and_group_scores(tables):
    views = scores.leaderboard(tables)
    rounds = {(r["userId"], r["roundId"]): (r["roundScore"], r["rank"]) for r in views["round_scores"].collect()}
    assert rounds == {
        (5, 10): (200.0, 1), (1, 10): (100.0, 2), (2, 10): (100.0, 2), (3, 10): (90.0, 4),
        (2, 20): (0.0, 1), (1, 20): (None, 2), (4, 30): (0.0, 1),
    }
    users = {
        (r["userId"], r["roundId"]): (r["groupId"], r["roundScore"], r["rank"], r["round_rank"])
        for r in views["user_scores"].collect()
    }
    assert users == {
        (1, 10): (1, 100.0, 1, 2), (2, 10): (0, 100.0, 1, 2), (3, 10): (1, 90.0, 3, 4),
        (2, 20): (0, 0.0, 1, 1), (1, 20): (1, None, 2, 2), (4, 30): (0, 0.0, 1, 1),
    }
    groups = {r["groupId"]: (r["groupScore"], r["rank"]) for r in views["group_scores"].collect()}
    assert groups == {1: (190.0, 1), 0: (100.0, 2)}


def test_relational_ranking(tables):
    rows = scores.relational_ranking(tables.answers, tables.activities, tables.rounds, tables.users).collect()
    got = sorted((r["userId"], r["roundId"], r["roundScore"], r["ranking"]) for r in rows)
    assert got == sorted([
        (5, 10, 200.0, 1), (1, 10, 160.0, 2), (3, 10, 120.0, 3), (2, 10, 100.0, 4), (1, 10, 80.0, 5),
        (3, 10, 0.0, 6), (1, 20, 0.0, 1), (2, 20, 0.0, 1), (4, 30, 0.0, 1),
    ])


def test_worse_attempt_changes_nothing(spark, tables):
    extra = spark.createDataFrame([(101, 1, 10.0, dt.datetime(2026, 4, 1), "True")], ANSWERS.schema)
    before = scores.leaderboard(tables)["user_scores"].collect()
    after = scores.leaderboard(tables.replace(answers=tables.answers.unionByName(extra)))["user_scores"].collect()
    assert sorted(before) == sorted(after)


def test_constraint_report_flags_the_two_orphans(tables):
    bad = {(r["rule"], r["table_name"], r["column_name"]): r["violations"] for r in constraint_report(tables).collect()}
    assert bad[("fk", "quiz_users", "groupId")] == 1
    assert bad[("fk", "quiz_answers", "activityId")] == 1
    assert sum(bad.values()) == 2
