"""Runnable scoring jobs over a folder of landed quiz tables.

Each function takes ``(spark, base_dir)``: ``base_dir`` holds
``quiz_groups.parquet`` ... ``quiz_answers.parquet``. Jobs that store a view
write it under a fresh run folder inside the session's shared checkpoint
folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import approx
from scoreline.operators.ranking import top_n
from scoreline.plans import scores
from scoreline.session import new_run_dir
from scoreline.sinks.stored import ScoreStore, store_table
from scoreline.sources.tables import QuizTables

LEADERBOARD_TOP_N = 100
RESULT_MERGE_CUTOFF = "2026-06-01 00:00:00"


def stored_user_views(spark: SparkSession, tables: QuizTables, root: str) -> dict[str, DataFrame]:
    """Compute and store activity, round and user scores in dependency order; each
    view is read back from storage before the next one is built on it."""
    store = ScoreStore(spark, root)
    acts = store.merge_view("activity_scores", scores.activity_scores(tables.answers, tables.activities))
    rounds = store.merge_view("round_scores", scores.round_scores(acts, tables.rounds))
    users = store.merge_view("user_scores", scores.user_scores(rounds, tables.users, tables.groups))
    return {"activity_scores": acts, "round_scores": rounds, "user_scores": users}


def stored_leaderboard(spark: SparkSession, tables: QuizTables, root: str) -> dict[str, DataFrame]:
    """Compute and store all four views, group scores last."""
    views = stored_user_views(spark, tables, root)
    groups = ScoreStore(spark, root).merge_view("group_scores", scores.group_scores(views["user_scores"]))
    return {**views, "group_scores": groups}


def activity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted best attempt per user and answered activity, stored by key."""
    tables = QuizTables.from_dir(spark, base_dir)
    store = ScoreStore(spark, new_run_dir(spark, "activity_scores"))
    return store.merge_view("activity_scores", scores.activity_scores(tables.answers, tables.activities))


def round_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted mean x bonus per user and round, ranked within the round, stored."""
    tables = QuizTables.from_dir(spark, base_dir)
    store = ScoreStore(spark, new_run_dir(spark, "round_scores"))
    acts = scores.activity_scores(tables.answers, tables.activities)
    return store.merge_view("round_scores", scores.round_scores(acts, tables.rounds))


def user_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-round user leaderboard with user and group details, stored."""
    tables = QuizTables.from_dir(spark, base_dir)
    return stored_user_views(spark, tables, new_run_dir(spark, "user_scores"))["user_scores"]


def group_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall group leaderboard, stored."""
    tables = QuizTables.from_dir(spark, base_dir)
    views = stored_leaderboard(spark, tables, new_run_dir(spark, "group_scores"))
    return views["group_scores"]


def user_scores_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-round user leaderboard as one lazy plan (nothing stored)."""
    return scores.leaderboard(QuizTables.from_dir(spark, base_dir))["user_scores"]


def relational_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and answered activity ranking straight from the base tables."""
    t = QuizTables.from_dir(spark, base_dir)
    return scores.relational_ranking(t.answers, t.activities, t.rounds, t.users)


def leaderboard_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best 100 leaderboard rows across all rounds (rank, then round, then user)."""
    users = user_scores_plan(spark, base_dir)
    best = top_n(users, LEADERBOARD_TOP_N, [F.col("rank"), F.col("roundId"), F.col("userId")])
    return best.select("userId", "roundId", "groupId", "roundScore", "rank")


def per_round_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows ranked within the top 100 of their round, ties at the cut included."""
    users = user_scores_plan(spark, base_dir)
    return users.where(F.col("rank") <= LEADERBOARD_TOP_N).select("userId", "roundId", "userName", "roundScore", "rank")


def round_score_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's round score split into its activity contributions."""
    t = QuizTables.from_dir(spark, base_dir)
    return scores.round_score_breakdown(scores.activity_scores(t.answers, t.activities), t.rounds)


def best_attempt_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single best attempt per user and activity."""
    return scores.best_attempt_rows(QuizTables.from_dir(spark, base_dir).answers)


def distinct_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers with exact repeated rows collapsed."""
    return scores.distinct_answers(QuizTables.from_dir(spark, base_dir).answers)


def round_activity_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds with their activities gathered into arrays."""
    t = QuizTables.from_dir(spark, base_dir)
    return scores.round_activity_documents(t.rounds, t.activities)


def user_score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user leaderboard in document shape."""
    return scores.user_score_documents(user_scores_plan(spark, base_dir))


def ranking_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the user ranking, then read back only its key columns and rank."""
    users = user_scores_plan(spark, base_dir)
    path = new_run_dir(spark, "ranking_scan") + "/user_scores"
    store_table(spark, users, path)
    return spark.read.parquet(path).select("userId", "roundId", "groupId", "rank")


def result_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge round scores of later answers into the stored scores of earlier ones."""
    t = QuizTables.from_dir(spark, base_dir)
    cutoff = F.lit(RESULT_MERGE_CUTOFF).cast("timestamp")
    before = t.answers.where(F.col("answerDatetime") < cutoff)
    after = t.answers.where(F.col("answerDatetime") >= cutoff)
    stored = scores.round_scores(scores.activity_scores(before, t.activities), t.rounds)
    new = scores.round_scores(scores.activity_scores(after, t.activities), t.rounds)
    store = ScoreStore(spark, new_run_dir(spark, "result_merge"))
    store.replace_view("round_scores", stored)
    return store.merge_view("round_scores", new)


def approx_round_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of round scores per round."""
    t = QuizTables.from_dir(spark, base_dir)
    rounds = scores.unranked_round_scores(scores.activity_scores(t.answers, t.activities), t.rounds)
    return approx.quantiles_by_counts(rounds, "roundId", "roundScore", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_players_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players per round."""
    t = QuizTables.from_dir(spark, base_dir)
    return approx.players_per_round(t.answers, t.activities)


def approx_user_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's share of rows ranked above them in the round."""
    return approx.above_share(user_scores_plan(spark, base_dir))
