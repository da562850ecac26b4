"""End-to-end jobs: change messages through ingest, scoring and serving.

The ingest job runs with a hook that, after each micro-batch has updated the
current-state tables, brings the stored round, user and group leaderboards up
to date by recomputing only the rounds the batch touched, then rebuilds the
serving table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.jobs.cdc import run_ingest
from scoreline.plans import scores
from scoreline.session import new_run_dir
from scoreline.sinks.notices import notice_stream
from scoreline.specs import ACTIVITIES, ANSWERS, ROUNDS
from scoreline.streaming.ingest import NOTICE_SCHEMA
from scoreline.streaming.refresh import CacheRefreshJob, IncrementalLeaderboard, IncrementalRoundScores, ScoreRefreshJob, state_tables


def _pipeline(spark: SparkSession, base_dir: str, job: str) -> IncrementalLeaderboard:
    keeper = IncrementalLeaderboard(spark, new_run_dir(spark, job))
    run_ingest(spark, base_dir, job=f"{job}-ingest", hooks=[keeper])
    return keeper


def cdc_to_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-round user leaderboard over the tables rebuilt from change messages."""
    return _pipeline(spark, base_dir, "cdc_to_leaderboard").user_scores()


def cdc_to_group_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group leaderboard over the tables rebuilt from change messages."""
    return _pipeline(spark, base_dir, "cdc_to_group_leaderboard").group_scores()


def cdc_to_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving hashes after change messages flowed through ingest and scoring."""
    keeper = _pipeline(spark, base_dir, "cdc_to_cache")
    return keeper.cacher.serving.read().select("cache_key", "field", "value")


def notice_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every round's served leaderboard, by three jobs that wake each other with notices."""
    root = new_run_dir(spark, "notice_chain")
    ingest = run_ingest(spark, base_dir, job="notice_chain-ingest")
    scoring = ScoreRefreshJob(spark, f"{root}/scoring", lambda: state_tables(ingest))
    scoring.run(notice_stream(spark, ingest.layout.notices, NOTICE_SCHEMA))
    serving = CacheRefreshJob(spark, f"{root}/serving", scoring.scorer.store, per_round=True)
    serving.run(scoring.notices.stream())
    return serving.cacher.serving.read().select("cache_key", "field", "value")


def incremental_score_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round scores kept current batch by batch from the change stream."""
    root = new_run_dir(spark, "incremental_score_refresh")
    keeper = IncrementalRoundScores(spark, f"{root}/round_scores")
    run_ingest(spark, base_dir, job="incremental_score_refresh-ingest", hooks=[keeper])
    return keeper.read()


def scores_at_answer_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes -> round leaderboard that later changes of weights and bonuses don't rewrite."""
    job = run_ingest(spark, base_dir, tables=(ROUNDS, ACTIVITIES, ANSWERS), job="scores_at_answer_time")
    return scores.scores_at_answer_time(job.current(ANSWERS), job.read_history(ACTIVITIES), job.read_history(ROUNDS))
