"""Runnable serving jobs: score refresh, cache refresh and serving reads."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.jobs.scoring import relational_ranking
from scoreline.plans import notices as notice_plans
from scoreline.session import new_run_dir
from scoreline.sinks.notices import NoticeLog
from scoreline.sinks.serving import ServingTable
from scoreline.sinks.stored import ScoreStore
from scoreline.sources.tables import QuizTables, read_broker_stream, table_path
from scoreline.streaming.refresh import USER_COLUMNS, USER_SCORES_SCHEMA, CacheRefresher, ScoreRefresher, ScoreRefreshJob

NOTICE_DUMP = "notice_messages"
USER_PREFIX = "userScores:"


def _refresh_all(spark: SparkSession, base_dir: str, job: str, per_round: bool = False) -> tuple[str, ServingTable, dict]:
    root = new_run_dir(spark, job)
    notices = NoticeLog(spark, f"{root}/notices")
    views = ScoreRefresher(spark, f"{root}/scores", notices).refresh(QuizTables.from_dir(spark, base_dir), "0")
    CacheRefresher(spark, f"{root}/serving", notices, per_round).refresh(views["user_scores"], views["group_scores"], "0")
    return root, ServingTable(spark, f"{root}/serving"), views


def cache_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving hashes for the top 100 user and group ranking rows."""
    _, serving, _ = _refresh_all(spark, base_dir, "cache_refresh")
    return serving.read().select("cache_key", "field", "value")


def per_round_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving hashes for the top 100 rows of every round and the top 100 groups."""
    _, serving, _ = _refresh_all(spark, base_dir, "per_round_cache", per_round=True)
    return serving.read().select("cache_key", "field", "value")


def cache_prefix_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored serving rows whose key starts with the user-ranking prefix."""
    _, serving, _ = _refresh_all(spark, base_dir, "cache_prefix_scan")
    return serving.scan_prefix(USER_PREFIX)


def score_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming refresh of the stored score views, woken by ingest notices."""
    root = new_run_dir(spark, "score_refresh")
    job = ScoreRefreshJob(spark, root, lambda: QuizTables.from_dir(spark, base_dir))
    job.run(read_broker_stream(spark, table_path(base_dir, NOTICE_DUMP)))
    return job.scorer.store.table("user_scores").read(USER_SCORES_SCHEMA).select(*USER_COLUMNS)


READ_REPEATS = 5


def ranking_read_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark the three read paths: recompute the ranking from base tables,
    read the stored ranking (keys and rank only), read the serving table.

    Each path runs ``READ_REPEATS`` times to completion (no rows are pulled
    to Spark's driver process); the timings are summarised like the latency report, with
    the gain of each path over recomputing.
    """
    root, serving, _ = _refresh_all(spark, base_dir, "ranking_read_latency")
    stored = ScoreStore(spark, f"{root}/scores").table("user_scores")
    paths = {
        "recompute": lambda: relational_ranking(spark, base_dir),
        "stored_ranking": lambda: stored.read(USER_SCORES_SCHEMA).select("userId", "roundId", "groupId", "rank"),
        "serving_table": lambda: serving.scan_prefix(USER_PREFIX),
    }
    timings = []
    for name, read in paths.items():
        for i in range(READ_REPEATS):
            started = time.perf_counter()
            read().write.format("noop").mode("overwrite").save()
            timings.append((name, i, int((time.perf_counter() - started) * 1_000_000)))
    runs = spark.createDataFrame(timings, "stage string, attempt int, duration_us long")
    summary = notice_plans.latency_summary(runs).drop("gain")
    # Three rows, one per read path: the window only spans this tiny summary.
    recompute_mean = F.max(F.when(F.col("stage") == "recompute", F.col("mean_us"))).over(Window.partitionBy())
    return summary.withColumn("gain_over_recompute", recompute_mean / F.col("mean_us"))
