"""Runnable notice analytics over a folder holding ``notice_messages.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.jobs.cdc import valid_event_times
from scoreline.plans import notices
from scoreline.sources.tables import read_broker_dump, table_path

NOTICE_DUMP = "notice_messages"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_broker_dump(spark, table_path(base_dir, NOTICE_DUMP))


def stage_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed refresh durations from the execution-time notices."""
    return notices.stage_timings(_messages(spark, base_dir))


def latency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population standard deviation and gain of refresh durations per stage."""
    return notices.latency_summary(notices.stage_timings(_messages(spark, base_dir)))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and tail of refresh durations per stage."""
    return notices.latency_quantiles(notices.stage_timings(_messages(spark, base_dir)))


def ingest_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows ingested per table and day, from the ingest count notices."""
    return notices.ingest_volume_daily(_messages(spark, base_dir))


def ingest_batch_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from source commit to refreshed scores for every ingested micro-batch."""
    return notices.ingest_batch_latency(valid_event_times(spark, base_dir), _messages(spark, base_dir))
