"""Analytics over the notice stream: stage timings, latency statistics and
ingest volumes.

Notices arrive at least once, so rows repeated with the same (topic,
partition, offset) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.operators import approx
from scoreline.operators.asof import earliest_from
from scoreline.session import materialize

TIMING_TOPICS = {"scores.refreshed": "scores", "cache.refreshed": "cache"}
INGEST_PREFIX = "ingest."
# Mean of the relational store's ranking read, the baseline latency gains are measured against.
BASELINE_US = 5895.543


def whole_number(text: Column) -> Column:
    """Text with surrounding white space removed, as a long; null when it is
    empty or not a whole number."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("long"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["topic", "partition", "offset"])


def stage_timings(messages: DataFrame) -> DataFrame:
    """One row per execution-time notice with its duration in microseconds."""
    timing = distinct_messages(messages.where(F.col("topic").isin(*TIMING_TOPICS)))
    stage = F.substring_index(F.col("topic"), ".", 1)
    return timing.select(
        stage.alias("stage"),
        "partition",
        "offset",
        "timestamp",
        whole_number(F.col("value").cast("string")).alias("duration_us"),
    )


def latency_summary(timings: DataFrame, baseline_us: float = BASELINE_US) -> DataFrame:
    """Count, mean, population standard deviation and gain over the baseline per stage."""
    present = timings.where(F.col("duration_us").isNotNull())
    stats = present.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("duration_us").cast("double")).alias("mean_us"),
        F.stddev_pop(F.col("duration_us").cast("double")).alias("std_us"),
    )
    return stats.withColumn("gain", F.lit(baseline_us) / F.col("mean_us"))


def latency_quantiles(timings: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of durations per stage, with the exact count."""
    return approx.quantiles(
        timings, "stage", "duration_us", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, cast="long"
    )


def ingest_volume_daily(messages: DataFrame) -> DataFrame:
    """Notices and ingested rows per table and UTC day of broker time."""
    ingest = distinct_messages(messages.where(F.col("topic").startswith(INGEST_PREFIX)))
    rows = ingest.select(
        F.expr(f"substring(topic, {len(INGEST_PREFIX) + 1})").alias("table_name"),
        F.to_date("timestamp").alias("day"),
        whole_number(F.col("value").cast("string")).alias("n"),
    )
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("notices"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_ingested"),
    )


def ingest_batch_latency(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Delay from each micro-batch's newest source commit to the first score refresh that includes it.

    ``events`` has table_name, timestamp and commit_ms. A count notice closes its
    table's batch: the events since the notice before. The refresh is the one that
    ends first among those started after the batch was closed.
    """
    times = materialize(events.groupBy("table_name", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.max("commit_ms").alias("commit_ms")))
    table = F.substring_index("topic", ".", -1).alias("table_name")
    closed = messages.where(F.col("topic").startswith(INGEST_PREFIX)).select(table, "timestamp", F.col("timestamp").alias("batch_time")).distinct()
    batches = earliest_from(times, materialize(closed), ["table_name"], "timestamp", "batch_time").where(F.col("batch_time").isNotNull())
    batches = batches.groupBy("table_name", "batch_time").agg(F.sum("n").alias("events"), F.timestamp_millis(F.max("commit_ms")).alias("newest_commit"))

    start = F.timestamp_micros(F.unix_micros("timestamp") - F.coalesce("duration_us", F.lit(0)))
    refreshes = stage_timings(messages).where(F.col("stage") == "scores").select(start.alias("batch_time"), F.col("timestamp").alias("refreshed_at"))
    included = earliest_from(materialize(batches), materialize(refreshes), [], "batch_time", "refreshed_at")
    return included.withColumn("delay_ms", F.unix_millis("refreshed_at") - F.unix_millis("newest_commit"))
