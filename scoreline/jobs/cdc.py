"""Runnable change-capture jobs over a folder holding ``change_messages.parquet``.

Every job streams the change dump through ``IngestJob`` (from the earliest
file, until it is consumed) into a fresh run folder, then reads the written
history, rejects, state or notices back with their declared schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from scoreline.functions.coerce import coerce_integer
from scoreline.functions.envelope import decode, parse_envelopes, table_of_topic
from scoreline.plans.cdc import state_from_history
from scoreline.session import new_run_dir
from scoreline.sources.replay import land_as_drops
from scoreline.sources.tables import read_broker_dump, read_broker_stream, table_path
from scoreline.specs import ACTIVITIES, ANSWERS, GROUPS, QUIZ_TABLES, ROUNDS, USERS, TableSpec
from scoreline.streaming.compaction import merge_history, stored_files
from scoreline.streaming.ingest import IngestJob, IngestLayout

AS_OF = "2026-06-01 00:00:00"
CHANGE_DUMP = "change_messages"


def change_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_broker_stream(spark, table_path(base_dir, CHANGE_DUMP), max_files_per_trigger)


def run_ingest(spark: SparkSession, base_dir: str, tables=QUIZ_TABLES, job: str = "cdc_ingest", hooks=None) -> IngestJob:
    """Ingest the whole change dump once; returns the job for reading its outputs."""
    ingest = IngestJob(spark, IngestLayout(new_run_dir(spark, job)), tables=tables, after_batch=list(hooks or []))
    ingest.run(change_stream(spark, base_dir))
    return ingest


def cdc_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ingest job; per table: history rows, current-state rows, rejects."""
    return run_ingest(spark, base_dir).summary()


def _table_state(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    return run_ingest(spark, base_dir, tables=(spec,), job=f"cdc_{spec.name}_state").current(spec)


def cdc_users_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users rebuilt from the users change topic."""
    return _table_state(spark, base_dir, USERS)


def cdc_groups_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current groups rebuilt from the groups change topic."""
    return _table_state(spark, base_dir, GROUPS)


def cdc_rounds_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rounds rebuilt from the rounds change topic."""
    return _table_state(spark, base_dir, ROUNDS)


def cdc_activities_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current activities rebuilt from the activities change topic."""
    return _table_state(spark, base_dir, ACTIVITIES)


def cdc_answers_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current answers rebuilt from the answers change topic (row identity = all values)."""
    return _table_state(spark, base_dir, ANSWERS)


def cdc_raw_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-only history of valid answers change events."""
    job = run_ingest(spark, base_dir, tables=(ANSWERS,), job="cdc_raw_history")
    return job.read_history(ANSWERS).select(
        *ANSWERS.columns, "op", "commit_lsn", "topic", "partition", "offset", "timestamp", "ingest_date"
    )


def cdc_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages on the table topics that are not valid envelopes."""
    job = run_ingest(spark, base_dir, job="cdc_rejects")
    return job.read_rejects().select("topic", "partition", "offset", "timestamp", "raw_value", "reason")


def cdc_ingest_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total of the row-count notices the ingest job published, per table."""
    job = run_ingest(spark, base_dir, job="cdc_ingest_notices")
    notices = job.read_notices().where(F.col("topic").startswith("ingest."))
    return notices.groupBy(F.substring_index("topic", ".", -1).alias("table_name")).agg(
        F.sum(F.col("value").cast("long")).alias("notices_total")
    )


class IngestInterrupted(RuntimeError):
    """Raised by the recovery drill to cut a micro-batch off mid-write."""


def ingest_with_restarts(
    spark: SparkSession, messages: DataFrame, root: str, drops: int = 4, interrupt_batches: tuple[int, ...] = (1, 2)
) -> IngestJob:
    """Recovery drill: ingest ``messages`` as ``drops`` micro-batches, cutting the
    listed batches off after their history write (before state and notices),
    and restarting from the same checkpoint each time until all is consumed."""
    landing = land_as_drops(messages, f"{root}/landing", drops)
    pending = set(interrupt_batches)

    def cut_off(job: IngestJob, spec: TableSpec, batch_id: int) -> None:
        if batch_id in pending:
            pending.discard(batch_id)
            raise IngestInterrupted(f"batch {batch_id} interrupted after writing history")

    job = IngestJob(spark, IngestLayout(f"{root}/ingest"))
    job.after_history = cut_off
    for _ in range(len(interrupt_batches) + 1):
        source = read_broker_stream(spark, landing, max_files_per_trigger=1)
        try:
            job.run(source)
            break
        except StreamingQueryException as stopped:
            if IngestInterrupted.__name__ not in str(stopped):
                raise
    job.after_history = None
    job.run(read_broker_stream(spark, landing, max_files_per_trigger=1))
    return job


def cdc_ingest_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest summary after a run that was cut off mid-batch and restarted."""
    root = new_run_dir(spark, "cdc_ingest_resume")
    job = ingest_with_restarts(spark, read_broker_dump(spark, table_path(base_dir, CHANGE_DUMP)), root)
    return job.summary()


def history_compaction(spark: SparkSession, base_dir: str, drops: int = 4) -> DataFrame:
    """Rows and files per table and day of a history whose many small files were merged."""
    root = new_run_dir(spark, "history_compaction")
    landing = land_as_drops(read_broker_dump(spark, table_path(base_dir, CHANGE_DUMP)), f"{root}/landing", drops)
    job = IngestJob(spark, IngestLayout(f"{root}/ingest"))
    job.run(read_broker_stream(spark, landing, max_files_per_trigger=1))
    for spec in job.tables:
        merge_history(job, spec)
    days = [
        stored_files(job.read_history(spec)).groupBy("ingest_date").agg(F.sum("rows").alias("history_rows"), F.count("*").alias("files_after")).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in job.tables
    ]
    return reduce(DataFrame.unionByName, days)


def _as_of(spark: SparkSession, base_dir: str, spec: TableSpec, as_of: str) -> DataFrame:
    job = run_ingest(spark, base_dir, tables=(spec,), job=f"{spec.name}_as_of")
    return state_from_history(job.read_history(spec).where((F.col("timestamp") < F.lit(as_of).cast("timestamp")) & (F.col("ingest_date") <= F.lit(as_of).cast("date"))), spec)


def answers_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers table as it stood at the as-of broker time, rebuilt from history."""
    return _as_of(spark, base_dir, ANSWERS, AS_OF)


def users_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users table as it stood at the as-of broker time, rebuilt from history."""
    return _as_of(spark, base_dir, USERS, AS_OF)


def valid_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid change event once: table_name, timestamp (broker), commit_ms (source)."""
    messages = read_broker_dump(spark, table_path(base_dir, CHANGE_DUMP))
    topics = [f"qz.quizdb.dbo.{s.name}" for s in QUIZ_TABLES]
    # Whether an event is valid doesn't depend on its row images, so one table's schema serves for all.
    parsed = parse_envelopes(decode(messages.where(F.col("topic").isin(*topics))), ROUNDS)
    place = ["topic", "partition", "offset"]
    return (
        parsed.where(F.col("value").isNotNull() & F.col("reject_reason").isNull())
        .select(*place, "timestamp", coerce_integer(F.col("env.payload.source.ts_ms")).alias("commit_ms"))
        .dropDuplicates(place)
        .select(table_of_topic(F.col("topic")).alias("table_name"), "timestamp", "commit_ms")
    )


def change_capture_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from source commit to broker per table over valid change events."""
    valid = valid_event_times(spark, base_dir).withColumn("lag_ms", F.unix_millis("timestamp") - F.col("commit_ms"))
    return valid.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
