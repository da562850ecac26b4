"""Runnable audits over the tables that the ingest job writes from change messages."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.jobs.cdc import run_ingest
from scoreline.plans import audit, scores
from scoreline.plans.cdc import state_from_history
from scoreline.plans.repair import repair_events, repair_messages
from scoreline.plans.snapshot import JSON_KEEP_NULLS
from scoreline.session import materialize, new_run_dir
from scoreline.sinks.files import list_names
from scoreline.sources.tables import QuizTables, read_broker_dump, read_quiz_table
from scoreline.specs import ACTIVITIES, ANSWERS, QUIZ_TABLES, USERS, TableSpec
from scoreline.streaming.ingest import IngestJob
from scoreline.streaming.refresh import ROUND_SCORES_SCHEMA

REPAIR_BATCHES = 1 << 62  # a stream never counts this far


def group_membership_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every group that a user joined, moved to or left by deletion, with its broker time."""
    job = run_ingest(spark, base_dir, tables=(USERS,), job="group_membership_changes")
    return audit.group_changes(job.read_history(USERS))


def replica_pairs(spark: SparkSession, base_dir: str, job: IngestJob, spec: TableSpec) -> DataFrame:
    """The row of each key in the source table and in the ingested state."""
    source = read_quiz_table(spark, base_dir, spec)
    for column in spec.epoch_millis_columns:  # the stream carries whole milliseconds
        source = source.withColumn(column, F.date_trunc("millisecond", column))
    return materialize(audit.paired_rows(source, job.current(spec), spec))


def reconcile(spark: SparkSession, base_dir: str, job: IngestJob, folder: str) -> DataFrame:
    """Counts of what differs between source and state per table; the differing rows are written to ``folder``."""
    counts = []
    for spec in QUIZ_TABLES:
        pairs = replica_pairs(spark, base_dir, job, spec)
        pairs.where(~F.col("source").eqNullSafe(F.col("state"))).write.parquet(f"{folder}/{spec.name}")
        counts.append(audit.difference_counts(pairs, spec.name))
    return reduce(DataFrame.unionByName, counts)


def replica_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows missing, left over or different in the replica, per table; the differing rows are written beside the ingest's outputs."""
    job = run_ingest(spark, base_dir, job="replica_reconciliation")
    return reconcile(spark, base_dir, job, f"{job.layout.root}/differences")


class ReplicaStillDiffers(RuntimeError):
    """The replica isn't in line with its source after a repair."""


def repair(spark: SparkSession, base_dir: str, job: IngestJob, number: int = 1) -> DataFrame:
    """Apply the events that bring the stored state in line with the source, check the outcome and return them.

    The messages go through ingest, so history and notices hold them too. ``number`` counts the repairs of one
    replica: each has its own broker partition, below those of the broker, and a batch id above those of the stream.
    """
    folder = f"{job.layout.root}/repairs/{number}"
    events, messages = [], []
    for spec in QUIZ_TABLES:
        found = materialize(repair_events(replica_pairs(spark, base_dir, job, spec), spec))
        events.append(found.select("topic", "op", *[F.to_json(side, JSON_KEEP_NULLS).alias(f"{side}_json") for side in ("before", "after")]))
        messages.append(repair_messages(found, job.read_state(spec), -number))
    reduce(DataFrame.unionByName, messages).write.parquet(f"{folder}/messages")
    job.process(read_broker_dump(spark, f"{folder}/messages"), REPAIR_BATCHES + number)
    counts = reconcile(spark, base_dir, job, f"{folder}/differences")
    left = counts.where("missing_rows + extra_rows + changed_rows > 0").collect()  # a row per table
    if left:
        raise ReplicaStillDiffers(", ".join(row["table_name"] for row in left))
    return reduce(DataFrame.unionByName, events)


def replica_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change events that bring a drifted replica back in line with its source, after they were applied to it."""
    return repair(spark, base_dir, run_ingest(spark, base_dir, job="replica_repair"))


def late_parent_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current answers whose activity or user is missing or came later than they did."""
    job = run_ingest(spark, base_dir, tables=(USERS, ACTIVITIES, ANSWERS), job="late_parent_report")

    def arrivals(spec, columns):
        # Written, so that the joins are between plain tables and a user with very many answers can be split.
        return materialize(audit.arrivals(job.read_history(spec), job.current(spec), columns))

    answers = arrivals(ANSWERS, ANSWERS.columns)
    reports = [audit.late_parents(answers, arrivals(spec, [*spec.key]), spec.name, spec.key[0]) for spec in (ACTIVITIES, USERS)]
    return reduce(DataFrame.unionByName, reports)


def erase_deleted(job: IngestJob) -> None:
    """Null the name and image of deleted users in the stored users history.

    Only partitions that still hold such values are rewritten, so a second run changes nothing.
    """
    history = job.read_history(USERS)
    gone = history.select("userId").distinct().join(job.current(USERS).select("userId"), "userId", "left_anti").withColumn("gone", F.lit(True))
    marked = history.join(gone, "userId", "left")
    personal = ["userName", "image"]
    held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() | F.col(f"before.{c}").isNotNull() for c in personal])
    parts = ["ingest_date", "batch_id"]
    rows = marked.join(marked.where(F.col("gone") & held).select(*parts).distinct(), parts, "left_semi")
    for c in personal:
        rows = rows.withColumn(c, F.when(F.col("gone").isNull(), F.col(c)))
        kept = F.when(F.col("gone").isNull(), F.col(f"before.{c}"))
        rows = rows.withColumn("before", F.when(F.col("before").isNotNull(), F.col("before").withField(c, kept)))
    # Written elsewhere first: the history is read until this copy is whole.
    copy = materialize(rows.select(*history.columns))
    copy.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(job.layout.history(USERS))


def erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users history after names and images of deleted users were erased from it."""
    job = run_ingest(spark, base_dir, tables=(USERS,), job="erase_deleted_users")
    erase_deleted(job)
    return job.read_history(USERS).select(*USERS.columns, "op", "commit_lsn", "topic", "partition", "offset", "timestamp", "ingest_date")


class ScoreChangeLog:
    """Stored round score views, one per refresh month, and the changes between them.

    A month that is refreshed again replaces its own view and changes.
    """

    SCHEMA = "userId long, roundId long, old_roundScore double, new_roundScore double, old_rank int, new_rank int, refresh_month date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def refresh(self, month: dt.date, view: DataFrame) -> None:
        earlier = [name for name in list_names(self.spark, f"{self.root}/views") if name < month.isoformat()]
        path = f"{self.root}/views/{month.isoformat()}"
        view.write.mode("overwrite").parquet(path)
        read = self.spark.read.schema(ROUND_SCORES_SCHEMA)
        old = read.parquet(f"{self.root}/views/{max(earlier)}") if earlier else self.spark.createDataFrame([], ROUND_SCORES_SCHEMA)
        audit.score_changes(old, read.parquet(path)).write.mode("overwrite").parquet(f"{self.root}/changes/refresh_month={month.isoformat()}")

    def read(self) -> DataFrame:
        if not list_names(self.spark, f"{self.root}/changes"):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.root}/changes")


def score_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round scores and ranks that changed from one month's refresh to the next."""
    job = run_ingest(spark, base_dir, job="score_change_log")
    log = ScoreChangeLog(spark, new_run_dir(spark, "score_change_log"))
    dates = reduce(DataFrame.unionByName, [job.read_history(spec).select(F.trunc("ingest_date", "month").alias("month")) for spec in QUIZ_TABLES])
    for (month,) in sorted(dates.distinct().collect()):  # a row per month
        end = (month + dt.timedelta(days=31)).replace(day=1)
        tables = QuizTables(**{spec.name: state_from_history(job.read_history(spec).where(F.col("ingest_date") < F.lit(end)), spec) for spec in QUIZ_TABLES})
        log.refresh(month, scores.round_scores(scores.activity_scores(tables.answers, tables.activities), tables.rounds))
    return log.read().select("refresh_month", "userId", "roundId", "old_roundScore", "new_roundScore", "old_rank", "new_rank")
