"""Readers for the relational quiz tables and the broker dumps.

All times in this package are UTC (dates of broker time, parsed seed times,
as-of cut-offs), so every reader pins the session time zone to UTC.

Landed tables live in one folder as ``quiz_<table>.parquet``; broker dumps as
``change_messages.parquet`` and ``notice_messages.parquet``. Every reader
applies the declared schema with a projection, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import ensure_utc
from scoreline.sinks.files import path_is_file
from scoreline.specs import ACTIVITIES, ANSWERS, BROKER_SCHEMA, GROUPS, ROUNDS, USERS, TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_spec(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a landed table and cast it to the spec's schema."""
    ensure_utc(spark)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_quiz_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    return read_spec(spark, table_path(base_dir, f"quiz_{spec.name}"), spec)


@dataclass(frozen=True)
class QuizTables:
    """The five base tables a scoring run works on."""

    groups: DataFrame
    users: DataFrame
    rounds: DataFrame
    activities: DataFrame
    answers: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "QuizTables":
        return cls(
            groups=read_quiz_table(spark, base_dir, GROUPS),
            users=read_quiz_table(spark, base_dir, USERS),
            rounds=read_quiz_table(spark, base_dir, ROUNDS),
            activities=read_quiz_table(spark, base_dir, ACTIVITIES),
            answers=read_quiz_table(spark, base_dir, ANSWERS),
        )

    def replace(self, **tables: DataFrame) -> "QuizTables":
        values = {k: getattr(self, k) for k in ("groups", "users", "rounds", "activities", "answers")}
        values.update(tables)
        return QuizTables(**values)


def read_broker_dump(spark: SparkSession, path: str) -> DataFrame:
    """A broker dump (key, value, topic, partition, offset, timestamp) as a batch."""
    ensure_utc(spark)
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BROKER_SCHEMA.fields])


BATCH_BYTES = 16 << 30  # a micro-batch's share of a backlog


def read_broker_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A broker dump landed as Parquet files, read as a stream from the earliest file.

    ``path`` is a folder of drops or a glob naming files. This is the offline
    stand-in for ``spark.readStream.format("kafka")``, which yields the same
    six columns (see ``kafka_stream``). A backlog is read in micro-batches of about ``BATCH_BYTES``,
    or of ``max_files_per_trigger`` files.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(BROKER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    if path_is_file(spark, path):
        # The file source watches folders; watch the parent for this one name.
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Live change topics from Kafka, earliest offsets first (needs the Kafka connector jar)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BROKER_SCHEMA.fields])
