"""Notices: small key/value messages that wake the next stage.

Offline they are appended to a Parquet table with the broker's columns
(topic, key, value, timestamp); each publisher writes its own partition
(``source=<stage>-<token>``) with dynamic overwrite, so a replayed batch
replaces its notice instead of adding one. With the Kafka connector the same
rows can be written to a topic with ``publish_to_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.sinks.files import path_exists

NOTICE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

SCORES_TOPIC = "scores.refreshed"
CACHE_TOPIC = "cache.refreshed"
EXECUTION_TIME_KEY = "execution_time"


class NoticeLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish_execution_time(self, topic: str, micros: int, source: str) -> None:
        """One execution-time notice: key ``execution_time``, value in microseconds."""
        row = self.spark.range(1).select(
            F.lit(topic).alias("topic"),
            F.lit(EXECUTION_TIME_KEY).alias("key"),
            F.lit(str(int(micros))).alias("value"),
            F.current_timestamp().alias("timestamp"),
            F.lit(source).alias("source"),
        )
        self.publish(row)

    def publish(self, rows: DataFrame) -> None:
        (
            rows.select(*[f.name for f in NOTICE_LOG_SCHEMA.fields])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], NOTICE_LOG_SCHEMA)
        return self.spark.read.schema(NOTICE_LOG_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        """The notices as a stream, from the first one; the log must have been written to."""
        return notice_stream(self.spark, self.path, NOTICE_LOG_SCHEMA)


def notice_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored notice table as a stream. A notice that was replaced since it was listed is skipped: its successor follows."""
    return spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(path)


def publish_to_kafka(rows: DataFrame, bootstrap_servers: str) -> None:
    """Send notice rows to their topics (needs the Kafka connector jar)."""
    (
        rows.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
