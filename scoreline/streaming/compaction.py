"""Merging the many small files that micro-batches leave in the history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.sinks.files import list_names
from scoreline.specs import TableSpec
from scoreline.streaming.ingest import BROKER_COORDS, IngestJob

FILE_BYTES = 128 << 20


def stored_files(history: DataFrame) -> DataFrame:
    """The files that hold a history: ingest_date, batch_id, path, size, rows. Only the ends of the files are read."""
    return history.groupBy("ingest_date", "batch_id", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(F.count("*").alias("rows"))


def merge_history(job: IngestJob, spec: TableSpec, file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of each day of a table's history, up to ``file_bytes`` a file.

    Only batches that the stream has committed are merged, since others may still be written again. A committed batch that is processed again all the same
    finds its rows stored and adds none. Days that already lie in as few files as they need are left alone.
    """
    committed = [int(n) for n in list_names(job.spark, f"{job.layout.checkpoint}/commits")]
    merges = job.merges(spec)
    number, merged, _ = merges.newest()
    if not committed or max(committed) <= merged:
        return
    through = max(committed)
    old = job.read_history(spec).where(F.col("batch_id") <= through)
    by_day = stored_files(old).groupBy("ingest_date").agg(F.collect_set("batch_id").alias("batches"), F.count("*").alias("files"), F.sum("size").alias("size"))
    parts, plan, tasks = [], [], 0
    for day in by_day.collect():  # a row per day
        files = math.ceil(day["size"] / file_bytes)
        if len(day["batches"]) == 1 and day["files"] <= files:
            parts.append(f"{day['ingest_date']} {day['batches'][0]}")
        else:
            parts.append(f"{day['ingest_date']} {-number - 1}")
            plan.append((day["ingest_date"], tasks, files))
            tasks += files
    if plan:
        days = job.spark.createDataFrame(plan, "ingest_date date, first int, files int")
        # Each file is the work of one task.
        task = F.col("first") + F.pmod(F.xxhash64(*BROKER_COORDS), F.col("files")).cast("int")
        (
            old.where(F.col("ingest_date").isin([day for day, *_ in plan]))
            .join(F.broadcast(days), "ingest_date")
            .repartitionById(tasks, task)
            .withColumn("batch_id", F.lit(-number - 1).cast("long"))
            .drop("first", "files")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "batch_id")
            .parquet(job.layout.history(spec))
        )
    merges.publish(through, sorted(parts))
