"""Replay a landed broker dump as a sequence of file drops.

For backfills and recovery drills the ingest job can consume a dump as if it
arrived over time: rows are range-partitioned on broker time into ``drops``
files, and the file source reads one file per micro-batch. Range
partitioning samples the data to pick the boundaries, so it is distributed;
no row is added, dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def land_as_drops(messages: DataFrame, path: str, drops: int) -> str:
    """Write ``messages`` as ``drops`` Parquet files ordered by broker time."""
    messages.repartitionByRange(drops, "timestamp", "topic", "partition", "offset").write.mode("overwrite").parquet(
        path
    )
    return path
