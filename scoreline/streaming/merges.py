"""Which parts of a history stand for which, once its small files were merged.

Merged rows are written to the history as further partitions, with batch ids below zero, and the old ones stay where they are. What counts
is told by the newest entry of a log, which appears whole or not at all. So a merge that is cut off changes
nothing, and readers see each row once at any time. Files that no longer count can be removed when no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.sinks.files import list_names, read_text, write_whole


def part_name() -> Column:
    """A partition of the history as text: its date and batch id."""
    return F.concat_ws(" ", F.col("ingest_date").cast("string"), F.col("batch_id").cast("string"))


class HistoryMerges:
    """The log of merges of one table's history. An entry holds the newest merged batch and, for each day up to it, the partition that counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def newest(self) -> tuple[int, int, list[str]]:
        """Number of merges so far, newest merged batch (-1 if none) and partitions that count."""
        entries = sorted(list_names(self.spark, self.path))
        if not entries:
            return 0, -1, []
        through, *parts = read_text(self.spark, f"{self.path}/{entries[-1]}").splitlines()
        return len(entries), int(through), parts

    def publish(self, through: int, parts: list[str]) -> None:
        number = self.newest()[0]
        write_whole(self.spark, f"{self.path}/{number:010d}", "\n".join([str(through), *parts]))

    def visible(self, history: DataFrame) -> DataFrame:
        """The rows that count. Both columns asked for are partition columns, so other files aren't read."""
        _, through, parts = self.newest()
        later = F.col("batch_id") > through
        return history.where(later | part_name().isin(parts) if parts else later)
