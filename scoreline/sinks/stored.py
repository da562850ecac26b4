"""Stored score views: each view is written, then read back for the next one.

Writing a view and reading it back cuts the lineage (a lost executor only
recomputes from the last written view) and lets the next view scan compact
Parquet instead of replaying the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.sinks.keyed import KeyedTable, replace_matching

SCORE_KEYS: dict[str, tuple[str, ...]] = {
    "activity_scores": ("userId", "activityId"),
    "round_scores": ("userId", "roundId"),
    "user_scores": ("userId", "roundId"),
    "group_scores": ("groupId",),
}


def store_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScoreStore:
    """The four score views stored under one folder.

    ``merge_view`` replaces rows of recomputed keys and keeps the rest (the
    document store's merge); ``replace_view`` makes the stored view equal to
    the new result, removing rows it no longer produces.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, view: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{view}", replace_matching(SCORE_KEYS[view]))

    def merge_view(self, view: str, df: DataFrame) -> DataFrame:
        table = self.table(view)
        table.merge(df)
        return table.read(df.schema)

    def replace_view(self, view: str, df: DataFrame) -> DataFrame:
        table = self.table(view)
        table.overwrite(df)
        return table.read(df.schema)
