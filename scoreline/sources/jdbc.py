"""Parallel range reads of a relational source over JDBC.

A snapshot of a large table is read as ``partitions`` key ranges in
parallel (``partitionColumn`` with lower and upper bounds), one task per
range, instead of one long scan. Needs the database's JDBC driver on the
classpath; not exercised offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Smallest and largest key, the range bounds for ``read_in_ranges``."""
    row = df.selectExpr(f"min({key}) AS lo", f"max({key}) AS hi").first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
