"""Keyed tables on plain Parquet: changes are appended, and combined on reading.

A table is a folder of immutable parts and a log. A merge writes its rows as
one new part and then publishes the new list of parts as the next log entry,
which appears whole or not at all. Readers take the newest entry. A job that dies at
any moment leaves the table as it was, with at most an unlisted part; running
it again adds the same rows, which changes nothing. Reading reduces the rows of all listed
parts at once, so it takes one shuffle however many there are. When there are many, a merge writes them as one.

Parts that are no longer listed stay in the folder, since readers may still use
them. One job at a time writes to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.sinks.files import list_names, read_text, write_whole

MOST_PARTS = 8
PART = "_part"


class KeyedTable:
    """``combine`` gives the rows that several parts stand for together. It gets those of all parts, with the number
    of each row's part in the column ``_part`` (newer ones are higher), and need not return that column."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine

    def _log(self) -> list[str]:
        return sorted(list_names(self.spark, f"{self.path}/log"))

    def parts(self) -> list[str]:
        entries = self._log()
        return read_text(self.spark, f"{self.path}/log/{entries[-1]}").split() if entries else []

    def _publish(self, parts: list[str]) -> None:
        entries = self._log()
        number = int(entries[-1]) + 1 if entries else 0
        write_whole(self.spark, f"{self.path}/log/{number:010d}", "\n".join(parts))

    def _write(self, rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part}")
        return part

    def _combined(self, parts: list[str], schema: T.StructType) -> DataFrame:
        rows = [self.spark.read.schema(schema).parquet(f"{self.path}/{part}") for part in parts]
        if len(rows) == 1:
            return rows[0]
        return self.combine(reduce(DataFrame.union, [r.withColumn(PART, F.lit(n)) for n, r in enumerate(rows)])).select(*schema.names)

    def read(self, schema: T.StructType) -> DataFrame:
        """The table's rows; none if nothing was ever stored."""
        parts = self.parts()
        return self._combined(parts, schema) if parts else self.spark.createDataFrame([], schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._publish([self._write(rows)])

    def merge(self, updates: DataFrame) -> None:
        """Add rows, which ``combine`` sets against the stored ones."""
        parts = [*self.parts(), self._write(updates)]
        if len(parts) > MOST_PARTS:
            parts = [self._write(self._combined(parts, updates.schema))]
        self._publish(parts)


def replace_matching(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rule of a result merge: new rows replace stored rows with the same key (nulls are equal), new keys are
    inserted and unmatched stored rows are kept. A key stands in a part once."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*key, PART)]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), PART).alias("_newest"))
        return newest.select(*key, "_newest.*")

    return combine
