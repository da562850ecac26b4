"""Rows as they were at a time in the past, from the history of their changes.

``versions`` turns change events into validity intervals; ``in_force`` gives each
row of a table the version that was valid at the row's own time. Intervals
are cut into periods, so that the join is on key and period: a key with a third of all rows is
spread over its periods, and a row meets only the versions of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_MS = 7 * 24 * 3600 * 1000
ALWAYS = 1 << 62


def versions(events: DataFrame, key: str, time: Column, position: Column, deleted: Column, image: Column, before: Column) -> DataFrame:
    """Validity intervals: ``key``, valid_from, valid_to (excluded, both in milliseconds) and image.

    At any time the event with the highest position counts among those whose ``time`` has come; after a deletion there is no
    version. Before all events of a key, the image before its lowest-positioned event holds, or else that event's own.
    """
    told = events.select(key, time.alias("valid_from"), F.struct(position.alias("position"), deleted.alias("deleted"), image.alias("image"), before.alias("before")).alias("event"))
    so_far = Window.partitionBy(key).orderBy("valid_from")
    since = (
        told.where(F.col("valid_from").isNotNull())
        .groupBy(key, "valid_from")
        .agg(F.max("event").alias("event"))
        .select(
            key,
            "valid_from",
            F.coalesce(F.lead("valid_from").over(so_far), F.lit(ALWAYS)).alias("valid_to"),
            F.max("event").over(so_far).alias("event"),
        )
        .where(~F.col("event.deleted"))
        .select(key, "valid_from", "valid_to", "event.image")
    )
    first = told.groupBy(key).agg(F.coalesce(F.min("valid_from"), F.lit(ALWAYS)).alias("valid_to"), F.min("event").alias("event"))
    return since.unionByName(
        first.select(key, F.lit(-ALWAYS).alias("valid_from"), "valid_to", F.coalesce("event.before", "event.image").alias("image"))
    )


def time_span(rows: DataFrame, time: str) -> tuple[int, int]:
    first, last = rows.agg(F.min(time), F.max(time)).first()
    return (0, 0) if first is None else (first, last)


def in_force(rows: DataFrame, time: str, span: tuple[int, int], of: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that was valid at ``time`` (milliseconds, all within ``span``).

    Rows without such a version are left out.
    """
    first, last = span

    def period(at: Column) -> Column:
        return F.floor(F.least(F.greatest(at, F.lit(first)), F.lit(last)) / PERIOD_MS)

    met = of.where((F.col("valid_from") <= last) & (F.col("valid_to") > first))
    cut = met.select(
        F.col(key).alias("_key"),
        "valid_from",
        "valid_to",
        *[F.col(f"image.{c}").alias(c) for c in columns],
        F.explode(F.sequence(period(F.col("valid_from")), period(F.col("valid_to") - 1))).alias("_period"),
    )
    joined = rows.withColumn("_at", period(F.col(time))).join(
        cut,
        (F.col(key) == F.col("_key")) & (F.col("_at") == F.col("_period")) & (F.col(time) >= F.col("valid_from")) & (F.col(time) < F.col("valid_to")),
    )
    return joined.select(*rows.columns, *columns)
