"""Looking forward in time: the least value among marks that aren't earlier than a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_from(rows: DataFrame, marks: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``rows`` with ``value``: the least among marks of the same ``keys`` at or after the row's ``time``, null if none.

    ``marks`` has the keys, the time and the value. Rows and marks are put in
    order day by day, so no task sorts more than a day of one key; what later
    days hold comes from a table with one row per key and day. Both inputs are
    read twice, so they should be stored tables. Null keys match nothing.

    Windows run from the latest time back: their frames then grow with each row, where frames that end at the
    last row would be gone through again for every row.
    """
    of_day = F.to_date(time).alias("_day")
    both = rows.withColumn("_row", F.lit(True)).unionByName(marks.select(*keys, time, value), allowMissingColumns=True).select("*", of_day)
    onward = Window.partitionBy(*keys, "_day").orderBy(F.desc(time)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = both.withColumn(value, F.min(value).over(onward)).where("_row")

    days = rows.select(*keys, of_day).unionByName(marks.select(*keys, of_day)).distinct()
    least = marks.groupBy(*keys, of_day).agg(F.min(value).alias("_least"))
    after = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.join(least, [*keys, "_day"], "left").select(*keys, "_day", F.min("_least").over(after).alias("_later"))
    return today.join(later, [*keys, "_day"], "left").select(*rows.columns, F.least(value, "_later").alias(value))
