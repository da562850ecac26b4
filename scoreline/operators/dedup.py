"""One row per key, picked by an ordering, as a partial aggregate.

``max`` over a struct that starts with the ordering columns compares field by
field with nulls lowest. Unlike ``row_number()`` over a window, it is combined
map-side, so a key that owns a third of all rows never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per ``key`` (nulls lowest).

    Remaining ties are broken by the other columns (largest wins), so the
    result is deterministic.
    """
    others = [c for c in df.columns if c not in key and c not in order]
    win = F.max(F.struct(*[F.col(c) for c in [*order, *others]])).alias("_top")
    picked = df.groupBy(*key).agg(win)
    return picked.select(*key, *[F.col(f"_top.{c}").alias(c) for c in [*order, *others]]).select(*df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str], position: Sequence[str]) -> DataFrame:
    """Newest row per key by log position (e.g. commit, change, serial, broker time, offset)."""
    return top_row_per_key(df, key, position)


def best_per_key(df: DataFrame, key: Sequence[str], score: str, newest: str) -> DataFrame:
    """Highest score per key, then newest; e.g. the best attempt per user and activity."""
    return top_row_per_key(df, key, [score, newest])
