"""Key expressions: document ids of stored rows and serving cache keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_concat(*parts: Column) -> Column:
    """Key parts joined with no separator; null when any part is null."""
    return F.concat(*[p.cast("string") for p in parts])


def broker_second(timestamp: Column) -> Column:
    """Broker time as whole epoch seconds."""
    return F.unix_seconds(timestamp)


def row_key(key: Sequence[str], timestamp: str | None = None) -> Column:
    """Document id of a stored row: the key column itself for a one-column key,
    otherwise the key parts concatenated, followed by the broker second when a
    timestamp column is given (the id form of keyless history documents)."""
    if len(key) == 1 and timestamp is None:
        return F.col(key[0])
    parts = [F.col(k) for k in key]
    if timestamp is not None:
        parts.append(broker_second(F.col(timestamp)))
    return key_concat(*parts)


def struct_to_json(col: Column, keep_nulls: bool = True) -> Column:
    """A nested value as JSON text; nulls inside are written when ``keep_nulls``."""
    return F.to_json(col, {"ignoreNullFields": "false" if keep_nulls else "true"})


def cache_key(namespace: str, *parts: Column) -> Column:
    """``namespace:part1:part2...``; null parts are skipped."""
    return F.concat_ws(":", F.lit(namespace), *[p.cast("string") for p in parts])
