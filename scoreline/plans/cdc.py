"""From change events to history rows and current state.

Event position orders the events of a key: ``source.commit_lsn`` then
``source.change_lsn`` (fixed-width hex, compared as text), then
``source.event_serial_no`` (nulls lowest), then broker timestamp, then offset.

Keyed tables: per key the highest-positioned event wins; a delete leaves a
tombstone (so an older insert delivered late cannot revive the row), anything
else leaves its after image.

Keyless tables (answers): a row's identity is all its values. ``r``/``c`` put
the after image in, ``d`` takes the before image out, ``u`` does both at the
same position. The highest-positioned touch of an identity decides whether it
is present; at equal position "in" wins.

Both reductions are a ``max`` over a struct that starts with the position, so
they are partial aggregates (a hot key is combined map-side), commutative and
idempotent: applying a batch twice, or in any split, gives the same state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.functions.coerce import coerce_integer
from scoreline.functions.envelope import typed_image, typed_value
from scoreline.specs import TableSpec

POSITION = "_pos"
DELETED = "_deleted"
PRESENT = "_in"

HISTORY_META = [
    T.StructField("op", T.StringType()),
    T.StructField("commit_lsn", T.StringType()),
    T.StructField("change_lsn", T.StringType()),
    T.StructField("event_serial_no", T.LongType()),
    T.StructField("source_ts_ms", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]


def history_schema(spec: TableSpec) -> T.StructType:
    """Declared schema of a table's history (partition columns included)."""
    return T.StructType(
        list(spec.schema.fields)
        + HISTORY_META
        + [
            T.StructField("before", spec.schema),
            T.StructField("ingest_date", T.DateType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def history_rows(parsed: DataFrame, spec: TableSpec, *others: str | Column) -> DataFrame:
    """History rows of valid parsed events: the after image (before for deletes),
    the operation, the log position and the broker coordinates. ``others`` are
    further columns of ``parsed`` to keep."""
    payload = F.col("env.payload")
    op = payload.getField("op")
    before = payload.getField("before")
    image = F.when(op == "d", before).otherwise(payload.getField("after"))
    source = payload.getField("source")
    return parsed.select(
        *[typed_value(image, spec, c).alias(c) for c in spec.columns],
        op.alias("op"),
        source.getField("commit_lsn").alias("commit_lsn"),
        source.getField("change_lsn").alias("change_lsn"),
        coerce_integer(source.getField("event_serial_no")).alias("event_serial_no"),
        coerce_integer(source.getField("ts_ms")).alias("source_ts_ms"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.when(op == "u", typed_image(before, spec)).alias("before"),
        F.to_date("timestamp").alias("ingest_date"),
        *others,
    )


def position() -> Column:
    """An event's log position as a struct; struct order compares field by
    field with nulls lowest."""
    return F.struct(
        F.col("commit_lsn"), F.col("change_lsn"), F.col("event_serial_no"), F.col("timestamp"), F.col("offset")
    )


def state_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Per-event state contributions of history rows, in the state table's shape."""
    pos = position().alias(POSITION)
    if spec.key:
        return history.select(*spec.columns, pos, (F.col("op") == "d").alias(DELETED))
    image = F.struct(*[F.col(c) for c in spec.columns])
    touches = (
        F.when(
            F.col("op") == "u",
            F.array(
                F.struct(F.col("before").alias("row"), F.lit(False).alias("present")),
                F.struct(image.alias("row"), F.lit(True).alias("present")),
            ),
        )
        .when(F.col("op") == "d", F.array(F.struct(image.alias("row"), F.lit(False).alias("present"))))
        .otherwise(F.array(F.struct(image.alias("row"), F.lit(True).alias("present"))))
    )
    exploded = history.select(pos, F.explode(touches).alias("_t"))
    return exploded.select(
        *[F.col("_t.row").getField(c).alias(c) for c in spec.columns],
        POSITION,
        F.col("_t.present").alias(PRESENT),
    )


def reduce_state(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the winning contribution per key (keyed) or per identity (keyless)."""
    if spec.key:
        others = [c for c in spec.columns if c not in spec.key]
        win = F.max(F.struct(F.col(POSITION), F.col(DELETED), *[F.col(c) for c in others])).alias("_w")
        reduced = rows.groupBy(*spec.key).agg(win)
        return reduced.select(
            *spec.key, *[F.col(f"_w.{c}").alias(c) for c in others], F.col(f"_w.{POSITION}").alias(POSITION),
            F.col(f"_w.{DELETED}").alias(DELETED),
        ).select(*spec.columns, POSITION, DELETED)
    win = F.max(F.struct(F.col(POSITION), F.col(PRESENT))).alias("_w")
    reduced = rows.groupBy(*spec.columns).agg(win)
    return reduced.select(*spec.columns, F.col(f"_w.{POSITION}").alias(POSITION), F.col(f"_w.{PRESENT}").alias(PRESENT))


def combine_state(spec: TableSpec):
    """Merge rule of a state table: stored and new contributions reduce together."""
    return partial(reduce_state, spec=spec)


def live_rows(state: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows present in a state table, with the table's columns."""
    flag = ~F.col(DELETED) if spec.key else F.col(PRESENT)
    return state.where(flag).select(*spec.columns)


def state_from_history(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows implied by a set of history rows (batch reduction)."""
    return live_rows(reduce_state(state_rows(history, spec), spec), spec)
