"""Initial snapshot of the base tables as change events (``op = 'r'``).

Every row becomes one event on ``<prefix><table>``: the primary key as JSON
(none for answers, which have no key) and the whole row as the after image,
with nulls kept and timestamps as epoch milliseconds, as the capture
connector emits them. Source metadata is left to the connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.sources.tables import QuizTables
from scoreline.specs import CHANGE_TOPIC_PREFIX, QUIZ_TABLES, TableSpec

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def snapshot_events(df: DataFrame, spec: TableSpec, prefix: str = CHANGE_TOPIC_PREFIX) -> DataFrame:
    wire = [
        (F.unix_millis(F.col(c)) if c in spec.epoch_millis_columns else F.col(c)).alias(c) for c in spec.columns
    ]
    key = F.to_json(F.struct(*[F.col(k) for k in spec.key])) if spec.key else F.lit(None).cast("string")
    return df.select(
        F.lit(prefix + spec.name).alias("topic"),
        F.lit("r").alias("op"),
        key.alias("key_json"),
        F.to_json(F.struct(*wire), JSON_KEEP_NULLS).alias("after_json"),
    )


def table_snapshot(tables: QuizTables, prefix: str = CHANGE_TOPIC_PREFIX) -> DataFrame:
    out = None
    for spec in QUIZ_TABLES:
        events = snapshot_events(getattr(tables, spec.name), spec, prefix)
        out = events if out is None else out.unionByName(events)
    return out
