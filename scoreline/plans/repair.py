"""Change events that bring a replica in line with its source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions.envelope import change_topic
from scoreline.plans.cdc import POSITION
from scoreline.plans.snapshot import JSON_KEEP_NULLS
from scoreline.specs import BROKER_SCHEMA, CHANGE_TOPIC_PREFIX, TableSpec

# Log positions are text of this form. The last place within a commit comes after all its changes, and before those of later commits.
FIRST_COMMIT = "00000000:00000000:0000"
LAST_CHANGE = "ffffffff:ffffffff:ffff"


def repair_events(pairs: DataFrame, spec: TableSpec, prefix: str = CHANGE_TOPIC_PREFIX) -> DataFrame:
    """One event per difference between source and state: topic, op, key, before, after (row images, null where there is no row).

    ``pairs`` has the row of each key on both sides. Rows that only the source has are inserted, those that only the state has deleted, and others updated.
    """

    def image(side: str) -> Column:
        values = [(name, F.col(name) if name in spec.identity else F.col(side).getField(name)) for name in spec.columns]
        return F.when(F.col(side).isNotNull(), F.struct(*[(F.unix_millis(v) if name in spec.epoch_millis_columns else v).alias(name) for name, v in values]))

    op = F.when(F.col("state").isNull(), "c").when(F.col("source").isNull(), "d").otherwise("u")
    key = F.to_json(F.struct(*spec.key)) if spec.key else F.lit(None).cast("string")
    return pairs.where(~F.col("source").eqNullSafe(F.col("state"))).select(
        F.lit(change_topic(spec, prefix)).alias("topic"), op.alias("op"), key.alias("key"), image("state").alias("before"), image("source").alias("after")
    )


def repair_messages(events: DataFrame, state: DataFrame, partition: int) -> DataFrame:
    """``repair_events`` as broker messages that ingest takes for the newest changes of their table.

    They stand at the end of the last commit that the stored state knows, so what the source commits afterwards wins over them. ``partition`` is
    one that the topic doesn't use otherwise: it tells the messages apart from all others.
    """
    last = state.agg(F.coalesce(F.max(f"{POSITION}.commit_lsn"), F.lit(FIRST_COMMIT)).alias("commit_lsn"))
    now = F.current_timestamp()
    source = F.struct(F.unix_millis(now).alias("ts_ms"), F.lit(LAST_CHANGE).alias("change_lsn"), "commit_lsn", F.lit(1).alias("event_serial_no"))
    payload = F.struct("before", "after", source.alias("source"), "op", F.unix_millis(now).alias("ts_ms"))
    return events.crossJoin(F.broadcast(last)).select(
        F.col("key").cast("binary").alias("key"),
        F.to_json(F.struct(payload.alias("payload")), JSON_KEEP_NULLS).cast("binary").alias("value"),
        "topic",
        F.lit(partition).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        now.alias("timestamp"),
    ).select(*BROKER_SCHEMA.names)
