"""Audits of the replica that the change stream builds: what differs from the
source, who changed groups, which answers waited for their parents, and which
score rows changed between two refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.plans.cdc import position
from scoreline.specs import TableSpec


def group_changes(history: DataFrame) -> DataFrame:
    """One row per event of the users history that puts its user in another group.

    Events are taken in log order, so an old insert that is delivered again after
    a delete stands beside the first one and changes nothing. What was before a user's
    first event is told by that event.
    """
    log = Window.partitionBy("userId").orderBy(position())
    deleted = F.col("op") == "d"
    told = F.when(deleted, F.col("groupId")).otherwise(F.col("before.groupId"))
    rows = history.withColumn("new_groupId", F.when(~deleted, F.col("groupId")))
    rows = rows.withColumn("earlier", F.lag(F.struct("new_groupId")).over(log))
    old = F.when(F.col("earlier").isNull(), told).otherwise(F.col("earlier.new_groupId"))
    return (
        rows.withColumn("old_groupId", old)
        .where(~F.col("old_groupId").eqNullSafe(F.col("new_groupId")))
        .select("userId", "old_groupId", "new_groupId", "op", "timestamp", "partition", "offset")
    )


def paired_rows(source: DataFrame, state: DataFrame, spec: TableSpec) -> DataFrame:
    """The row of each key in the source and in the state, null where there is none.

    Both sides are reduced together by a partial aggregate. Rows of a table without a key pair by all their columns.
    """
    others = [c for c in spec.columns if c not in spec.identity]
    row = F.struct(F.lit(True).alias("held"), *others)
    both = source.withColumn("_side", F.lit("source")).unionByName(state.withColumn("_side", F.lit("state")))
    return both.groupBy(*spec.identity).agg(*[F.max(F.when(F.col("_side") == side, row)).alias(side) for side in ("source", "state")])


def difference_counts(pairs: DataFrame, table_name: str) -> DataFrame:
    """One row of counts over ``paired_rows``."""
    source, state = F.col("source").isNotNull(), F.col("state").isNotNull()
    return pairs.agg(
        F.count_if(source).alias("source_rows"),
        F.count_if(state).alias("state_rows"),
        F.count_if(source & ~state).alias("missing_rows"),
        F.count_if(state & ~source).alias("extra_rows"),
        F.count_if(source & state & (F.col("source") != F.col("state"))).alias("changed_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def arrivals(history: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """When each row (or key) first arrived, and whether it is in the current table: columns, arrived, live."""
    came = history.where("op != 'd'").select(*columns, F.col("timestamp").alias("arrived"), F.lit(False).alias("live"))
    now = current.select(*columns, F.lit(None).cast("timestamp").alias("arrived"), F.lit(True).alias("live"))
    return came.unionByName(now).groupBy(*columns).agg(F.min("arrived").alias("arrived"), F.max("live").alias("live"))


def late_parents(answers: DataFrame, parents: DataFrame, parent_table: str, key: str) -> DataFrame:
    """Current answers whose parent is missing or arrived after them; both inputs come from ``arrivals``."""
    rows = answers.where("live").withColumnRenamed("arrived", "answer_arrived").drop("live")
    joined = rows.join(parents.select(key, F.col("arrived").alias("parent_arrived"), F.col("live").alias("parent_live")), key, "left")
    wait = F.greatest(F.lit(0), F.unix_millis("parent_arrived") - F.unix_millis("answer_arrived"))
    return (
        joined.withColumn("still_missing", ~F.coalesce("parent_live", F.lit(False)))
        .where(F.col("still_missing") | (F.col("parent_arrived") > F.col("answer_arrived")))
        .select(
            F.lit(parent_table).alias("parent_table"),
            "activityId", "userId", "scoreOfAccuracy", "answerDatetime", "approved", "answer_arrived", "parent_arrived",
            F.when(F.col("parent_arrived").isNotNull(), wait).cast("long").alias("wait_ms"),
            "still_missing",
        )
    )


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two round score views whose rank or score (to 6 decimals) differs, with both values."""
    key = ["userId", "roundId"]
    sides = [view.select(*key, F.col("roundScore").alias(f"{side}_roundScore"), F.col("rank").alias(f"{side}_rank")) for side, view in (("old", old), ("new", new))]
    same = F.round("old_roundScore", 6).eqNullSafe(F.round("new_roundScore", 6)) & F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return sides[0].join(sides[1], key, "full").where(~same).select(*key, "old_roundScore", "new_roundScore", "old_rank", "new_rank")
