"""Approximate aggregates for very large rounds and long timing histories.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size sketches
per group and merge them across partitions, so a round holding a third of all
rows costs one sketch, not one sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of percentile_approx is about 1 / accuracy of the group's count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def quantiles(df: DataFrame, group: str, value: str, probes: dict[str, float], cast: str | None = None) -> DataFrame:
    """Exact count and approximate quantiles of non-null ``value`` per ``group``."""
    present = df.where(F.col(value).isNotNull())
    names = list(probes)
    sketch = F.percentile_approx(F.col(value), [probes[n] for n in names], QUANTILE_ACCURACY)
    agg = present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    cols = []
    for i, name in enumerate(names):
        c = F.col("_q")[i]
        cols.append((c.cast(cast) if cast else c).alias(name))
    return agg.select(group, "n", *cols)


def quantiles_by_counts(
    df: DataFrame,
    group: str,
    value: str,
    probes: dict[str, float],
    tolerance: float = 0.01,
    bucket_width: float = 1.0,
) -> DataFrame:
    """Quantiles of heavily tied values (scores) from per-value counts.

    For each probe q the answer is a value v of the group whose count of
    values <= v lies within (q - tolerance) * n and (q + tolerance) * n + 1;
    the largest such v is taken, and when ties leave no such value, the
    smallest v with at least q * n values <= v. The counts come from
    ``cumulative_counts``: one row per distinct value, built map-side, with
    running totals split by value bucket, so a group holding a third of all
    rows is never sorted in one task.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_counts(counts, [group], value, "_n", bucket_width)
    totals = counts.groupBy(group).agg(F.sum("_n").alias("n"))
    rows = cum.join(totals, group)
    aggs = []
    for name, q in probes.items():
        le = F.col("_le")
        n = F.col("n")
        inside = (le >= F.lit(q - tolerance) * n) & (le <= F.lit(q + tolerance) * n + 1)
        aggs.append(
            F.coalesce(
                F.max(F.when(inside, F.col(value))), F.min(F.when(le >= F.lit(q) * n, F.col(value)))
            ).alias(name)
        )
    return rows.groupBy(group).agg(F.first("n").alias("n"), *aggs).select(group, F.col("n").cast("long"), *probes)


def cumulative_counts(
    counts: DataFrame, parts: list[str], value: str, weight: str, bucket_width: float = 1.0
) -> DataFrame:
    """Adds ``_le``: the total ``weight`` of rows of the same partition whose
    value is <= this row's value. ``counts`` has one row per distinct value;
    running totals are taken inside value buckets and across bucket totals."""
    bucketed = counts.withColumn("_cb", F.floor(F.col(value) / F.lit(bucket_width)))
    in_bucket = Window.partitionBy(*parts, "_cb").orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, 0)
    within = bucketed.withColumn("_within", F.sum(weight).over(in_bucket))
    sizes = bucketed.groupBy(*parts, "_cb").agg(F.sum(weight).alias("_bs"))
    lower = Window.partitionBy(*parts).orderBy(F.col("_cb")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_cb", F.coalesce(F.sum("_bs").over(lower), F.lit(0)).alias("_below"))
    joined = within.join(offsets, [*parts, "_cb"])
    return joined.withColumn("_le", F.col("_below") + F.col("_within")).drop("_cb", "_within", "_below")


def players_per_round(answers: DataFrame, activities: DataFrame) -> DataFrame:
    """Approximate distinct users per round over answers of known activities."""
    joined = answers.select("activityId", "userId").join(activities.select("activityId", "roundId"), "activityId", "inner")
    return joined.groupBy("roundId").agg(
        F.approx_count_distinct("userId", DISTINCT_RSD).cast("long").alias("players")
    )


def above_share(user_scores_df: DataFrame) -> DataFrame:
    """(rank - 1) / rows in the round, from the already distributed rank."""
    sizes = user_scores_df.groupBy("roundId").agg(F.count(F.lit(1)).alias("_n"))
    return user_scores_df.join(sizes, "roundId").select(
        "userId", "roundId", ((F.col("rank") - 1) / F.col("_n")).alias("above_share")
    )
