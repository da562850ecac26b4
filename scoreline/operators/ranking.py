"""Competition ranking that does not funnel a whole partition into one task.

``rank() OVER (PARTITION BY round ORDER BY score DESC)`` sorts every row of a
round inside a single task, so one large round stalls the job. The rank of a
row only depends on how many rows of its partition score strictly higher, so
we compute it from counts instead:

1. count rows per (partition, rounded score) - a partial aggregation that
   collapses hot scores map-side;
2. inside each (partition, coarse score bucket) take a running total over
   the distinct scores only, so no task holds more than one bucket;
3. take a running total of bucket sizes (one small row per bucket);
4. rank = 1 + rows in higher buckets + rows with a higher score in the same
   bucket; a null score ranks after every number.

Buckets are narrow for low scores and wider for high ones, so there are a few
thousand of them whatever the scores' range.

The rank table has one row per distinct score; it is joined back on
(partition, score). A score that very many rows share is joined in several
parts, so that no task gets all of them. Ties share a rank and leave a gap, as ``rank()`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import materialize

# Rows of one score that a task joins at a time. As each hot score has more, there are few of them.
ROWS_PER_SCORE = 1_000_000
BUCKETS_PER_E_FOLD = 512


def score_bucket(score: Column) -> Column:
    """A bucket number that never falls as the score rises."""
    return F.floor(F.signum(score) * F.log1p(F.abs(score)) * BUCKETS_PER_E_FOLD)


def _null_safe_join(
    left: DataFrame, right: DataFrame, cols: Sequence[str], suffix: str, how: str = "inner"
) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(c + suffix) for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[c + suffix]) for c in cols]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[c + suffix for c in cols])


def competition_rank(
    df: DataFrame,
    score: str | Column,
    partition_by: Sequence[str] = (),
    out: str = "rank",
    decimals: int = 6,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: 1 + rows of the same partition with a strictly greater score.

    Scores are compared after rounding to ``decimals`` places. Null scores come
    last and share 1 + the partition's count of non-null scores. The input is
    read twice (counted, then joined back), so by default it is checkpointed
    first; pass ``materialize_input=False`` when it is already a stored table.
    """
    parts = list(partition_by)
    score_col = F.col(score) if isinstance(score, str) else score
    if not parts:
        whole = df.withColumn("_rank_all", F.lit(0))
        ranked_all = competition_rank(whole, score_col, ["_rank_all"], out, decimals, materialize_input)
        return ranked_all.drop("_rank_all")
    keyed = df.withColumn("_rank_score", F.round(score_col, decimals))
    if materialize_input:
        keyed = materialize(keyed)

    # One row per distinct score; hot scores collapse in the map-side partial aggregate.
    counts = keyed.groupBy(*parts, "_rank_score").agg(F.count(F.lit(1)).alias("_rank_n"))
    counts = counts.withColumn("_rank_bucket", score_bucket(F.col("_rank_score")))
    # Within a (partition, bucket): rows above each distinct score, and the bucket's size.
    in_bucket = Window.partitionBy(*parts, "_rank_bucket")
    above_in_bucket = in_bucket.orderBy(F.col("_rank_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    scored = counts.select(
        *parts,
        "_rank_bucket",
        "_rank_score",
        "_rank_n",
        F.coalesce(F.sum("_rank_n").over(above_in_bucket), F.lit(0)).alias("_rank_above_s"),
        F.sum("_rank_n").over(in_bucket).alias("_rank_bn"),
    )
    # Across buckets: rows in all higher buckets. The null bucket sorts last, so
    # a null score is preceded by every non-null row of its partition.
    buckets = scored.groupBy(*parts, "_rank_bucket").agg(F.max("_rank_bn").alias("_rank_bn"))
    higher = Window.partitionBy(*parts).orderBy(F.col("_rank_bucket").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = buckets.select(
        *parts, "_rank_bucket", F.coalesce(F.sum("_rank_bn").over(higher), F.lit(0)).alias("_rank_above_b")
    )
    rank_table = _null_safe_join(scored, offsets, [*parts, "_rank_bucket"], "_b").select(
        *parts,
        "_rank_score",
        (F.lit(1) + F.col("_rank_above_b") + F.col("_rank_above_s")).cast("int").alias(out),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_rank_n") / ROWS_PER_SCORE))).alias("_rank_deal"),
    )
    # Once stored, its size is known before the join is planned: a small one is broadcast, and the ranked rows needn't be shuffled.
    rank_table = materialize(rank_table)
    # At most one row per ROWS_PER_SCORE rows of the input.
    hot = counts.where(F.col("_rank_n") >= ROWS_PER_SCORE).select(
        *parts, "_rank_score", (F.floor(F.col("_rank_n") / ROWS_PER_SCORE) + 1).alias("_rank_deals")
    )
    dealt = _null_safe_join(keyed, F.broadcast(hot), [*parts, "_rank_score"], "_h", "left").withColumn(
        "_rank_deal", F.pmod(F.xxhash64(*df.columns), F.coalesce("_rank_deals", F.lit(1)))
    )
    ranked = _null_safe_join(dealt, rank_table, [*parts, "_rank_score", "_rank_deal"], "_k")
    return ranked.select(*df.columns, out)


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(n)
