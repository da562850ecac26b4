"""Serving rows: the top of each ranking as key/value hashes.

A hash is one cache key with several fields; we store it in long form, one
row per (cache_key, field, value), skipping null values. Keys:

* ``userScores:{roundId}:{rank}:{userId}`` for the best rows of user_scores
  (ordered by rank, roundId, userId);
* ``groupScores:{rank}:{groupId}`` for the best rows of group_scores
  (ordered by rank, groupId).

Nested values (the key struct, the embedded round row) are JSON text with
nulls kept; numbers are plain decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.ranking import top_n

CACHE_TOP_N = 100
USER_NAMESPACE = "userScores"
GROUP_NAMESPACE = "groupScores"
JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def decimal_text(col: Column) -> Column:
    """A number as plain decimal text (no exponent, no trailing zeros), with every digit of the double."""
    text = col.cast("double").cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", n) for n in (1, 2, 3, 4))
    digits, power = F.concat(first, rest), exponent.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(sign, F.rpad(digits, power + 1, "0"), F.lit("."), F.substring(digits, power + 2, F.length(digits)), F.lit("0"))
    plain = F.when(power < 0, small).when(power >= 0, large).otherwise(text)
    return F.regexp_replace(plain, r"\.?0+$", "")


def integer_text(col: Column) -> Column:
    return col.cast("long").cast("string")


def _long_form(df: DataFrame, key: Column, fields: list[tuple[str, Column]]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields])
    exploded = df.select(key.alias("cache_key"), F.explode(pairs).alias("_f"))
    return exploded.select("cache_key", "_f.field", "_f.value").where(F.col("value").isNotNull())


def user_hashes(user_scores_df: DataFrame, n: int = CACHE_TOP_N, per_round: bool = False) -> DataFrame:
    """Hashes of the best ``n`` rows, or with ``per_round`` of the best ``n`` of every round."""
    if per_round:
        # Spark keeps the first n rows of a round in each task before it moves any.
        place = F.row_number().over(Window.partitionBy("roundId").orderBy("rank", "userId"))
        best = user_scores_df.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")
    else:
        best = top_n(user_scores_df, n, [F.col("rank"), F.col("roundId"), F.col("userId")])
    key = F.concat_ws(
        ":", F.lit(USER_NAMESPACE), integer_text(F.col("roundId")), integer_text(F.col("rank")),
        integer_text(F.col("userId")),
    )
    round_row = F.struct(
        F.struct("userId", "roundId").alias("_id"),
        "roundName",
        "roundScore",
        F.col("round_rank").alias("rank"),
    )
    return _long_form(
        best,
        key,
        [
            ("_id", F.to_json(F.struct("userId", "roundId", "groupId"), JSON_KEEP_NULLS)),
            ("groupName", F.col("groupName")),
            ("userName", F.col("userName")),
            ("image", F.col("image")),
            ("round", F.to_json(round_row, JSON_KEEP_NULLS)),
            ("roundScore", decimal_text(F.col("roundScore"))),
            ("rank", integer_text(F.col("rank"))),
        ],
    )


def group_hashes(group_scores_df: DataFrame, n: int = CACHE_TOP_N) -> DataFrame:
    best = top_n(group_scores_df, n, [F.col("rank"), F.col("groupId")])
    key = F.concat_ws(":", F.lit(GROUP_NAMESPACE), integer_text(F.col("rank")), integer_text(F.col("groupId")))
    return _long_form(
        best,
        key,
        [
            ("_id", F.to_json(F.struct("groupId"), JSON_KEEP_NULLS)),
            ("groupScore", decimal_text(F.col("groupScore"))),
            ("rank", integer_text(F.col("rank"))),
        ],
    )
