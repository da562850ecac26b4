"""How hard activities are once the strength of the players who chose them is allowed for.

A player's best score in an activity is explained as ``m + s + e``: an overall level, the player's strength and the
activity's ease. Sought are the values for which the squared errors, plus the squares of all strengths and
eases, add up to least. There is one such solution, and ``m + e`` is what an average player can expect.

For given activities the best strengths follow at once, which leaves one unknown per activity. These are found by conjugate
gradients: each step sums over the results by player and by activity. Results stay partitioned by player
in the executors, so a step moves only sums, unless there are too many activities to broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.plans.scores import best_attempts
from scoreline.session import materialize, scratch_scope

NEAR_ENOUGH = 1e-10  # the typical change, in points, below which the search ends
MOST_STEPS = 500


def write_difficulty(answers: DataFrame, activities: DataFrame, folder: str) -> None:
    """Write ``activities`` (activityId, players, mean_best, fair_best) and ``players`` (userId, strength) to ``folder``.

    Activities that aren't in ``activities`` don't count, nor do attempts without a score. Both tables are empty if no attempt is left.
    """
    of_user = Window.partitionBy("userId")
    # The player's own term in the sum pulls their strength towards 0.
    over_results = F.count("*").over(of_user) + 1
    with scratch_scope(answers.sparkSession):
        scored = answers.where(F.col("scoreOfAccuracy").isNotNull() & ~F.isnan("scoreOfAccuracy"))
        best = materialize(best_attempts(scored.join(activities.select("activityId"), "activityId", "left_semi")))
        results = best.repartition("userId").sortWithinPartitions("userId").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fair = _fair_best(results, of_user, over_results)
            fair.select("activityId", "players", "mean_best", "fair_best").write.parquet(f"{folder}/activities")
            strength = F.sum(F.col("best") - F.col("fair_best")) / (F.count("*") + 1)
            results.join(fair, "activityId").groupBy("userId").agg(strength.alias("strength")).write.parquet(f"{folder}/players")
        finally:
            results.unpersist()


def _fair_best(results: DataFrame, of_user: Window, over_results) -> DataFrame:
    """activityId, players, mean_best, fair_best, by conjugate gradients scaled by the number of players.

    ``rest`` is what is still unexplained of each activity's sum, and ``move`` the direction of the next step.
    """
    scale = F.col("players") + 1
    expected = F.sum("best").over(of_user) / over_results
    state = materialize(
        results.withColumn("expected", expected)
        .groupBy("activityId")
        .agg(F.count("*").alias("players"), F.avg("best").alias("mean_best"), F.sum(F.col("best") - F.col("expected")).alias("rest"))
        .withColumns({"fair_best": F.lit(0.0), "move": F.col("rest") / scale})
    )
    error = F.sum(F.col("rest") * F.col("rest") / scale).alias("error")
    now = state.agg(error, F.avg("move").alias("mean"), F.count("*").alias("activities")).first()
    left, mean = now["error"], now["mean"]
    for _ in range(MOST_STEPS):
        if not left or left <= now["activities"] * NEAR_ENOUGH**2:
            return state
        by_player = results.join(state.select("activityId", "move"), "activityId").select("activityId", (F.sum("move").over(of_user) / over_results).alias("share"))
        shares = by_player.groupBy("activityId").agg(F.sum("share").alias("share"))
        effect = scale * F.col("move") - F.lit(mean) - F.col("share")
        step = materialize(state.join(shares, "activityId").withColumn("effect", effect).drop("share"))
        length = left / step.agg(F.sum(F.col("move") * F.col("effect"))).first()[0]
        moved = step.withColumns({"fair_best": F.col("fair_best") + length * F.col("move"), "rest": F.col("rest") - length * F.col("effect")})
        after = moved.agg(error, F.avg(F.col("rest") / scale).alias("turn"), F.avg("move").alias("mean")).first()
        keep = after["error"] / left
        left, mean = after["error"], after["turn"] + keep * after["mean"]
        state = moved.withColumn("move", F.col("rest") / scale + keep * F.col("move")).drop("effect")
    raise ArithmeticError(f"activity difficulty is still off after {MOST_STEPS} steps")
