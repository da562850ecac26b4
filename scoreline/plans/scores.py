"""The score views: activity, round, user and group leaderboards.

For user u, activity a, round r and group g:

* best(u, a)          highest non-null accuracy over all attempts;
* activityScore(u, a) best(u, a) x weight(a), null if either is null;
* S(u, r), W(u, r)    exact sums of activityScore and weight over the
                      activities of r that u answered (0 when nothing sums);
* roundScore(u, r)    0 if S = 0 or W = 0, else (S / W) x bonus(r);
* groupScore(g)       exact sum of the group's round scores.

Every aggregation runs before the join it feeds (Catalyst does not push an
aggregate below a join), so the large answers table is reduced to one row per
(user, activity) before it meets the dimension tables. Ranks use the
skew-safe ``competition_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.numeric import exact_sum, from_fixed_point, guarded_ratio
from scoreline.operators.dedup import best_per_key
from scoreline.operators.lookup import lookup_nested
from scoreline.operators.ranking import competition_rank
from scoreline.operators.validity import in_force, time_span, versions
from scoreline.plans.cdc import position
from scoreline.sources.tables import QuizTables

SCORE_DECIMALS = 6


def best_attempts(answers: DataFrame) -> DataFrame:
    """Highest accuracy per (userId, activityId); null when every attempt is null."""
    return answers.groupBy("userId", "activityId").agg(F.max("scoreOfAccuracy").alias("best"))


def activity_scores(answers: DataFrame, activities: DataFrame) -> DataFrame:
    """Weighted best attempt per user and answered activity (known activities only)."""
    best = best_attempts(answers)
    acts = activities.select("activityId", "roundId", "activityWeight")
    return best.join(acts, "activityId", "inner").select(
        "userId",
        "activityId",
        "roundId",
        (F.col("best") * F.col("activityWeight")).alias("activityScore"),
        "activityWeight",
    )


def round_sums(activity_scores_df: DataFrame) -> DataFrame:
    """Exact S and W per (userId, roundId) as scaled longs."""
    return activity_scores_df.groupBy("userId", "roundId").agg(
        exact_sum(F.col("activityScore"), SCORE_DECIMALS).alias("_s"),
        exact_sum(F.col("activityWeight"), SCORE_DECIMALS).alias("_w"),
    )


def unranked_round_scores(activity_scores_df: DataFrame, rounds: DataFrame) -> DataFrame:
    """Weighted mean x bonus per user and known round."""
    sums = round_sums(activity_scores_df)
    joined = sums.join(rounds.select("roundId", "roundName", "roundScoreBonus"), "roundId", "inner")
    return joined.select(
        "userId",
        "roundId",
        "roundName",
        guarded_ratio(F.col("_s"), F.col("_w"), F.col("roundScoreBonus")).alias("roundScore"),
    )


def round_scores(activity_scores_df: DataFrame, rounds: DataFrame) -> DataFrame:
    """Weighted mean x bonus per user and known round, ranked within the round."""
    scored = unranked_round_scores(activity_scores_df, rounds)
    return competition_rank(scored, "roundScore", ["roundId"], "rank", SCORE_DECIMALS).select(
        "userId", "roundId", "roundName", "roundScore", "rank"
    )


def user_scores(round_scores_df: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Per-round leaderboard of users that have a user row and a known group, re-ranked."""
    with_user = round_scores_df.join(users.select("userId", "groupId", "userName", "image"), "userId", "inner")
    with_group = with_user.join(groups.select("groupId", "groupName"), "groupId", "inner")
    base = with_group.select(
        "userId",
        "roundId",
        "groupId",
        "groupName",
        "userName",
        "image",
        "roundName",
        "roundScore",
        F.col("rank").alias("round_rank"),
    )
    return competition_rank(base, "roundScore", ["roundId"], "rank", SCORE_DECIMALS)


def group_scores(user_scores_df: DataFrame) -> DataFrame:
    """Exact sum of members' round scores per group, ranked across all groups."""
    totals = user_scores_df.groupBy("groupId").agg(exact_sum(F.col("roundScore"), SCORE_DECIMALS).alias("_g"))
    scored = totals.select("groupId", from_fixed_point(F.col("_g"), SCORE_DECIMALS).alias("groupScore"))
    return competition_rank(scored, "groupScore", [], "rank", SCORE_DECIMALS).select("groupId", "groupScore", "rank")


def leaderboard(tables: QuizTables) -> dict[str, DataFrame]:
    """All four score views, each built on the previous one."""
    acts = activity_scores(tables.answers, tables.activities)
    rounds_df = round_scores(acts, tables.rounds)
    users_df = user_scores(rounds_df, tables.users, tables.groups)
    groups_df = group_scores(users_df)
    return {
        "activity_scores": acts,
        "round_scores": rounds_df,
        "user_scores": users_df,
        "group_scores": groups_df,
    }


def round_score_breakdown(activity_scores_df: DataFrame, rounds: DataFrame) -> DataFrame:
    """Each activity's contribution to a user's round score, with the round's bonus."""
    return activity_scores_df.join(
        rounds.select("roundId", "roundName", "roundScoreBonus"), "roundId", "inner"
    ).select("userId", "activityId", "roundId", "roundName", "roundScoreBonus", "activityScore", "activityWeight")


def relational_ranking(answers: DataFrame, activities: DataFrame, rounds: DataFrame, users: DataFrame) -> DataFrame:
    """Ranking straight from the base tables, one row per user and answered activity.

    roundScore = bonus x (weight x best) / weight, and 0 when the weight is 0
    or null or when best or bonus is null. Groups are not checked.
    """
    best = best_attempts(answers)
    joined = (
        best.join(activities.select("activityId", "roundId", "activityWeight"), "activityId", "inner")
        .join(rounds.select("roundId", "roundName", "roundScoreBonus"), "roundId", "inner")
        .join(users.select("userId", "userName", "groupId"), "userId", "inner")
    )
    weight = F.col("activityWeight")
    raw = F.try_divide(F.col("roundScoreBonus") * (weight * F.col("best")), F.when(weight != 0, weight))
    scored = joined.select(
        "userId",
        "roundId",
        "roundName",
        F.coalesce(raw, F.lit(0.0)).alias("roundScore"),
        "userName",
        "groupId",
    )
    return competition_rank(scored, "roundScore", ["roundId"], "ranking", SCORE_DECIMALS)


def user_score_documents(user_scores_df: DataFrame) -> DataFrame:
    """The user leaderboard shaped as stored documents: struct key and embedded round row."""
    return user_scores_df.select(
        F.struct("userId", "roundId", "groupId").alias("_id"),
        "groupName",
        "userName",
        "image",
        F.struct(
            F.struct("userId", "roundId").alias("_id"),
            "roundName",
            "roundScore",
            F.col("round_rank").alias("rank"),
        ).alias("round"),
        "roundScore",
        "rank",
    )


def round_activity_documents(rounds: DataFrame, activities: DataFrame) -> DataFrame:
    """Each round with its activities gathered into an array (empty when none).

    Activities are a dimension of a few rows per round, so the per-round array
    stays small; the grouping is done before the join.
    """
    matched = activities.where(F.col("roundId").isNotNull())
    docs = lookup_nested(rounds, matched, "roundId", "roundId", "activities", ["activityId", "activityWeight"])
    return docs.select("roundId", "roundName", "roundScoreBonus", "activities")


def best_attempt_rows(answers: DataFrame) -> DataFrame:
    """The best attempt row per user and activity: highest score, then newest
    (nulls lowest); a partial aggregate, so a heavy user is reduced map-side."""
    best = best_per_key(answers, ["userId", "activityId"], "scoreOfAccuracy", "answerDatetime")
    return best.select("userId", "activityId", "scoreOfAccuracy", "answerDatetime", "approved")


def distinct_answers(answers: DataFrame) -> DataFrame:
    """Answers with exact repeated rows collapsed (nulls compare equal)."""
    return answers.dropDuplicates()


def scores_at_answer_time(answers: DataFrame, activity_history: DataFrame, round_history: DataFrame) -> DataFrame:
    """Round leaderboard under the rules that held when each answer was given.

    An answer takes its weight and round from the activity as it was then, and the bonus from that round as it was then. Of a
    user's answers to an activity the best counts, or the earliest of equally good ones. Terms may have different bonuses, so each is
    multiplied by its own before they are added up; one unknown bonus makes the score unknown.
    """

    def history(rows: DataFrame, key: str, *columns: str) -> DataFrame:
        image = F.struct(*columns)
        before = F.when(F.col("before").isNotNull(), F.struct(*[F.col(f"before.{c}").alias(c) for c in columns]))
        return versions(rows.where(F.col(key).isNotNull()), key, F.col("source_ts_ms"), position(), F.col("op") == "d", image, before)

    timed = answers.where(F.col("answerDatetime").isNotNull()).withColumn("given", F.unix_millis("answerDatetime"))
    timed = timed.select("userId", "activityId", "scoreOfAccuracy", "given")
    span = time_span(timed, "given")
    placed = in_force(timed, "given", span, history(activity_history, "activityId", "roundId", "activityWeight"), "activityId", ["roundId", "activityWeight"])
    ruled = in_force(placed, "given", span, history(round_history, "roundId", "roundScoreBonus"), "roundId", ["roundScoreBonus"])
    best = ruled.groupBy("userId", "activityId").agg(
        F.max(F.struct("scoreOfAccuracy", (-F.col("given")).alias("earliest"), "roundId", "activityWeight", "roundScoreBonus")).alias("best")
    )
    term = F.col("best.scoreOfAccuracy") * F.col("best.activityWeight")
    bonus = F.col("best.roundScoreBonus")
    sums = best.groupBy("userId", F.col("best.roundId").alias("roundId")).agg(
        exact_sum(term, SCORE_DECIMALS).alias("_s"),
        exact_sum(F.col("best.activityWeight"), SCORE_DECIMALS).alias("_w"),
        exact_sum(term * bonus, SCORE_DECIMALS).alias("_b"),
        F.coalesce(F.bool_or(term.isNotNull() & bonus.isNull()), F.lit(False)).alias("_unknown"),
    )
    score = (
        F.when((F.col("_s") == 0) | (F.col("_w") == 0), F.lit(0.0))
        .when(~F.col("_unknown"), F.try_divide(F.col("_b").cast("double"), F.col("_w")))
    )
    scored = sums.select("userId", "roundId", score.alias("roundScore"))
    return competition_rank(scored, "roundScore", ["roundId"], "rank", SCORE_DECIMALS).select("userId", "roundId", "roundScore", "rank")
