"""Score and cache refresh, batch by batch.

* ``ScoreRefresher`` recomputes the four score views from a set of base
  tables and stores them in dependency order (activity, round, user, group),
  replacing each stored view whole, then publishes an execution-time notice.
* ``CacheRefresher`` rebuilds the serving hashes from the stored views and
  replaces each namespace, then publishes its own notice.
* ``ScoreRefreshJob`` and ``CacheRefreshJob`` are the streaming triggers: each
  reads a notice stream and runs one refresh per micro-batch that holds at least
  one notice it waits for, however many it holds. Scores wait for ingest
  notices, the cache for those of refreshed scores.
* ``IncrementalRoundScores`` keeps a stored round score table current after
  every ingest micro-batch by recomputing only the rounds the batch touched;
  ``IncrementalLeaderboard`` does the same for the user and group
  leaderboards and the cache.

Ranking needs the whole of a round, which a streaming aggregation cannot give
(rank is rejected on streaming plans), so all recomputation happens on batch
DataFrames inside ``foreachBatch``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreline.plans import scores
from scoreline.plans.serving import GROUP_NAMESPACE, USER_NAMESPACE, group_hashes, user_hashes
from scoreline.sinks.files import path_exists
from scoreline.sinks.notices import CACHE_TOPIC, SCORES_TOPIC, NoticeLog
from scoreline.sinks.serving import ServingTable
from scoreline.session import scratch_scope
from scoreline.sinks.keyed import KeyedTable, replace_matching
from scoreline.sinks.stored import ScoreStore
from scoreline.sources.tables import QuizTables
from scoreline.specs import ACTIVITIES, ANSWERS, ROUNDS

INGEST_NOTICE_TOPICS = tuple(f"ingest.{t}" for t in ("groups", "users", "rounds", "activities", "answers"))


class ScoreRefresher:
    def __init__(self, spark: SparkSession, store_root: str, notices: NoticeLog):
        self.spark = spark
        self.store = ScoreStore(spark, store_root)
        self.notices = notices

    def refresh(self, tables: QuizTables, token: str) -> dict[str, DataFrame]:
        started = time.perf_counter()
        acts = self.store.replace_view("activity_scores", scores.activity_scores(tables.answers, tables.activities))
        rounds = self.store.replace_view("round_scores", scores.round_scores(acts, tables.rounds))
        users = self.store.replace_view("user_scores", scores.user_scores(rounds, tables.users, tables.groups))
        groups = self.store.replace_view("group_scores", scores.group_scores(users))
        micros = (time.perf_counter() - started) * 1_000_000
        self.notices.publish_execution_time(SCORES_TOPIC, micros, f"scores-{token}")
        return {"activity_scores": acts, "round_scores": rounds, "user_scores": users, "group_scores": groups}


class CacheRefresher:
    def __init__(self, spark: SparkSession, serving_root: str, notices: NoticeLog, per_round: bool = False):
        self.serving = ServingTable(spark, serving_root)
        self.notices = notices
        self.per_round = per_round

    def refresh(self, user_scores_df: DataFrame, group_scores_df: DataFrame, token: str) -> None:
        started = time.perf_counter()
        self.serving.replace(
            {USER_NAMESPACE: user_hashes(user_scores_df, per_round=self.per_round), GROUP_NAMESPACE: group_hashes(group_scores_df)}, token
        )
        micros = (time.perf_counter() - started) * 1_000_000
        self.notices.publish_execution_time(CACHE_TOPIC, micros, f"cache-{token}")


class NoticeJob:
    """A streaming job that refreshes when a micro-batch holds a notice on one of its topics."""

    topics: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.notices = NoticeLog(spark, f"{self.root}/notices")

    def refresh(self, token: str) -> None:
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.where(F.col("topic").isin(*self.topics)).isEmpty():
            return
        with scratch_scope(self.spark):  # what a refresh makes is stored by the end
            self.refresh(str(batch_id))

    def start(self, notice_stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = notice_stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.root}/_checkpoint/refresh"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, notice_stream: DataFrame) -> None:
        self.start(notice_stream).awaitTermination()


class ScoreRefreshJob(NoticeJob):
    """Ingest notices -> the four stored score views."""

    topics = INGEST_NOTICE_TOPICS

    def __init__(self, spark: SparkSession, root: str, tables: Callable[[], QuizTables]):
        super().__init__(spark, root)
        self.tables = tables
        self.scorer = ScoreRefresher(spark, f"{self.root}/scores", self.notices)

    def refresh(self, token: str) -> None:
        self.scorer.refresh(self.tables(), token)


class CacheRefreshJob(NoticeJob):
    """Notices of refreshed scores -> the serving table, from the stored views."""

    topics = (SCORES_TOPIC,)

    def __init__(self, spark: SparkSession, root: str, store: ScoreStore, per_round: bool = False):
        super().__init__(spark, root)
        self.store = store
        self.cacher = CacheRefresher(spark, f"{self.root}/serving", self.notices, per_round)

    def refresh(self, token: str) -> None:
        users = self.store.table("user_scores").read(USER_SCORES_SCHEMA)
        groups = self.store.table("group_scores").read(GROUP_SCORES_SCHEMA)
        self.cacher.refresh(users, groups, token)


def state_tables(job) -> QuizTables:
    """The current-state tables of an ingest job as scoring input."""
    from scoreline.specs import GROUPS, USERS

    return QuizTables(
        groups=job.current(GROUPS),
        users=job.current(USERS),
        rounds=job.current(ROUNDS),
        activities=job.current(ACTIVITIES),
        answers=job.current(ANSWERS),
    )


ROUND_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("roundName", T.StringType()),
        T.StructField("roundScore", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("roundId", T.LongType()),
    ]
)


ACTIVITY_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("activityId", T.LongType()),
        T.StructField("activityScore", T.DoubleType()),
        T.StructField("activityWeight", T.DoubleType()),
        T.StructField("roundId", T.LongType()),
    ]
)
PLACES_SCHEMA = T.StructType([T.StructField("activityId", T.LongType()), T.StructField("roundId", T.LongType())])


class IncrementalRoundScores:
    """Ingest hook keeping ``<path>`` (partitioned by roundId) equal to
    round_scores over the current state after every micro-batch.

    A batch touches the rounds named by its rounds events and its activities
    events, the rounds of the activities its answers events name, and both rounds
    of every activity that isn't where it was at the last update. Where that was is
    stored beside the scores, since events needn't tell it. Only those rounds are recomputed (every user of a
    round is needed, because ranks are relative) and only their partitions are
    replaced; a touched round left without rows gets an empty partition. The activity
    scores behind them are stored in the same way, in ``activity_scores`` beside ``<path>``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.activities_path = f"{self.path.rpartition('/')[0]}/activity_scores"
        self.places = KeyedTable(spark, f"{self.path}-activities", replace_matching(["activityId"]))

    def read(self) -> DataFrame:
        return self.spark.read.schema(ROUND_SCORES_SCHEMA).parquet(self.path).select(
            "userId", "roundId", "roundName", "roundScore", "rank"
        )

    def activity_scores(self) -> DataFrame:
        return self.spark.read.schema(ACTIVITY_SCORES_SCHEMA).parquet(self.activities_path)

    def _touched_rounds(self, job, batch_id: int, activities_now: DataFrame) -> list[int]:
        def batch_history(spec):
            return job.read_history(spec).where(F.col("batch_id") == batch_id)

        rounds = batch_history(ROUNDS).select("roundId")
        acts = batch_history(ACTIVITIES)
        act_rounds = acts.select("roundId").unionByName(acts.select(F.col("before.roundId").alias("roundId")))
        answers = batch_history(ANSWERS)
        answer_acts = answers.select("activityId").unionByName(
            answers.select(F.col("before.activityId").alias("activityId"))
        )
        answer_rounds = answer_acts.join(activities_now.select("activityId", "roundId"), "activityId").select("roundId")
        moved = self._moved(activities_now)
        moved_rounds = moved.select("roundId").unionByName(moved.select(F.col("was").alias("roundId")))
        touched = rounds.unionByName(act_rounds).unionByName(answer_rounds).unionByName(moved_rounds).where(F.col("roundId").isNotNull())
        # Bounded by the number of rounds, a small dimension.
        return sorted({r[0] for r in touched.distinct().collect()})

    def update(self, job, batch_id: int, tables: QuizTables) -> list[int] | None:
        """Bring the table up to date; returns the rounds rewritten, or None
        when the whole table was written."""
        if not path_exists(self.spark, self.path):
            acts = scores.activity_scores(tables.answers, tables.activities)
            write_by_round(self.spark, acts, self.activities_path, ACTIVITY_SCORES_SCHEMA, None)
            full = scores.round_scores(self.activity_scores(), tables.rounds)
            write_by_round(self.spark, full, self.path, ROUND_SCORES_SCHEMA, None)
            self._remember(tables)
            return None
        touched = self._touched_rounds(job, batch_id, tables.activities)
        if touched:
            acts = tables.activities.where(F.col("roundId").isin(touched))
            answers = tables.answers.join(acts.select("activityId"), "activityId", "left_semi")
            rounds = tables.rounds.where(F.col("roundId").isin(touched))
            write_by_round(self.spark, scores.activity_scores(answers, acts), self.activities_path, ACTIVITY_SCORES_SCHEMA, touched)
            stored = self.activity_scores().where(F.col("roundId").isin(touched))
            fresh = scores.round_scores(stored, rounds)
            write_by_round(self.spark, fresh, self.path, ROUND_SCORES_SCHEMA, touched)
            self._remember(tables)
        return touched

    def _moved(self, activities_now: DataFrame) -> DataFrame:
        """Activities that aren't in the round they were in (``was``) at the last update; gone ones have none."""
        was = self.places.read(PLACES_SCHEMA).withColumnRenamed("roundId", "was")
        return was.join(activities_now.select("activityId", "roundId"), "activityId", "full").where(~F.col("was").eqNullSafe(F.col("roundId")))

    def _remember(self, tables: QuizTables) -> None:
        """Store the rounds of activities that moved, after the scores: a batch that is redone finds the same moves."""
        moved = self._moved(tables.activities).select("activityId", "roundId")
        if not moved.isEmpty():
            self.places.merge(moved)

    def __call__(self, job, batch: DataFrame, batch_id: int) -> None:
        self.update(job, batch_id, state_tables(job))


def write_by_round(
    spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, rounds: list[int] | None
) -> None:
    """Write a table partitioned by roundId: the whole table when ``rounds`` is
    None, else only those rounds' partitions (a round left without rows gets
    an empty partition). The rows are materialized first, so the write never
    reads the folder it replaces."""
    from scoreline.session import materialize

    cols = [f.name for f in schema.fields]
    rows = materialize(df.select(*cols))
    mode = "static" if rounds is None else "dynamic"
    # One file per round, large rounds split.
    rows.hint("rebalance", "roundId").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("roundId").parquet(path)
    if rounds is None:
        return
    present = {r[0] for r in rows.select("roundId").distinct().collect()}
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "roundId"]))
    for round_id in rounds:
        folder = f"{path}/roundId={round_id}"
        if round_id not in present and path_exists(spark, folder):
            empty.coalesce(1).write.mode("overwrite").parquet(folder)


USER_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("groupId", T.LongType()),
        T.StructField("groupName", T.StringType()),
        T.StructField("userName", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("roundName", T.StringType()),
        T.StructField("roundScore", T.DoubleType()),
        T.StructField("round_rank", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("roundId", T.LongType()),
    ]
)
GROUP_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("groupId", T.LongType()),
        T.StructField("groupScore", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
GROUP_ROUND_SCHEMA = T.StructType(
    [
        T.StructField("groupId", T.LongType()),
        T.StructField("scaled_sum", T.LongType()),
        T.StructField("roundId", T.LongType()),
    ]
)
USER_COLUMNS = ["userId", "roundId", "groupId", "groupName", "userName", "image", "roundName", "roundScore",
                "round_rank", "rank"]


class IncrementalLeaderboard:
    """Ingest hook keeping round, user and group leaderboards (and the cache)
    current after every micro-batch without recomputing untouched rounds.

    * round_scores: as ``IncrementalRoundScores``.
    * user_scores (partitioned by roundId): recomputed for the rounds whose
      round scores changed, and for every round holding a row of a user whose
      user row changed or whose group changed (a moved, renamed or deleted
      group changes its members' rows and the round's re-ranking).
    * group totals: exact per-(group, round) partial sums are kept by round,
      so the group leaderboard is a small sum over rounds, not a pass over
      all user rows.
    """

    def __init__(self, spark: SparkSession, root: str, with_cache: bool = True):
        self.spark = spark
        root = root.rstrip("/")
        self.rounds = IncrementalRoundScores(spark, f"{root}/scores/round_scores")
        self.users_path = f"{root}/scores/user_scores"
        self.group_round_path = f"{root}/scores/group_round_sums"
        self.groups_path = f"{root}/scores/group_scores"
        self.notices = NoticeLog(spark, f"{root}/notices")
        self.cacher = CacheRefresher(spark, f"{root}/serving", self.notices) if with_cache else None

    def user_scores(self) -> DataFrame:
        return self.spark.read.schema(USER_SCORES_SCHEMA).parquet(self.users_path).select(*USER_COLUMNS)

    def group_scores(self) -> DataFrame:
        return self.spark.read.parquet(self.groups_path)

    def _rounds_of_changed_users(self, job, batch_id: int, tables: QuizTables) -> list[int]:
        from scoreline.specs import GROUPS, USERS

        users = job.read_history(USERS).where(F.col("batch_id") == batch_id)
        groups = job.read_history(GROUPS).where(F.col("batch_id") == batch_id).select("groupId")
        members = tables.users.join(groups, "groupId", "left_semi").select("userId")
        changed = users.select("userId").unionByName(members).where(F.col("userId").isNotNull()).distinct()
        # Current round scores hold every row a changed user can have in the
        # leaderboard, including users that had none before (a late user row).
        hit = self.rounds.read().join(changed, "userId", "left_semi").select("roundId").distinct()
        # Bounded by the number of rounds.
        return [r[0] for r in hit.collect()]

    def __call__(self, job, batch: DataFrame, batch_id: int) -> None:
        started = time.perf_counter()
        tables = state_tables(job)
        touched = self.rounds.update(job, batch_id, tables)
        round_rows = self.rounds.read()
        if touched is None or not path_exists(self.spark, self.users_path):
            users = scores.user_scores(round_rows, tables.users, tables.groups)
            write_by_round(self.spark, users, self.users_path, USER_SCORES_SCHEMA, None)
            sums = self._group_round_sums(self.user_scores())
            write_by_round(self.spark, sums, self.group_round_path, GROUP_ROUND_SCHEMA, None)
        else:
            rounds = sorted(set(touched) | set(self._rounds_of_changed_users(job, batch_id, tables)))
            if rounds:
                subset = round_rows.where(F.col("roundId").isin(rounds))
                users = scores.user_scores(subset, tables.users, tables.groups)
                write_by_round(self.spark, users, self.users_path, USER_SCORES_SCHEMA, rounds)
                fresh = self.user_scores().where(F.col("roundId").isin(rounds))
                write_by_round(self.spark, self._group_round_sums(fresh), self.group_round_path, GROUP_ROUND_SCHEMA, rounds)
        self._write_groups()
        micros = (time.perf_counter() - started) * 1_000_000
        self.notices.publish_execution_time(SCORES_TOPIC, micros, f"scores-{batch_id}")
        if self.cacher is not None:
            self.cacher.refresh(self.user_scores(), self.group_scores(), str(batch_id))

    @staticmethod
    def _group_round_sums(user_rows: DataFrame) -> DataFrame:
        from scoreline.functions.numeric import exact_sum

        return user_rows.groupBy("groupId", "roundId").agg(
            exact_sum(F.col("roundScore"), scores.SCORE_DECIMALS).alias("scaled_sum")
        )

    def _write_groups(self) -> None:
        from scoreline.functions.numeric import from_fixed_point
        from scoreline.operators.ranking import competition_rank

        sums = self.spark.read.schema(GROUP_ROUND_SCHEMA).parquet(self.group_round_path)
        totals = sums.groupBy("groupId").agg(F.sum("scaled_sum").alias("_g"))
        scored = totals.select("groupId", from_fixed_point(F.col("_g"), scores.SCORE_DECIMALS).alias("groupScore"))
        ranked = competition_rank(scored, "groupScore", [], "rank", scores.SCORE_DECIMALS)
        ranked.select("groupId", "groupScore", "rank").write.mode("overwrite").parquet(self.groups_path)
