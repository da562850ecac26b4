"""Change ingest: change topics -> rejects, history, current state, notices.

One streaming query reads every table topic (Kafka, or landed broker files
with the same columns) and hands each micro-batch to ``IngestJob.process``,
which writes, in order:

1. rejects  - messages that are not valid envelopes, with their text, partitioned like
              the history;
2. history  - one folder per table, partitioned by ``ingest_date`` (UTC date of
              broker time) and ``batch_id``;
3. state    - one keyed table per table (see ``KeyedTable``);
4. notices  - one row-count notice per table, partitioned by ``batch_id``.

Every write is idempotent per batch id: history, rejects and notices replace
their own ``batch_id`` partitions, and state merges are a max over log
positions. A batch cut off mid-write is therefore redone in full when the
query restarts from its checkpoint, and no row is written twice.

Rows repeated whole in the broker (equal topic, partition and offset) count
once: within a batch by ``dropDuplicates``, across batches by an anti-join
against the history partitions of the same ingest dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions.envelope import change_topic, decode, parse_envelopes, table_of_topic
from scoreline.plans.cdc import (
    DELETED,
    POSITION,
    PRESENT,
    combine_state,
    history_rows,
    history_schema,
    live_rows,
    reduce_state,
    state_rows,
)
from scoreline.session import scratch_scope
from scoreline.sinks.files import path_exists, remove_own_folder
from scoreline.sinks.keyed import KeyedTable
from scoreline.specs import QUIZ_TABLES, TableSpec
from scoreline.streaming.merges import HistoryMerges

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("raw_value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
BROKER_COORDS = ["topic", "partition", "offset"]


@dataclass
class IngestLayout:
    """Where one ingest job keeps its outputs (all under one root)."""

    root: str

    def history(self, spec: TableSpec) -> str:
        return f"{self.root}/history/{spec.name}"

    def state(self, spec: TableSpec) -> str:
        return f"{self.root}/state/{spec.name}"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def notices(self) -> str:
        return f"{self.root}/notices"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint/ingest"


def state_schema(spec: TableSpec) -> T.StructType:
    pos = T.StructType(
        [
            T.StructField("commit_lsn", T.StringType()),
            T.StructField("change_lsn", T.StringType()),
            T.StructField("event_serial_no", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    flag = T.StructField(DELETED if spec.key else PRESENT, T.BooleanType())
    return T.StructType(list(spec.schema.fields) + [T.StructField(POSITION, pos), flag])


@dataclass
class IngestJob:
    spark: SparkSession
    layout: IngestLayout
    tables: Sequence[TableSpec] = QUIZ_TABLES
    topic_prefix: str = "qz.quizdb.dbo."
    after_batch: list[Callable[["IngestJob", DataFrame, int], None]] = field(default_factory=list)
    # Called after each table's history write; the recovery drill uses it to
    # cut a batch off mid-write.
    after_history: Callable[["IngestJob", TableSpec, int], None] | None = None

    # ---------- storage handles ----------
    def state_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.layout.state(spec), combine_state(spec))

    def read_history(self, spec: TableSpec) -> DataFrame:
        path = self.layout.history(spec)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], history_schema(spec))
        return self.merges(spec).visible(self.spark.read.schema(history_schema(spec)).parquet(path))

    def merges(self, spec: TableSpec) -> HistoryMerges:
        return HistoryMerges(self.spark, f"{self.layout.root}/merges/{spec.name}")

    def read_state(self, spec: TableSpec) -> DataFrame:
        """All state rows of a table, tombstones included."""
        return self.state_table(spec).read(state_schema(spec))

    def current(self, spec: TableSpec) -> DataFrame:
        """The table's current rows."""
        return live_rows(self.read_state(spec), spec)

    def read_rejects(self) -> DataFrame:
        if not path_exists(self.spark, self.layout.rejects):
            return self.spark.createDataFrame([], REJECTS_SCHEMA)
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(self.layout.rejects)

    def read_notices(self) -> DataFrame:
        if not path_exists(self.spark, self.layout.notices):
            return self.spark.createDataFrame([], NOTICE_SCHEMA)
        return self.spark.read.schema(NOTICE_SCHEMA).parquet(self.layout.notices)

    # ---------- micro-batch ----------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        try:
            # The tables are independent: they are parsed and written by concurrent
            # Spark jobs, so small tables do not wait on answers.
            with ThreadPoolExecutor(max_workers=len(self.tables)) as pool:
                parsed = list(pool.map(lambda spec: self._parse(spec, batch, batch_id), self.tables))
                self._write_rejects(parsed, batch_id)
                counts = list(pool.map(lambda spec, rows: self._ingest_table(spec, rows, batch_id), self.tables, parsed))
            self._write_notices(counts, batch_id)
            # Hooks write their results before returning, so the scratch
            # copies they checkpoint can go when the batch is done.
            with scratch_scope(self.spark):
                for hook in self.after_batch:
                    hook(self, batch, batch_id)
        finally:
            remove_own_folder(self.spark, f"{self.layout.root}/_staging/batch={batch_id}")

    def _parse(self, spec: TableSpec, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages of one table as history rows, each once. Rejected messages and tombstones have no ``op``.

        They are read from files: a backlog is too large for the executors' caches. Repeats are
        found among typed rows, and only rejected messages keep their text, so what is
        sorted and written is a fraction of the messages. The rows are dealt out before they are
        sorted: a message has few repeats, so dropping them in each input file first would
        sort whole files and leave as many rows.
        """
        topic = change_topic(spec, self.topic_prefix)
        parsed = parse_envelopes(decode(batch.where(F.col("topic") == topic)), spec)
        rejected = F.col("reject_reason").isNotNull()
        valid = parsed.withColumn("env", F.when(~rejected, F.col("env")))
        rows = history_rows(valid, spec, "reject_reason", F.when(rejected, F.col("value_text")).alias("raw_value")).drop("topic")
        place = ["offset", "partition"]
        once = rows.repartition(*place).dropDuplicates(place).withColumn("topic", F.lit(topic))
        return self._stage(once, f"parsed-{spec.name}", batch_id)

    def _ingest_table(self, spec: TableSpec, parsed: DataFrame, batch_id: int) -> DataFrame:
        """History then state for one table; returns its batch row count (lazy)."""
        events = parsed.where(F.col("op").isNotNull()).drop("reject_reason", "raw_value")
        history = self._write_history(spec, events, batch_id)
        if self.after_history is not None:
            self.after_history(self, spec, batch_id)
        self.state_table(spec).merge(reduce_state(state_rows(history, spec), spec))
        return history.groupBy().count().select(F.lit(spec.name).alias("table_name"), "count")

    def _write_rejects(self, parsed: list[DataFrame], batch_id: int) -> None:
        rejects = None
        for p in parsed:
            r = p.where(F.col("reject_reason").isNotNull()).select(
                "topic",
                "partition",
                "offset",
                "timestamp",
                "raw_value",
                F.col("reject_reason").alias("reason"),
                "ingest_date",
            )
            rejects = r if rejects is None else rejects.unionByName(r)
        if path_exists(self.spark, self.layout.rejects):
            rejects = self._without_earlier(rejects, self.read_rejects(), batch_id)
        self._write_by_date(rejects, "rejects", self.layout.rejects, batch_id)

    def _without_earlier(self, rows: DataFrame, stored: DataFrame, batch_id: int) -> DataFrame:
        """Leave out messages that an earlier batch stored.

        The batch's dates (a few days; a long backfill, a few hundred) become a
        literal list, so only those partitions are read.
        """
        dates = [r[0] for r in rows.select("ingest_date").distinct().collect()]
        earlier = stored.where((F.col("batch_id") != batch_id) & F.col("ingest_date").isin(dates))
        return rows.join(earlier.select(*BROKER_COORDS), BROKER_COORDS, "left_anti")

    def _write_by_date(self, rows: DataFrame, name: str, path: str, batch_id: int) -> DataFrame:
        """Replace this batch's part of a table partitioned by date and batch; returns the rows."""
        staged = self._stage(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), name, batch_id)
        # Rebalance by date: one file per date and batch, large dates split.
        (
            staged.hint("rebalance", "ingest_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "batch_id")
            .parquet(path)
        )
        return staged

    def _stage(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write ``rows`` to this batch's staging folder and continue from the copy.

        The rows are computed from earlier output of the same table (to drop
        repeats); staging them first means the table write and everything
        after it read a fixed copy, never the folder being rewritten, and a
        retried batch simply rewrites its staging folder.
        """
        path = f"{self.layout.root}/_staging/batch={batch_id}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _write_history(self, spec: TableSpec, rows: DataFrame, batch_id: int) -> DataFrame:
        path = self.layout.history(spec)
        if path_exists(self.spark, path):
            rows = self._without_earlier(rows, self.read_history(spec), batch_id)
        staged = self._write_by_date(rows, f"history-{spec.name}", path, batch_id)
        return staged.select(*[f.name for f in history_schema(spec).fields])

    def _write_notices(self, counts: list[DataFrame], batch_id: int) -> None:
        union = counts[0]
        for c in counts[1:]:
            union = union.unionByName(c)
        notices = union.coalesce(1).select(
            F.concat(F.lit("ingest."), F.col("table_name")).alias("topic"),
            F.lit(None).cast("string").alias("key"),
            F.col("count").cast("string").alias("value"),
            F.current_timestamp().alias("timestamp"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (
            notices.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.layout.notices)
        )

    # ---------- query ----------
    def start(self, source: DataFrame, available_now: bool = True, name: str | None = None) -> StreamingQuery:
        writer = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.layout.checkpoint)
        )
        if name:
            writer = writer.queryName(name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: DataFrame) -> None:
        """Consume everything available, then stop."""
        query = self.start(source, available_now=True)
        query.awaitTermination()

    # ---------- summaries ----------
    def summary(self) -> DataFrame:
        """Per table: history rows, current state rows, rejected messages."""
        names = self.spark.createDataFrame([(spec.name,) for spec in self.tables], "table_name string")
        history = state = None
        for spec in self.tables:
            h = self.read_history(spec).select(F.lit(spec.name).alias("table_name"))
            c = self.current(spec).select(F.lit(spec.name).alias("table_name"))
            history = h if history is None else history.unionByName(h)
            state = c if state is None else state.unionByName(c)
        rejects = self.read_rejects().select(table_of_topic(F.col("topic")).alias("table_name"))
        out = names
        for df, col in ((history, "history_rows"), (state, "state_rows"), (rejects, "rejected_rows")):
            counts = df.groupBy("table_name").agg(F.count(F.lit(1)).alias(col))
            out = out.join(counts, "table_name", "left")
        return out.select(
            "table_name",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("history_rows", "state_rows", "rejected_rows")],
        )
