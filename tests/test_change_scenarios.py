"""Change scenarios through the streaming ingest: deletes, tombstones,
corrections, key collisions, late redelivery, group moves, weight changes and
malformed messages. All messages are made up for the test; they arrive as two
file drops, so two micro-batches."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreline.plans import scores
from scoreline.sources.tables import read_broker_stream
from scoreline.streaming.ingest import IngestJob, IngestLayout
from scoreline.streaming.refresh import state_tables
from scoreline.specs import ANSWERS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
KEYS = {"groups": "groupId", "users": "userId", "rounds": "roundId", "activities": "activityId"}


class Messages:
    def __init__(self):
        self.rows = []
        self.lsn = 0
        self.positions = {}

    def event(self, table, op, before=None, after=None, at=None):
        """Append an event; ``at`` reuses an earlier log position (a redelivery)."""
        if at is None:
            self.lsn += 1
        n = self.lsn if at is None else at
        lsn = f"{n:08x}:00000000:0000"
        payload = {"before": before, "after": after, "op": op, "ts_ms": 1772323200000 + n,
                   "source": {"ts_ms": 1772323200000 + n, "commit_lsn": lsn, "change_lsn": lsn,
                              "event_serial_no": 1, "table": table}, "transaction": None}
        image = before if op == "d" else after
        k = None if table == "answers" else json.dumps({KEYS[table]: image[KEYS[table]]})
        self.raw(table, json.dumps({"payload": payload}), k)

    def raw(self, table, value, key=None):
        n = len(self.rows)
        self.rows.append({
            "key": key.encode() if key else None,
            "value": value.encode() if value is not None else None,
            "topic": f"qz.quizdb.dbo.{table}", "partition": 0, "offset": n,
            "timestamp": T0 + dt.timedelta(seconds=n),
        })

    def drop(self, folder, name):
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                            ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
        pq.write_table(pa.Table.from_pylist(self.rows, schema=schema), os.path.join(folder, name))
        self.rows = []


def ans(a, u, s, minute, ok="True"):
    return {"activityId": a, "userId": u, "scoreOfAccuracy": s,
            "answerDatetime": 1772323200000 + minute * 60000, "approved": ok}


def base(m):
    for g, n in [(0, "Evens"), (1, "Odds"), (2, "Empty")]:
        m.event("groups", "r", after={"groupId": g, "groupName": n})
    for u, g in [(1, 1), (2, 0), (3, 1), (4, 0), (5, 9), (6, 0)]:
        m.event("users", "r", after={"userId": u, "groupId": g, "userName": f"User {u}", "image": None})
    for r, n, b in [(10, "First", 2.0), (20, "Second", None), (30, "Third", 5.0)]:
        m.event("rounds", "r", after={"roundId": r, "roundName": n, "roundScoreBonus": b})
    for a, r, w in [(101, 10, 1.0), (102, 10, 3.0), (201, 20, 2.0), (301, 30, 0.0), (302, 30, 1.0)]:
        m.event("activities", "r", after={"activityId": a, "roundId": r, "activityWeight": w})
    for i, (a, u, s, ok) in enumerate([(101, 1, 50.0, "True"), (101, 1, 80.0, "False"), (102, 1, 40.0, "True"),
                                       (101, 2, 50.0, "True"), (101, 3, None, "False"), (102, 3, 60.0, "True"),
                                       (101, 5, 100.0, "True"), (201, 1, 70.0, "True"), (201, 2, 0.0, "False"),
                                       (301, 4, 90.0, "True")]):
        m.event("answers", "c", after=ans(a, u, s, i, ok))
        m.positions[(a, u, s)] = m.lsn


def ingest(spark, folder):
    job = IngestJob(spark, IngestLayout(os.path.join(folder, "out")))
    job.run(read_broker_stream(spark, os.path.join(folder, "landing"), max_files_per_trigger=1))
    return job


@pytest.fixture(scope="module")
def run_a(spark):
    folder = tempfile.mkdtemp(prefix="scenario-")
    os.makedirs(os.path.join(folder, "landing"))
    m = Messages()
    base(m)
    m.drop(os.path.join(folder, "landing"), "drop-0.parquet")
    eighty = ans(101, 1, 80.0, 1, "False")
    m.event("answers", "d", before=eighty)
    m.raw("answers", None)  # tombstone after a delete
    m.event("answers", "c", after=ans(1, 23, 5.0, 99))
    m.event("answers", "c", after=ans(12, 3, 5.0, 99))
    sixth = ans(101, 2, 50.0, 3)
    m.event("answers", "d", before=sixth)
    # redelivery of the original insert, with its old log position, after the delete
    m.event("answers", "c", after=sixth, at=m.positions[(101, 2, 50.0)])
    m.raw("answers", "{oops")  # malformed on purpose
    m.raw("answers", json.dumps({"schema": {"type": "struct"}}))  # JSON without a payload, made up
    valid = json.dumps({"payload": {"op": "c", "after": ans(7, 77, 5.0, 99), "source": {}}})
    m.raw("answers", valid + valid)  # two documents in one message
    m.raw("answers", valid.replace('"', "'"))
    m.raw("answers", "  ")
    m.drop(os.path.join(folder, "landing"), "drop-1.parquet")
    return ingest(spark, folder)


def _answers(job):
    return {tuple(r) for r in job.current(ANSWERS).select("activityId", "userId", "scoreOfAccuracy").collect()}


def test_delete_tombstone_collision_and_late_redelivery(run_a):
    got = _answers(run_a)
    assert (101, 1, 80.0) not in got and (101, 1, 50.0) in got
    assert (1, 23, 5.0) in got and (12, 3, 5.0) in got
    assert (101, 2, 50.0) not in got
    assert all(None not in (a, u) for a, u, _ in got)
    rounds = scores.leaderboard(state_tables(run_a))["round_scores"]
    user1 = rounds.where("userId = 1 AND roundId = 10").collect()[0]
    assert user1["roundScore"] == 85.0


def test_rejects_and_millisecond_times(run_a):
    reasons = sorted(r["reason"] for r in run_a.read_rejects().collect())
    assert reasons == ["bad_envelope", *["bad_json"] * 4]
    assert run_a.current(ANSWERS).where("userId = 77").isEmpty()
    times = {r["answerDatetime"] for r in run_a.current(ANSWERS).where("userId = 23").collect()}
    assert times == {dt.datetime(2026, 3, 1, 1, 39)}
    summary = {r["table_name"]: r for r in run_a.summary().collect()}
    assert summary["answers"]["rejected_rows"] == 5


def test_correction_group_move_and_weight_change(spark):
    folder = tempfile.mkdtemp(prefix="scenario-")
    os.makedirs(os.path.join(folder, "landing"))
    m = Messages()
    base(m)
    m.drop(os.path.join(folder, "landing"), "drop-0.parquet")
    m.event("answers", "u", before=ans(101, 1, 80.0, 1, "False"), after=ans(101, 1, 60.0, 1, "False"))
    m.event("users", "u", before={"userId": 3, "groupId": 1, "userName": "User 3", "image": None},
            after={"userId": 3, "groupId": 0, "userName": "User 3", "image": None})
    m.event("activities", "u", before={"activityId": 102, "roundId": 10, "activityWeight": 3.0},
            after={"activityId": 102, "roundId": 10, "activityWeight": 1.0})
    m.drop(os.path.join(folder, "landing"), "drop-1.parquet")
    job = ingest(spark, folder)
    views = scores.leaderboard(state_tables(job))
    users = {(r["userId"], r["roundId"]): (r["groupId"], r["roundScore"]) for r in views["user_scores"].collect()}
    assert users[(1, 10)] == (1, 100.0)
    assert users[(3, 10)] == (0, 60.0)
    groups = {r["groupId"]: r["groupScore"] for r in views["group_scores"].collect()}
    assert groups == {1: 100.0, 0: 160.0}


def test_epoch_milliseconds_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="scenario-")
    os.makedirs(os.path.join(folder, "landing"))
    m = Messages()
    m.event("answers", "c", after={"activityId": 101, "userId": 1, "scoreOfAccuracy": 80.0,
                                   "answerDatetime": 1700000000997, "approved": "False"})
    m.drop(os.path.join(folder, "landing"), "drop-0.parquet")
    job = ingest(spark, folder)
    (row,) = job.current(ANSWERS).collect()
    assert row["answerDatetime"] == dt.datetime(2023, 11, 14, 22, 13, 20, 997000)
