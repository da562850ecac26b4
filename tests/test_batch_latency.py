"""Delays of micro-batches against a plain reading of the same events and notices."""

import pytest
from conftest import sf_dir

from scoreline.jobs import cdc, notices
from scoreline.operators.asof import earliest_from
from scoreline.plans.notices import stage_timings
from scoreline.sources.tables import read_broker_dump, table_path


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_batches_and_refreshes(spark, name):
    base = sf_dir(name)
    messages = read_broker_dump(spark, table_path(base, notices.NOTICE_DUMP))
    closed = {}
    for r in messages.where("topic LIKE 'ingest.%'").select("topic", "timestamp").distinct().collect():
        closed.setdefault(r["topic"].split(".")[1], []).append(r["timestamp"])
    batches = {}
    for r in cdc.valid_event_times(spark, base).collect():
        end = min((t for t in closed.get(r["table_name"], []) if t >= r["timestamp"]), default=None)
        if end is not None:
            batches.setdefault((r["table_name"], end), []).append(r["commit_ms"])
    timings = stage_timings(messages).where("stage = 'scores'")
    refreshes = timings.selectExpr("unix_micros(timestamp) - coalesce(duration_us, 0) AS start", "unix_micros(timestamp) AS end").collect()
    got = notices.ingest_batch_latency(spark, base).selectExpr("*", "unix_micros(batch_time) AS at", "unix_micros(refreshed_at) AS done").collect()
    assert got and len(got) == len(batches)
    for r in got:
        commits = batches[r["table_name"], r["batch_time"]]
        assert r["events"] == len(commits)
        done = min((x["end"] for x in refreshes if x["start"] >= r["at"]), default=None)
        newest = max((c for c in commits if c is not None), default=None)
        assert r["done"] == done
        assert r["delay_ms"] == (None if done is None or newest is None else done // 1000 - newest)


def test_no_row_goes_through_the_rest_of_its_day(spark):
    times = spark.range(20).selectExpr("timestamp_seconds(id * 20000) AS time")
    marks = times.selectExpr("time", "time AS mark").where("unix_seconds(time) % 60000 = 0")
    found = earliest_from(times, marks, [], "time", "mark")
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    want = {n * 20000: next((m * 20000 for m in range(n, 20) if m % 3 == 0), None) for n in range(20)}
    assert dict(map(tuple, found.selectExpr("unix_seconds(time)", "unix_seconds(mark)").collect())) == want
