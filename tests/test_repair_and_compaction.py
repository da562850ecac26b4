"""Repairing a drifted replica, and merging the files of the history."""

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from cdc_brute_force import answers_state, keyed_state
from conftest import sf_dir

from scoreline.jobs import audit, cdc
from scoreline.sources.replay import land_as_drops
from scoreline.sources.tables import read_broker_dump, read_broker_stream
from scoreline.specs import ANSWERS, QUIZ_TABLES
from scoreline.streaming import compaction
from scoreline.streaming.ingest import IngestJob, IngestLayout


def plain_value(value):
    """Times in whole milliseconds since 1970, and one zero only."""
    if isinstance(value, dt.datetime):
        return (value.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
    return value + 0.0 if isinstance(value, float) else value


def plain_rows(rows):
    return {tuple(map(plain_value, row)) for row in rows}


def image(spec, row):
    """A row as JSON."""
    return row and json.dumps(dict(zip(spec.columns, row, strict=True)), sort_keys=True)


def test_repair(spark):
    folder = sf_dir("sf0.001")
    dump = f"{folder}/change_messages.parquet"
    want = Counter()
    for spec in QUIZ_TABLES:
        source = plain_rows(r.values() for r in pq.read_table(f"{folder}/quiz_{spec.name}.parquet", columns=spec.columns).to_pylist())
        state = plain_rows(answers_state(dump) if spec is ANSWERS else keyed_state(dump, spec.name))
        place = (lambda r: r) if spec is ANSWERS else (lambda r: r[0])
        old, new = {place(r): r for r in state - source}, {place(r): r for r in source - state}
        for key in old.keys() | new.keys():
            op = "u" if key in old and key in new else "d" if key in old else "c"
            want[spec.name, op, image(spec, old.get(key)), image(spec, new.get(key))] += 1
    job = cdc.run_ingest(spark, folder, job="repair")
    rows = audit.repair(spark, folder, job).collect()
    plain = lambda text: text and json.dumps(json.loads(text), sort_keys=True)
    assert want and Counter((r.topic.split(".")[-1], r.op, plain(r.before_json), plain(r.after_json)) for r in rows) == want
    assert audit.repair(spark, folder, job, number=2).count() == 0
    assert job.read_rejects().where("partition < 0").count() == 0


def contents(job, spec):
    rows = job.read_history(spec).drop("batch_id").collect()
    return Counter(str(r) for r in rows)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder, and the change messages in it as five drops."""
    root = str(tmp_path_factory.mktemp("merged"))
    path = land_as_drops(read_broker_dump(spark, f"{sf_dir('sf0.001')}/change_messages.parquet"), f"{root}/landing", 5)
    return root, path


def test_merged_history_is_the_same(spark, landed, monkeypatch):
    root, path = landed
    job = IngestJob(spark, IngestLayout(f"{root}/ingest"))
    job.run(read_broker_stream(spark, path, max_files_per_trigger=1))
    before = {spec.name: contents(job, spec) for spec in QUIZ_TABLES}
    state = {spec.name: sorted(map(str, job.current(spec).collect())) for spec in QUIZ_TABLES}

    # Cut off before the log entry: nothing has changed.
    def cut_off(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr("scoreline.streaming.merges.HistoryMerges.publish", cut_off)
        with pytest.raises(InterruptedError):
            compaction.merge_history(job, ANSWERS)
    assert contents(job, ANSWERS) == before["answers"]

    for _ in range(2):
        for spec in QUIZ_TABLES:
            compaction.merge_history(job, spec)
            assert contents(job, spec) == before[spec.name]
            assert all(r["count"] == 1 for r in compaction.stored_files(job.read_history(spec)).groupBy("ingest_date").count().collect())

    # A batch that is processed again adds no second copy.
    job.process(read_broker_dump(spark, path), 1)
    # Ingest goes on from its checkpoint: the broker delivers an old message again, under a new offset.
    again = read_broker_dump(spark, path).where("topic LIKE '%answers' AND value IS NOT NULL").orderBy("offset").limit(1)
    again.selectExpr("key", "value", "topic", "partition", "offset + 1000000000 AS offset", "timestamp").write.mode("append").parquet(path)
    job.run(read_broker_stream(spark, path, max_files_per_trigger=1))
    assert contents(job, ANSWERS).total() == before["answers"].total() + 1
    compaction.merge_history(job, ANSWERS)
    assert contents(job, ANSWERS).total() == before["answers"].total() + 1
    assert {s.name: sorted(map(str, job.current(s).collect())) for s in QUIZ_TABLES} == state


def test_large_days_take_several_files(spark, landed):
    root, path = landed
    job = IngestJob(spark, IngestLayout(f"{root}/large"), tables=(ANSWERS,))
    job.run(read_broker_stream(spark, path, max_files_per_trigger=1))
    before = contents(job, ANSWERS)
    compaction.merge_history(job, ANSWERS, file_bytes=4000)
    files = compaction.stored_files(job.read_history(ANSWERS)).collect()
    assert contents(job, ANSWERS) == before
    assert len(files) > len({f["ingest_date"] for f in files})
