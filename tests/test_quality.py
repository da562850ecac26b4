"""Constraint report against the SQL of what it returns; snapshot events against the rows."""

import json

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duck_rows
from conftest import sf_dir
from scoreline.jobs import quality
from scoreline.plans.sql import expected_sql

TABLES = ["quiz_groups", "quiz_users", "quiz_rounds", "quiz_activities", "quiz_answers"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_constraint_check(spark, dataset):
    base = sf_dir(dataset)
    cols, rows = duck_rows(base, expected_sql("constraint_check"), TABLES)
    assert_same_rows(quality.constraint_check(spark, base), cols, rows)


def test_snapshot_events_round_trip(spark):
    base = sf_dir("odd")
    events = quality.table_snapshot(spark, base).collect()
    for table in ("groups", "users", "rounds", "activities", "answers"):
        rows = pq.read_table(f"{base}/quiz_{table}.parquet").to_pylist()
        mine = [e for e in events if e["topic"] == f"qz.quizdb.dbo.{table}"]
        assert len(mine) == len(rows)
        assert all(e["op"] == "r" for e in mine)
        decoded = sorted((json.dumps(json.loads(e["after_json"]), sort_keys=True) for e in mine))
        expected = []
        for r in rows:
            if table == "answers" and r["answerDatetime"] is not None:
                r = dict(r, answerDatetime=int(r["answerDatetime"].timestamp() * 1000))
            expected.append(json.dumps(r, sort_keys=True))
        assert decoded == sorted(expected)
        if table == "answers":
            assert all(e["key_json"] is None for e in mine)
        else:
            key = {"groups": "groupId", "users": "userId", "rounds": "roundId", "activities": "activityId"}[table]
            assert sorted(json.loads(e["key_json"])[key] for e in mine) == sorted(r[key] for r in rows)
