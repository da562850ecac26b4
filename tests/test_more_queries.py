"""Further queries against SQL of what they return or a brute-force reading."""

import json

import pyarrow.parquet as pq
import pytest

import cdc_brute_force as ref
from compare import assert_same_rows, duck_rows
from conftest import sf_dir
from scoreline.jobs import cdc, scoring
from scoreline.plans.sql import expected_sql

TABLES = ["quiz_groups", "quiz_users", "quiz_rounds", "quiz_activities", "quiz_answers"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_change_capture_lag(spark, dataset):
    path = f"{sf_dir(dataset)}/change_messages.parquet"
    lags = {}
    for m in ref.load(path):
        table = m["topic"].rsplit(".", 1)[-1]
        if not m["topic"].startswith(ref.PREFIX) or table not in ref.TABLES:
            continue
        payload, _ = ref.classify(m)
        if payload is None:
            continue
        broker_ms = int(m["timestamp"].timestamp() * 1000)
        lags.setdefault(table, []).append(broker_ms - (payload.get("source") or {}).get("ts_ms"))
    got = {r["table_name"]: r for r in cdc.change_capture_lag(spark, sf_dir(dataset)).collect()}
    assert set(got) == set(lags)
    for table, values in lags.items():
        assert got[table]["events"] == len(values)
        assert got[table]["max_lag_ms"] == max(values)
        assert abs(got[table]["mean_lag_ms"] - sum(values) / len(values)) < 1e-6 * max(1.0, abs(sum(values) / len(values)))


def _split_sql(condition: str) -> str:
    return expected_sql("round_scores").replace(
        "FROM quiz_answers", f"FROM (SELECT * FROM quiz_answers WHERE {condition})"
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_result_merge(spark, dataset):
    base = sf_dir(dataset)
    cols, stored = duck_rows(base, _split_sql("answerDatetime < TIMESTAMP '2026-06-01 00:00:00'"), TABLES)
    _, new = duck_rows(base, _split_sql("answerDatetime >= TIMESTAMP '2026-06-01 00:00:00'"), TABLES)
    merged = {(r[0], r[1]): r for r in stored}
    merged.update({(r[0], r[1]): r for r in new})
    assert_same_rows(scoring.result_merge(spark, base), cols, list(merged.values()))


def test_round_activity_documents(spark):
    base = sf_dir("odd")
    rounds = pq.read_table(f"{base}/quiz_rounds.parquet").to_pylist()
    acts = pq.read_table(f"{base}/quiz_activities.parquet").to_pylist()
    got = {r["roundId"]: sorted((a["activityId"], a["activityWeight"] if a["activityWeight"] is not None else -1.0)
                                for a in r["activities"])
           for r in scoring.round_activity_documents(spark, base).collect()}
    want = {r["roundId"]: sorted((a["activityId"], a["activityWeight"] if a["activityWeight"] is not None else -1.0)
                                 for a in acts if a["roundId"] == r["roundId"]) for r in rounds}
    assert got == want
