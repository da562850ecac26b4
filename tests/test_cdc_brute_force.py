"""Change-capture jobs against a brute-force reading of the same dumps."""

import datetime as dt

import pytest

import cdc_brute_force as ref
from compare import normalize
from conftest import sf_dir
from scoreline.jobs import cdc

DATASETS = ["sf0.01", "odd"]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("table,job", [
    ("users", cdc.cdc_users_state),
    ("groups", cdc.cdc_groups_state),
    ("rounds", cdc.cdc_rounds_state),
    ("activities", cdc.cdc_activities_state),
])
def test_keyed_state(spark, dataset, table, job):
    path = f"{sf_dir(dataset)}/change_messages.parquet"
    cols = ref.TABLES[table][0]
    got = _rows(job(spark, sf_dir(dataset)), cols)
    assert len(got) == len(set(got))
    assert normalize(got) == normalize(ref.keyed_state(path, table))


@pytest.mark.parametrize("dataset", DATASETS)
def test_answers_state(spark, dataset):
    path = f"{sf_dir(dataset)}/change_messages.parquet"
    cols = ref.TABLES["answers"][0]
    got = _rows(cdc.cdc_answers_state(spark, sf_dir(dataset)), cols)
    assert normalize(got) == normalize(ref.answers_state(path))


@pytest.mark.parametrize("dataset", DATASETS)
def test_as_of(spark, dataset):
    path = f"{sf_dir(dataset)}/change_messages.parquet"
    cut = dt.datetime(2026, 6, 1)
    got = _rows(cdc.answers_as_of(spark, sf_dir(dataset)), ref.TABLES["answers"][0])
    assert normalize(got) == normalize(ref.answers_state(path, cut))
    got = _rows(cdc.users_as_of(spark, sf_dir(dataset)), ref.TABLES["users"][0])
    assert normalize(got) == normalize(ref.keyed_state(path, "users", cut))


@pytest.mark.parametrize("dataset", DATASETS)
def test_ingest_summary_rejects_and_notices(spark, dataset):
    base = sf_dir(dataset)
    path = f"{base}/change_messages.parquet"
    summary = {r["table_name"]: r for r in cdc.cdc_ingest(spark, base).collect()}
    rejects = ref.rejects(path)
    for table in ref.TABLES:
        assert summary[table]["history_rows"] == ref.history_count(path, table)
        expected_state = ref.answers_state(path) if table == "answers" else ref.keyed_state(path, table)
        assert summary[table]["state_rows"] == len(expected_state)
        assert summary[table]["rejected_rows"] == sum(1 for k in rejects if k[0].endswith("." + table))
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in cdc.cdc_rejects(spark, base).collect()}
    assert got == rejects
    notices = {r["table_name"]: r["notices_total"] for r in cdc.cdc_ingest_notices(spark, base).collect()}
    assert notices == {t: summary[t]["history_rows"] for t in ref.TABLES}


def test_resume_equals_uninterrupted_run(spark):
    base = sf_dir("sf0.01")
    assert sorted(cdc.cdc_ingest_resume(spark, base).collect()) == sorted(cdc.cdc_ingest(spark, base).collect())
