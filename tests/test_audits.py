"""Audits and the notice chain against plain readings of the same change messages."""

import os

import pytest
from cdc_brute_force import TABLES, answers_state, events, keyed_state
from conftest import sf_dir

from scoreline.jobs import audit, cdc, pipeline
from scoreline.plans import scores
from scoreline.plans.serving import group_hashes, user_hashes
from scoreline.streaming.refresh import state_tables


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def dump(folder):
    return os.path.join(folder, "change_messages.parquet")


def test_group_changes(spark, folder, dump):
    group, want = {}, []
    for pos, op, before, after in sorted(events(dump, "users"), key=lambda e: e[0]):
        user = (before if op == "d" else after)[0]
        old = group[user] if user in group else before and before[1]
        new = None if op == "d" else after[1]
        if old != new:
            want.append((user, old, new, op, pos[4]))
        group[user] = new
    got = audit.group_membership_changes(spark, folder).select("userId", "old_groupId", "new_groupId", "op", "offset").collect()
    assert want and sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_reconciliation(spark, folder, dump):
    got = {r["table_name"]: r for r in audit.replica_reconciliation(spark, folder).collect()}
    assert set(got) == set(TABLES)
    for name, row in got.items():
        state = answers_state(dump) if name == "answers" else keyed_state(dump, name)
        assert row["state_rows"] == len(state)
        assert row["source_rows"] - row["missing_rows"] == row["state_rows"] - row["extra_rows"]


def test_late_parents(spark, folder, dump):
    came = {}
    for name in ("users", "activities", "answers"):
        for pos, op, _, after in events(dump, name):
            if op != "d":
                key = (name, after if name == "answers" else after[0])
                came[key] = min(pos[3], came.get(key, pos[3]))
    live = {name: {row[0] for row in keyed_state(dump, name)} for name in ("users", "activities")}
    want = set()
    for row in answers_state(dump):
        for name, key in (("activities", row[0]), ("users", row[1])):
            answer, parent, missing = came["answers", row], came.get((name, key)), key not in live[name]
            if missing or parent > answer:
                want.add((name, *row, answer, parent, missing))
    got = audit.late_parent_report(spark, folder).drop("wait_ms").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_erased_users(spark, folder, dump):
    live = {row[0] for row in keyed_state(dump, "users")}
    want = []
    for pos, op, before, after in events(dump, "users"):
        row = before if op == "d" else after
        want.append((row if row[0] in live else (*row[:2], None, None)) + (pos[4],))
    job = cdc.run_ingest(spark, folder, tables=(audit.USERS,), job="erased")
    for _ in range(2):
        audit.erase_deleted(job)
        got = job.read_history(audit.USERS)
        assert sorted(map(tuple, got.select(*audit.USERS.columns, "offset").collect()), key=str) == sorted(want, key=str)
    kept = {r[0] for r in got.where("before.userName IS NOT NULL").select("userId").collect()}
    assert kept <= live


def test_score_changes_add_up_to_the_last_view(spark, folder):
    def place(score, rank):
        return (None if score is None else round(score, 6), rank)

    table = {}
    for r in sorted(audit.score_change_log(spark, folder).collect(), key=lambda r: r["refresh_month"]):
        key = (r["userId"], r["roundId"])
        assert table.get(key) == (None if r["old_rank"] is None else place(r["old_roundScore"], r["old_rank"]))
        if r["new_rank"] is None:
            del table[key]
        else:
            table[key] = place(r["new_roundScore"], r["new_rank"])
    last = scores.leaderboard(state_tables(cdc.run_ingest(spark, folder)))["round_scores"].collect()
    assert {(r["userId"], r["roundId"]): place(r["roundScore"], r["rank"]) for r in last} == table


def test_notices_wake_scores_and_cache(spark, folder):
    got = pipeline.notice_chain(spark, folder)
    views = scores.leaderboard(state_tables(cdc.run_ingest(spark, folder)))
    rows = views["user_scores"].toPandas().sort_values(["rank", "userId"]).groupby("roundId").head(100)
    keys = {f"userScores:{r.roundId}:{r.rank}:{r.userId}" for r in rows.itertuples(index=False)}
    assert {r[0] for r in got.where("cache_key LIKE 'userScores%'").select("cache_key").collect()} == keys
    want = user_hashes(views["user_scores"], per_round=True).unionByName(group_hashes(views["group_scores"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
