"""Scores under past rules against a plain reading of the change dump, answer by answer."""

import datetime as dt
from collections import defaultdict

import pytest

from cdc_brute_force import PREFIX, TABLES, _image, _nl, answers_state, classify, load
from compare import assert_same_rows
from conftest import sf_dir
from scoreline.jobs.pipeline import scores_at_answer_time
from scoreline.operators.validity import in_force, versions
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def histories(path, table):
    """Per key, its events as (position, source time, op, image, image before), lowest position first."""
    of = defaultdict(list)
    for message in load(path):
        payload, _ = classify(message)
        if payload is None or message["topic"] != PREFIX + table:
            continue
        source = payload.get("source") or {}
        before, after = _image(payload.get("before"), table), _image(payload.get("after"), table)
        image = before if payload["op"] == "d" else after
        position = (*(_nl(source.get(n)) for n in ("commit_lsn", "change_lsn", "event_serial_no")), message["timestamp"], message["offset"])
        of[image[0]].append((position, source.get("ts_ms"), payload["op"], image, before))
    return {key: sorted(events, key=lambda e: e[0]) for key, events in of.items()}


def at(events, millis):
    come = [e for e in events if e[1] is not None and e[1] <= millis]
    if come:
        return None if come[-1][2] == "d" else come[-1][3]
    return (events[0][4] or events[0][3]) if events else None


def plain_scores(path):
    activities, rounds, best = histories(path, "activities"), histories(path, "rounds"), {}
    for activity, user, score, when, _ in answers_state(path):
        if when is None:
            continue
        millis = (when - EPOCH) // dt.timedelta(milliseconds=1)
        rule = at(activities.get(activity, []), millis)
        bonus = rule and at(rounds.get(rule[1], []), millis)
        if bonus:
            key = (score is not None, score or 0, -millis)
            if (user, activity) not in best or key > best[user, activity][0]:
                best[user, activity] = (key, score, rule[1], rule[2], bonus[2])
    terms = defaultdict(list)
    for (user, _), (_, score, round_id, weight, bonus) in best.items():
        terms[user, round_id].append((None if None in (score, weight) else score * weight, weight or 0, bonus))
    scores = {}
    for key, found in terms.items():
        s, w = sum(t or 0 for t, _, _ in found), sum(w for _, w, _ in found)
        known = [(t, b) for t, _, b in found if t is not None]
        scores[key] = 0.0 if s == 0 or w == 0 else None if any(b is None for _, b in known) else round(sum(t * b for t, b in known) / w, 6)
    peers = defaultdict(list)
    for (_, round_id), score in scores.items():
        peers[round_id].append(score)
    higher = lambda a, b: a is not None and (b is None or a > b)
    return [(*key, score, 1 + sum(higher(p, score) for p in peers[key[1]])) for key, score in scores.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_at_answer_time(spark, folder):
    got = scores_at_answer_time(spark, sf_dir(folder))
    assert_same_rows(got, ["userId", "roundId", "roundScore", "rank"], plain_scores(f"{sf_dir(folder)}/change_messages.parquet"), 4)


def test_versions_by_position_and_time(spark):
    # key, time, position, deleted, value, value before; the third event came to the log late but is older.
    rows = [(1, 100, 1, False, "a", None), (1, 300, 3, False, "c", "b"), (1, 200, 4, False, "d", "c"), (1, 400, 5, True, "d", "d"), (2, 100, 1, False, "new", "old")]
    events = spark.createDataFrame(rows, "k long, t long, p int, gone boolean, v string, was string")
    of = versions(events, "k", F.col("t"), F.col("p"), F.col("gone"), F.struct("v"), F.when(F.col("was").isNotNull(), F.struct(F.col("was").alias("v"))))
    asked = spark.createDataFrame([(k, t) for k in (1, 2, 3) for t in (0, 99, 100, 199, 200, 300, 399, 400, 10**12)], "k long, t long")
    got = {(r.k, r.t): r.v for r in in_force(asked, "t", (0, 10**12), of, "k", ["v"]).collect()}
    assert got == {(1, 0): "a", (1, 99): "a", (1, 100): "a", (1, 199): "a", (1, 200): "d", (1, 300): "d", (1, 399): "d"} | {
        (2, t): "old" if t < 100 else "new" for t in (0, 99, 100, 199, 200, 300, 399, 400, 10**12)
    }
