"""Serving namespaces are replaced whole on every refresh. Rows are made up
for the test."""

import json

from conftest import sf_dir
from scoreline.jobs import serving
from scoreline.plans.serving import decimal_text
from scoreline.sinks.notices import NoticeLog
from scoreline.streaming.refresh import CacheRefresher

USER_COLS = ("userId long, roundId long, groupId long, groupName string, userName string, image string, "
             "roundName string, roundScore double, round_rank int, rank int")
GROUP_COLS = "groupId long, groupScore double, rank int"


def test_refresh_replaces_each_namespace_whole(spark, scratch):
    notices = NoticeLog(spark, f"{scratch}/notices")
    cache = CacheRefresher(spark, f"{scratch}/serving", notices)
    first_users = spark.createDataFrame(
        [(1, 10, 1, "Odds", "User 1", None, "First", 100.0, 2, 1),
         (2, 10, 0, "Evens", "User 2", "img/2.png", "First", 100.0, 2, 1),
         (3, 20, 1, "Odds", "User 3", None, "Second", None, 1, 1)], USER_COLS)
    first_groups = spark.createDataFrame([(1, 100.0, 1), (0, 100.0, 1)], GROUP_COLS)
    cache.refresh(first_users, first_groups, "1")
    rows = cache.serving.read().collect()
    keys = {r["cache_key"] for r in rows}
    assert keys == {"userScores:10:1:1", "userScores:10:1:2", "userScores:20:1:3", "groupScores:1:1", "groupScores:1:0"}
    fields = {(r["cache_key"], r["field"]): r["value"] for r in rows}
    assert ("userScores:10:1:1", "image") not in fields
    assert ("userScores:20:1:3", "roundScore") not in fields
    assert json.loads(fields[("userScores:20:1:3", "round")]) == {
        "_id": {"userId": 3, "roundId": 20}, "roundName": "Second", "roundScore": None, "rank": 1}
    assert fields[("userScores:10:1:2", "roundScore")] == "100"

    cache.refresh(first_users.where("userId = 2"), first_groups.limit(0), "2")
    assert {r["cache_key"] for r in cache.serving.read().collect()} == {"userScores:10:1:2"}
    assert cache.serving.scan_prefix("groupScores:").count() == 0

    timings = notices.read().where("topic = 'cache.refreshed'").collect()
    assert len(timings) == 2 and all(int(t["value"]) > 0 for t in timings)


def test_every_way_to_read_the_ranking_is_timed(spark, monkeypatch):
    monkeypatch.setattr(serving, "READ_REPEATS", 2)
    timed = {r.stage: r for r in serving.ranking_read_latency(spark, sf_dir("sf0.001")).collect()}
    assert set(timed) == {"recompute", "stored_ranking", "serving_table"}
    assert all(r.mean_us > 0 and r.gain_over_recompute > 0 for r in timed.values())
    assert timed["recompute"].gain_over_recompute == 1


def test_scores_keep_every_digit(spark):
    texts = {0.0: "0", 100.0: "100", 0.25: "0.25", 1e-5: "0.00001", -1.2345678901234566e-7: "-0.00000012345678901234566",
             1e7: "10000000", 123456789.5: "123456789.5", -2.5e21: "-2500000000000000000000"}
    numbers = [*texts, 5e-324, 9.87654321012345e-4, 1.7976931348623157e308, None]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double")
    got = {r.x: r.text for r in rows.select("x", decimal_text(rows.x).alias("text")).collect()}
    assert got.pop(None) is None
    assert {x: got[x] for x in texts} == texts
    assert all(float(text) == x and "E" not in text for x, text in got.items())
