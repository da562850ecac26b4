"""Generic operators on small rows built here, odd values included."""

import datetime as dt

from scoreline.functions.keys import cache_key, key_concat, row_key
from scoreline.operators import ranking
from scoreline.operators.dedup import best_per_key, latest_per_key
from scoreline.operators.lookup import lookup_nested, unwind
from scoreline.operators.ranking import competition_rank
from pyspark.sql import functions as F


def test_competition_rank_matches_brute_force(spark):
    rows = [("a", 5.0), ("a", 5.0000001), ("a", 3.0), ("a", None), ("a", None), ("a", 7.25),
            ("b", -1.0), ("b", -1.0), ("b", 0.0), ("c", None), (None, 2.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "p string, s double")
    got = sorted((r["p"] or "", r["s"] if r["s"] is not None else float("-inf"), r["rank"])
                 for r in competition_rank(df, "s", ["p"]).collect())

    def brute(p, s):
        peers = [x for q, x in rows if q == p]
        if s is None:
            return 1 + sum(1 for x in peers if x is not None)
        return 1 + sum(1 for x in peers if x is not None and round(x, 6) > round(s, 6))

    want = sorted((p or "", s if s is not None else float("-inf"), brute(p, s)) for p, s in rows)
    assert got == want


def test_rank_without_partition(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 30.0), (3, 30.0), (4, None)], "g int, s double")
    got = {r["g"]: r["rank"] for r in competition_rank(df, "s").collect()}
    assert got == {2: 1, 3: 1, 1: 3, 4: 4}


def test_latest_and_best_per_key(spark):
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [(1, "000a", 3, "x"), (1, "000b", 1, "y"), (1, None, 9, "z"), (2, None, None, "w")],
        "k int, lsn string, off int, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["lsn", "off"]).collect()}
    assert got == {1: "y", 2: "w"}
    ans = spark.createDataFrame(
        [(1, 50.0, t), (1, 80.0, t), (1, 80.0, t + dt.timedelta(days=1)), (2, None, t), (2, None, None)],
        "u int, score double, at timestamp",
    )
    best = {r["u"]: (r["score"], r["at"]) for r in best_per_key(ans, ["u"], "score", "at").collect()}
    assert best == {1: (80.0, t + dt.timedelta(days=1)), 2: (None, t)}


def test_lookup_and_unwind(spark):
    rounds = spark.createDataFrame([(10, "First"), (20, "Second"), (None, "Nameless")], "roundId int, name string")
    acts = spark.createDataFrame([(101, 10), (102, 10), (201, 20), (999, None)], "activityId int, roundId int")
    looked = {r["name"]: sorted(a["activityId"] for a in r["acts"])
              for r in lookup_nested(rounds, acts, "roundId", "roundId", "acts", ["activityId"]).collect()}
    assert looked == {"First": [101, 102], "Second": [201], "Nameless": [999]}
    empty = lookup_nested(rounds.where("roundId = 20"), acts.where("roundId = 10"), "roundId", "roundId", "acts")
    assert [r["acts"] for r in empty.collect()] == [[]]
    assert unwind(empty, "acts").count() == 0


def test_keys(spark):
    df = spark.createDataFrame([(1, 23, dt.datetime(2026, 1, 1, 0, 0, 1)), (12, 3, None)], "a int, b int, ts timestamp")
    rows = df.select(
        row_key(["a"]).alias("single"),
        row_key(["a", "b"], "ts").alias("composite"),
        key_concat(F.col("a"), F.col("b")).alias("plain"),
        cache_key("userScores", F.col("a"), F.lit(None), F.col("b")).alias("cache"),
    ).collect()
    assert rows[0]["single"] == 1 and rows[0]["composite"] == "1231767225601"
    assert rows[1]["composite"] is None
    assert rows[0]["plain"] == rows[1]["plain"] == "123"
    assert rows[0]["cache"] == "userScores:1:23"


def test_scores_that_most_rows_share_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SCORE", 10)
    rows = [(n, "all equal", 5.0) for n in range(200)] + [(n, "mixed", None if n < 40 else float(n // 50)) for n in range(200)]
    ranked = competition_rank(spark.createDataFrame(rows, "id int, p string, s double"), "s", ["p"])
    got = {(r.p, r.id): r["rank"] for r in ranked.collect()}
    assert len(got) == 400 and all(got["all equal", n] == 1 for n in range(200))
    assert [got["mixed", n] for n in (199, 149, 99, 45, 0)] == [1, 51, 101, 151, 161]
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "_rank_deal" in plan.split("Join")[1].split("\n")[0]  # one score's rows have several join keys


def test_buckets_follow_the_scores(spark):
    values = [-1e300, -7.5, -1e-6, 0.0, 1e-6, 0.5, 3.0, 499.999999, 500.0, 1e9, 1e9 + 1, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    buckets = [r.b for r in df.orderBy("v").select(ranking.score_bucket(df.v).alias("b")).collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) > 6
