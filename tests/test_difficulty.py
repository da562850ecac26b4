"""Activity difficulty against the direct solution of the whole system of equations."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import sf_dir
from scoreline.plans.difficulty import write_difficulty
from scoreline.specs import ACTIVITIES, ANSWERS


def solved(answers, activities):
    """activityId -> (players, mean of best, m + e), and userId -> s, by least squares with a row per result and per penalty."""
    best = {}
    for activity, user, score in answers:
        if activity in activities and score is not None:
            best[user, activity] = max(score, best.get((user, activity), score))
    users, acts = sorted({u for u, _ in best}), sorted({a for _, a in best})
    system = np.zeros((len(best) + len(users) + len(acts), 1 + len(users) + len(acts)))
    wanted = np.zeros(len(system))
    for n, ((user, activity), score) in enumerate(best.items()):
        system[n, [0, 1 + users.index(user), 1 + len(users) + acts.index(activity)]] = 1
        wanted[n] = score
    system[len(best) :, 1:] = np.eye(len(users) + len(acts))
    x = np.linalg.lstsq(system, wanted, rcond=None)[0]
    scores = {a: [s for (_, b), s in best.items() if a == b] for a in acts}
    ease = {a: (len(scores[a]), np.mean(scores[a]), x[0] + x[1 + len(users) + n]) for n, a in enumerate(acts)}
    return ease, dict(zip(users, x[1:], strict=False))


def table(folder, name, *columns):
    return [tuple(r.values()) for r in pq.read_table(f"{sf_dir(folder)}/{name}.parquet", columns=list(columns)).to_pylist()]


def test_a_strong_player_makes_no_activity_easy(spark, scratch):
    rows = [(1, 1, 90.0), (2, 1, 95.0), (2, 2, 50.0), (3, 2, 55.0), (3, 2, 20.0), (3, 3, None), (3, 4, float("nan")), (9, 4, 5.0)]
    answers = spark.createDataFrame([(a, u, s, None, None) for a, u, s in rows * 2], ANSWERS.schema)
    activities = spark.createDataFrame([(n, 1, 1.0) for n in (1, 2, 3, 4)], ACTIVITIES.schema)
    write_difficulty(answers, activities, f"{scratch}/out")
    ease, strength = solved([r for r in rows if r[1] < 4], {1, 2, 3, 4})
    got = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/out/activities").collect()}
    assert got.keys() == ease.keys() and all(got[a] == pytest.approx(ease[a], abs=1e-7) for a in got)
    assert dict(spark.read.parquet(f"{scratch}/out/players").collect()) == pytest.approx(strength, abs=1e-7)
    write_difficulty(answers.limit(0), activities, f"{scratch}/none")
    assert spark.read.parquet(f"{scratch}/none/activities").count() == 0
