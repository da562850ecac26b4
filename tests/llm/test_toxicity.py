"""Toxicity tagging: exact passes of the random field, and what it finds in texts held out from training."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scoreline.llm import toxicity

BAD = ["grobwort", "grobian", "grobheit"]  # made up for the test


def text(r, bad):
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(r.randint(20, 60))]
    for word in bad:
        words.insert(r.randrange(len(words)), word)
    return " ".join(words)


def test_chances_equal_those_of_all_labellings():
    r = np.random.default_rng(1)
    first = np.array([0, 5, 5, 6, 9])
    evidence, step = r.normal(size=9), r.normal(size=(2, 2))
    before, after = toxicity.chain(evidence, first, step)
    for a, b in itertools.pairwise(first):
        total, ones = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(evidence[a:b] * labels) + sum(step[i, j] for i, j in itertools.pairwise(labels)))
            total += weight
            ones += weight * np.array(labels)
        np.testing.assert_allclose(toxicity.chance(before + after)[a:b], ones / total, rtol=1e-9)


def test_held_out_texts(spark):
    r = random.Random(2)
    rows = [(n, text(r, [r.choice(BAD) for _ in range(2)] if n % 5 == 0 else []), "x") for n in range(600)]
    odd = [(601, None, "x"), (602, "", "x"), (603, " \n", "x"), (None, "mild words", "x"), (604, "word " * 50_000 + "grobwort", "x"), (604, "mild words", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(n, int(n % 5 == 0), 1) for n in range(600)] + [(601, None, 1), (602, 1, 1)], "doc_id long, toxic int, text int")
    model = toxicity.train(docs, labels, F.col("doc_id") % 3 != 1)
    got = {}
    for row in toxicity.toxicity_scores(docs, model).collect():
        got.setdefault(row.doc_id, []).append(row)
    assert sum(map(len, got.values())) == len(rows + odd)
    texts = {n: t for n, t, _ in rows}
    for n in range(1, 600, 3):
        [row] = got[n]
        assert (row.score >= 0.7) == (n % 5 == 0)
        assert all(texts[n].encode()[s.start : s.end].decode().split()[0] in BAD for s in row.spans)
    assert [got[n][0].score for n in (601, 602)] == [0, 0]
    assert sorted(row.score >= 0.7 for row in got[604]) == [False, True]
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0
    assert toxicity.train(docs, labels.limit(0), F.lit(True)) is None
    assert toxicity.toxicity_scores(docs, None).agg(F.max("score")).first()[0] == 0


def test_copies_of_a_text_prove_nothing():
    r = random.Random(3)
    same = text(r, []) + " harmless"
    texts = [same] * 40 + [text(r, [BAD[n % 3]]) for n in range(40)] + [text(r, []) for _ in range(80)]
    model = toxicity.fit(texts, np.array([1] * 80 + [0] * 80))
    scores, spans = model.score(pa.array([same, "so grobwort it"], pa.large_string()))
    assert scores[0] < 0.5 < scores[1]
    assert spans == [[], [(2, 11)]]
