"""Models trained here, on held-out rows and on odd ones."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from scoreline.llm import language, neighbours, quality, text_scores

LETTERS = {"aa": "etaoin", "bb": "xyzuvw", "cc": "äöüßqk"}


def sentence(lang, n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice(LETTERS[lang]) for _ in range(r.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    out = [(i, sentence(lang, 20 + i % 40, i), lang, f"s{i % 3}") for i in range(600) for lang in ["aa", "bb", "cc"][i % 3 : i % 3 + 1]]
    return out + [(1000, None, "aa", "s1"), (1001, "", None, None), (1002, " 12 !?", "bb", "s0"), (None, "etaoin", "aa", "s0"), (1003, sentence("aa", 30_000, 1), "aa", "s0"), (1003, "x", "bb", "s1")]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 1.0) for r in rows], "doc_id long, text string, lang string, source string, score int, count double").repartition(3)


def test_languages_of_held_out_texts(spark, rows):
    from pyspark.sql import functions as F

    docs = table(spark, rows)
    model = language.train(docs, F.col("doc_id") % 5 != 1)
    got = language.predict(docs, model).collect()
    truth = {r[0]: r[2] for r in rows if r[0] is not None and r[0] < 600}
    assert len(got) == len(rows)
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in got if r.doc_id in truth]) > 0.98
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id in (1000, 1001, 1002)} == dict.fromkeys((1000, 1001, 1002), "und")
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.predict(docs, language.train(docs.limit(0), F.lit(True))).collect()} == {"und"}


def test_long_texts_score_like_short_ones(spark, rows):
    from pyspark.sql import functions as F

    r = random.Random(2)
    # Made up for the test: a rare word after each sentence, so that the whole text has nearly every n-gram.
    long = " ".join(f"{sentence('aa', 60, i)} {''.join(chr(r.randrange(0x4E00, 0x9FFF)) for _ in range(3))}" for i in range(6000))
    docs = table(spark, rows + [(2000, long[:4000], None, "s0"), (2001, long, None, "s0")])
    got = {r.doc_id: r for r in language.predict(docs.where("doc_id >= 2000"), language.train(docs, F.col("doc_id") < 600)).collect()}
    assert got[2000].lang_pred == got[2001].lang_pred == "aa"
    assert got[2001].score == pytest.approx(got[2000].score, abs=0.05)


def test_quality_of_held_out_texts(spark, rows):
    bad = lambda i, t: t.upper().replace(" ", "!! ") if i % 4 == 0 else t
    rows = [(i, bad(i or 1, t) if t else t, *rest) for i, t, *rest in rows]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 300)] + [(301, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int")
    docs = table(spark, rows)
    got = quality.quality_scores(docs, labels).collect()
    assert len(got) == len(rows)
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in got if r.doc_id is not None and 300 <= r.doc_id < 600]) > 0.98
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in got)
    assert quality.keep_good(docs.limit(0), labels).count() == 0
    assert quality.keep_good(docs, labels.limit(0)).count() == len(rows)


def test_sparse_sites_are_drawn_to_the_rest(spark):
    site = lambda host, n, good: [(host, "x", 4.0 if i < good else -4.0) for i in range(n)]
    scored = spark.createDataFrame(site("big bad", 400, 40) + site("big good", 400, 390) + site("small bad", 2, 0) + site("other", 400, 300), "host string, section string, evidence double")
    shift = {r.host: r["shift"] for r in quality.site_priors(scored).collect()}
    assert shift["big bad"] < shift["small bad"] < 0 < shift["big good"]


def test_word_counts_and_spelling_scores(spark, rows):
    got = text_scores.scores(table(spark, rows)).collect()
    assert len(got) == len(rows)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    count = Counter(w for i, t, *_ in rows if not held(i) for w in tokens(t))
    n, v = sum(count.values()), len(count)
    texts = {r[0]: tokens(r[1]) for r in rows}
    for r in got:
        assert (r.held_out, r.train_tokens) == (held(r.doc_id), n)
        if r.doc_id != 1003:
            words = texts[r.doc_id]
            assert (r.n_tokens, r.n_known) == (len(words), sum(w in count for w in words))
            assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
            assert r.score < 0
    assert text_scores.scores(table(spark, rows).limit(0)).count() == 0


def test_spellings_add_up_to_one(spark):
    texts = [sentence("aa", 200, i) for i in range(20)]
    alphabet = text_scores.alphabet_of(spark.createDataFrame([(t,) for t in texts], "text string"))
    speller = text_scores.Speller(alphabet, text_scores.Mixer(*np.unique(alphabet.codes(" ".join(texts).encode()), return_counts=True)))
    after = speller.alphabet.codes(b"eta")[-1] & ~63
    assert (10 ** speller.mixer.log10(np.arange(after, after + 64))).sum() == pytest.approx(1)
    likely, unlikely = speller.log10([b"eta", b"xyz"])
    assert likely > unlikely + 3


def test_adapting_to_a_text_keeps_probabilities_whole():
    start = np.array([0.5, 0.3, 0.2])
    text = [0, 1, 0, 1, 2, 0]
    after = [text_scores.adapted(start[[*text, w]], np.array([*text, w]))[-1] for w in range(3)]
    assert sum(after) == pytest.approx(1)
    assert after[1] == pytest.approx((2 + 3 * (2 + 3000 * 0.3) / (6 + 3000)) / 5)


def test_languages_are_told_by_the_text(spark, rows):
    got = [r for r in text_scores.scores(table(spark, [r for r in rows if r[0] is not None and r[0] < 600])).collect() if r.held_out]
    hidden = [(i, t, None if zlib.crc32(str(i).encode()) % 7 == 2 else lang, s) for i, t, lang, s in rows if i is not None and i < 600]
    again = {r.doc_id: r.score for r in text_scores.scores(table(spark, hidden)).collect()}
    assert {r.doc_id: r.score for r in got} == pytest.approx({r.doc_id: again[r.doc_id] for r in got})


def plain_score(tree, counts, text):
    """log10 probability of a text of leaves, read word by word and step by step."""

    def way(leaf):
        while tree.parent[leaf] >= 0:
            yield leaf
            leaf = tree.parent[leaf]

    languages = range(len(counts[0]))
    below = {node: [0] * len(languages) for node in range(len(tree.parent))}
    for leaf, n in enumerate(counts):
        for node in [*way(leaf), len(tree.parent) - 1]:
            below[node] = [a + b for a, b in zip(below[node], n, strict=True)]

    def predictors(node):
        here, there = below[node], below[tree.sibling[node]]
        share = (sum(here) + 0.5) / (sum(here) + sum(there) + 1)
        return [math.log(share / (1 - share)), *(math.log((a + share) / (b + 1 - share)) for a, b in zip(here, there, strict=True))]

    whole = below[len(tree.parent) - 1]
    seen = [math.log((n + 1) / (sum(whole) + len(whole))) for n in whole]
    weights = [[0.0, *(float(k == g) for k in languages)] for g in languages]
    likely, at, size = [], 0, 1
    while at < len(text):
        gate = [1 / sum(math.exp(min(700, other - s)) for other in seen) for s in seen]
        mix = [sum(g * w[k] for g, w in zip(gate, weights, strict=True)) for k in range(len(languages) + 1)]
        slope = [0.0] * len(mix)
        for leaf in text[at : at + size]:
            likely.append(1.0)
            for x in map(predictors, way(leaf)):
                right = 1 / (1 + math.exp(-sum(w * v for w, v in zip(mix, x, strict=True))))
                likely[-1] *= right
                slope = [s + (1 - right) * v for s, v in zip(slope, x, strict=True)]
                seen = [s - math.log(1 + math.exp(-v)) for s, v in zip(seen, x[1:], strict=True)]
        rate = min(text_scores.RATE, text_scores.FARTHEST / max(1e-9, math.hypot(*slope)))
        weights = [[w + rate * g * s for w, s in zip(ws, slope, strict=True)] for g, ws in zip(gate, weights, strict=True)]
        at, size = at + size, min(text_scores.STRETCH, at + size)
    score = 0.0
    for i, p in enumerate(likely):
        for n, strength in enumerate(text_scores.ADAPTING):
            after = [text[j] for j in range(n, i) if i >= n and text[j - n : j] == text[i - n : i]]
            p = (after.count(text[i]) + strength * p) / (len(after) + strength)
        score += math.log10(p)
    return score


def test_scores_against_a_plain_version(spark):
    r = random.Random(5)
    # Made up for the test: two languages that share some words.
    known = {"aa": [f"a{i}" for i in range(40)] + ["x", "y"], "bb": [f"b{i}" for i in range(25)] + ["y", "z"]}
    docs = [(i, " ".join(r.choices(known[lang], range(1, len(known[lang]) + 1), k=r.choice([3, 40, 300]))), lang, "s") for i in range(120) for lang in ["aa", "bb", "aa"][i % 3 : i % 3 + 1]]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*t.encode().split(), b""]
    by_language = [Counter(w for i, t, lang, _ in docs if lang == one and not held(i) for w in tokens(t)) for one in ("aa", "bb")]
    words = sorted(by_language[0] | by_language[1], key=text_scores._word_key)
    once = [sum(c[w] == 1 and by_language[0][w] + by_language[1][w] == 1 for w in words) for c in by_language]
    counts = [*([c[w] for c in by_language] for w in words), [0, 0], [0, 0], [0, 0], once]
    tree = text_scores.WordTree(np.array(counts))
    got = {row.doc_id: row for row in text_scores.scores(table(spark, docs)).collect()}
    for i, text, *_ in docs:
        score = plain_score(tree, counts, [words.index(w) for w in tokens(text)])
        assert got[i].score == pytest.approx(score, rel=1e-4)
        assert got[i].bits_per_byte == pytest.approx(-score * math.log2(10) / (len(text) + 1), rel=1e-4)


def test_weights_of_predictors_adapt_to_a_text():
    r = np.random.default_rng(3)
    counts = r.integers(0, 50, (30, 3))
    tree = text_scores.WordTree(counts)
    text = r.choice(30, 500, p=counts[:, 1] / counts[:, 1].sum())
    after = [tree.log(np.append(text, leaf), np.array([501]))[-1] for leaf in range(30)]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-4)
    first, later = tree.log(np.concatenate([text[-100:], text]), np.array([100, 500]))[[0, -100]]
    assert first != pytest.approx(later, abs=1e-3)
    assert tree.log(np.tile(text[:5], 300), np.array([1500]))[-5:].sum() > tree.log(text[:5], np.array([5])).sum() + 1


def test_very_long_new_words_have_a_score(spark, rows):
    # Made up for the test: a word of 5000 letters in a text that isn't learned from.
    new = next(i for i in range(2000, 3000) if zlib.crc32(str(i).encode()) % 7 == 2)
    got = text_scores.scores(table(spark, [*rows[:300], (new, sentence("aa", 2000, 7).replace(" ", ""), "aa", "s0")])).collect()
    assert all(math.isfinite(r.score) for r in got)
    assert next(r.score for r in got if r.doc_id == new) < -1000


def test_neighbours_against_a_full_scan(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(20, 16)) * 3
    points = (centres[r.integers(0, 20, 9000)] + r.normal(size=(9000, 16))).tolist()
    points[100:400] = [points[100]] * 300
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    vectors = spark.createDataFrame([(i, p, 1) for i, p in enumerate([*points, *odd])], "vec_id long, embedding array<double>, leaf int")
    got = {}
    for row in neighbours.search(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(got) == set(range(0, 9000, 100))
    points, hits = np.array(points), 0
    for q, found in got.items():
        distance = np.sqrt(np.square(points - points[q]).sum(axis=1))
        assert [s for _, s in found] == pytest.approx([distance[i] for i, _ in found])
        assert found == sorted(found, key=lambda x: (x[1], x[0])) and len(found) == 10
        distance[q] = np.inf
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(9000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.search(vectors.limit(0)).count() == 0
    assert neighbours.search(vectors.where("vec_id < 5")).count() == 4


def test_queries_in_small_leaves_find_enough_neighbours(spark):
    rows = [(i, [1.0, 0.0]) for i in range(247)] + [(i, [0.0, 50.0 + i / 1000]) for i in (250, 251, 252)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in neighbours.search(vectors, every=5, leaf_rows=100).collect())
    assert found == {i: 10 for i in range(0, 251, 5)}
