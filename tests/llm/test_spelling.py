"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from scoreline.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, found in near.items():
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 2 * counts[a] else None
    rows = set()
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        rows.add((a, form[a], root, counts[a], len(near[a]), counts.get(form[a])))
    return rows


def test_variants(spark):
    r = random.Random(5)
    base = ["".join(r.choice("abcéß") for _ in range(r.randint(5, 9))) for _ in range(150)]
    words = []
    for word in base * 12:
        at = r.randrange(len(word))
        words.append(r.choice([word, word, word[:at] + word[at + 1 :], word[:at] + r.choice("ab") + word[at:], word[:at] + "c" + word[at + 1 :]]))
    words += ["aaaaa", "aaaaaa", "aaaaaaa"] * 3 + ["x" * 3000, "x" * 3001] * 3
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    given = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int").repartition(3)
    for group_words in (40, 50_000):  # many words share a half: in blocks, and all together
        assert {tuple(row) for row in spelling_variants(given, group_words=group_words).collect()} == plain_variants(counts)
    assert spelling_variants(given.limit(0)).count() == 0


def test_a_half_that_most_words_share(spark):
    words = ["samestart" + "".join(p) for p in {tuple(random.Random(i).choices("abcd", k=4)) for i in range(300)}]
    given = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in near_words(given, group_words=30).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-ÜBER it's x×y Ā"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in words_of(docs).collect()] == ["Über", "Über", "it", "s", "x×y"]
