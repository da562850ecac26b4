"""Cut passages against a plain search for every 50-byte string."""

import hashlib
import random

import numpy as np

from scoreline.llm import repeats


def plain(rows):
    seen, out = {}, []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, data in texts:
        for p in range(len(data) - 49):
            seen[data[p : p + 50]] = min(i, seen.get(data[p : p + 50], i))
    for i, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if seen[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_cut_passages(spark, monkeypatch):
    r = random.Random(3)
    text = lambda n: "".join(r.choice("abc é\n") for _ in range(n))
    shared = [text(n) for n in (30, 49, 50, 51, 80, 200, 700)]
    rows = [(i, "".join(r.choice([text(r.randint(0, 90)), r.choice(shared)]) for _ in range(r.randint(0, 6)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "ab" * 500), (203, "x" + "ab" * 300), (204, rows[5][1]), (204, rows[5][1]), (205, "z" * 49), (206, "z" * 49), (207, "z" * 50), (208, "z" * 50)]
    rows += [(300 + i, shared[5]) for i in range(50)]
    monkeypatch.setattr(repeats, "STRETCHES_AT_ONCE", 37)
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, anchor int").repartition(4)
    got = repeats.cut_repeats(docs).drop("kept").collect()
    assert sorted(tuple(x) for x in got) == plain(rows)
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
    assert repeats.cut_repeats(spark.createDataFrame([(None, "a" * 99)] * 2, "doc_id long, text string")).where("n_removed = 0").count() == 2


def test_suffixes_are_sorted():
    r = random.Random(5)
    part = bytes(r.choice(b"ab") for _ in range(60))
    data = b"".join(part[: r.randint(30, 60)] + bytes([r.choice(b"xyz")]) for _ in range(80)) + part * 2
    at = np.arange(len(data) - 49)
    order, same = repeats.sort_suffixes(np.frombuffer(data, "u1"), at)
    strings = [data[p : p + 50] for p in order]
    assert strings == sorted(data[p : p + 50] for p in at)
    assert [a == b for a, b in zip(strings, strings[1:])] == [a == b for a, b in zip(same.tolist(), same.tolist()[1:])]
