"""Corpus operators against plain-Python readings of small tables that the tests build."""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from tokenizers import Tokenizer

from scoreline.llm import exact_dedup, mixing, near_dedup, packing, token_files
from scoreline.llm.components import components
from scoreline.llm.tokens import PieceMemory, TextEncoder, text_encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, keep string, digest int, `row` int"


def table(spark, rows):
    """Documents with extra columns named like those that operators use inside."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    long = words(30_000, 1)
    rows = [(i, words(40 + i % 50, i % 60), "en", f"s{i % 4}") for i in range(200)]
    rows += [(i, words(60, 5) + " " + "tail" * (i % 5), "en", "s1") for i in range(200, 260)]
    rows += [(300, None, None, None), (301, "", "en", None), (302, " \n\t", "de", "s2"), (303, "A", "de", "s2"), (304, "a", "de", "s2")]
    rows += [(305, long, "en", "s0"), (306, long.upper(), "en", "s0"), (307, "É é", "fr", "s3"), (308, "É É", "fr", "s3")]
    rows += [(309, "same", "en", "s0"), (309, "same", "en", "s0"), (None, "no id", None, "s0"), (None, "no id", None, "s0")]
    return rows


def fold(text):
    return (text or "").encode().lower()


def test_exact_copies(spark, odd_rows):
    got = exact_dedup.find_copies(table(spark, odd_rows)).collect()
    groups = defaultdict(list)
    for r in odd_rows:
        groups[fold(r[1])].append(r[0])
    by_hash = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(odd_rows)
    kept = defaultdict(int)
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1}


def test_dropping_copies_keeps_columns(spark, odd_rows):
    docs = table(spark, odd_rows)
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert sorted(fold(r.text) for r in rows) == sorted({fold(r[1]) for r in odd_rows})
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_filters_hold_every_key_and_few_others():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 17, 2048, 60_000):
        keys = np.unique(r.integers(0, 2**63, n).astype("u8"))
        table_ = exact_dedup.build_filter(keys)
        assert exact_dedup.passes(table_, keys).all()
        others = r.integers(2**63, 2**64 - 1, 50_000, dtype="u8")
        assert exact_dedup.passes(table_, others).mean() < 0.01
        assert len(table_) < 40 + 2.5 * max(n, 20)


def plain_fingerprint(text):
    w = re.findall(rb"[^\x20\x09-\x0D]+", fold(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_components(rows, prints, got):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)].append(r[0])
    expected = {(r[0], f"{prints[i]:016x}", min(least[root(i)])) for i, r in enumerate(rows) if r[0] is not None}
    assert {tuple(r) for r in got if r[0] is not None} == expected


def test_near_copies(spark, odd_rows):
    got = near_dedup.near_copies(table(spark, odd_rows)).collect()
    assert len(got) == len(odd_rows)
    check_components(odd_rows, [plain_fingerprint(r[1]) for r in odd_rows], got)
    assert near_dedup.near_copies(table(spark, odd_rows).limit(0)).count() == 0


def test_links_of_fingerprints_a_few_bits_apart(spark, monkeypatch):
    r = random.Random(4)
    centres = [r.getrandbits(64) for _ in range(12)]
    prints = []
    for n in range(600):
        p = centres[n % 12]
        for _ in range(r.randint(0, 5)):
            p ^= 1 << r.randrange(64)
        prints.append(p)
    rows = [(n, None) for n in range(600)]
    given = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in enumerate(prints)], "doc_id long, fingerprint long")
    monkeypatch.setattr(near_dedup, "fingerprints", lambda docs, shingle: docs)
    check_components(rows, prints, near_dedup.near_copies(given).collect())


def test_components_of_a_long_chain(spark):
    ids = list(range(1, 301))
    random.Random(2).shuffle(ids)
    links = spark.createDataFrame([*zip(ids[:199], ids[1:200], strict=True), *zip(ids[200:-1], ids[201:], strict=True)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: min(ids[:200]) for i in ids[:200]} | {i: min(ids[200:]) for i in ids[200:]}


def encode(name, texts, end=77):
    ids, offsets = text_encoder(vocabulary_path(name)).encode(pa.array(texts, pa.large_string()), end)
    parts = [ids[a:b].tolist() for a, b in pairwise(offsets)]
    assert [p.pop() for p in parts] == [end] * len(texts)
    return parts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_equals_encoding_whole_texts(name):
    whole = Tokenizer.from_file(vocabulary_path(name))
    r = random.Random(6)
    signs = [*" \t\n\r\x0b\x1c\x85\xa0 　''sdtabAB.,!É́eΣσ1½<>中\U0001f642‍\0İﬁ", "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "<|endof", "  "]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 15))) for _ in range(3000)]
    for text, ids in zip(texts, encode(name, texts), strict=True):
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize(("name", "ids"), [("byte_bpe_50k.json", [437, 220, 50256, 923]), ("word_bpe_49k.json", [806, 49407, 1572])])
def test_added_tokens_keep_their_id(name, ids):
    assert encode(name, ["end <|endoftext|> start"]) == [ids]


def plain_ids(name, text, end):
    whole = Tokenizer.from_file(vocabulary_path(name))
    return np.array([*whole.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files(spark, odd_rows, scratch):
    path = f"{scratch}/ids"
    token_files.write_token_files(table(spark, odd_rows), path, vocabulary_path("byte_bpe_50k.json"))
    got = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r, row in zip(got, sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = plain_ids("byte_bpe_50k.json", row[1], 0)
        assert tuple(r) == (row[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = token_files.read_token_files(spark, path, 303, 304).collect()
    assert [r.doc_id for r in some] == [303, 304]
    token_files.write_token_files(table(spark, odd_rows).limit(0), f"{scratch}/none", vocabulary_path("byte_bpe_50k.json"))
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


def test_packing(spark, odd_rows):
    pieces = packing.token_pieces(table(spark, odd_rows), vocabulary_path("word_bpe_49k.json"), 4096)
    got = packing.pack(pieces).collect()
    whole = {r[0]: plain_ids("word_bpe_49k.json", r[1], 1) for r in odd_rows if r[0] is not None}
    assert sum(r.length for r in got if r.doc_id not in (None, 309)) == sum(len(v) for k, v in whole.items() if k != 309)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id is not None:
            part = whole[r.doc_id][r.start : r.start + r.length]
            assert (r.start, r.ids_crc32) == (4096 * r.piece, zlib.crc32(part.tobytes()))
            assert r.length == min(4096, len(whole[r.doc_id]) - r.start)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 4096) + 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    number, _ = packing.best_fit(lengths, packing.Capacity(100, 5, 5000 + 99 * 99, (1, 1, 1), rule))
    for n in np.unique(number):
        mine = lengths[number == n]
        assert mine.sum() <= 100 and len(mine) <= 5 and np.square(mine).sum() <= 5000 + 99 * 99


def test_packing_weighs_attention_by_default():
    # The last piece leaves less token room beside the two middle ones, but less room in all beside the first.
    number, _ = packing.best_fit(np.array([2900, 1550, 1450, 1000]), packing.Capacity())
    assert number.tolist() == [0, 1, 1, 0]


def plain_targets(sizes, weights=(5, 2, 1)):
    """Shares the excess of sources over their limit again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mixing(spark, odd_rows):
    got = mixing.mix_plan(table(spark, odd_rows)).collect()
    sizes = defaultdict(int)
    for r in odd_rows:
        sizes[r[3]] += len(fold(r[1]).split())
    targets = plain_targets(sizes)
    assert len(got) == len(odd_rows)
    for r in got:
        assert (r.source_size, pytest.approx(r.target)) == (sizes[r.source], targets[r.source])
        assert r.taken == r.copies * r.size and abs(r.copies - r.target / max(1, r.source_size)) < 1
    mixed = mixing.mix_documents(table(spark, odd_rows))
    assert mixed.columns == table(spark, odd_rows).columns
    assert mixed.count() == sum(r.copies for r in got)
    assert mixing.mix_plan(table(spark, odd_rows).limit(0)).count() == 0


def test_targets_of_uneven_sources(spark):
    r = random.Random(8)
    for _ in range(5):
        sizes = {f"s{i}": r.choice([0, 1, 10, 1000, 50_000]) for i in range(12)} | {None: 7}
        got = {x.source: x.target for x in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_different_words_are_encoded_as_in_whole_texts(name):
    # Made-up words; a few texts hold what stands between pieces that are encoded together.
    texts = [" ".join(f"w{n * k}x{k}" for k in range(97)) + ("<|endoftext|>" * (n % 9 == 0)) for n in range(40)]
    whole = Tokenizer.from_file(vocabulary_path(name))
    assert encode(name, texts) == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    encoder, given = TextEncoder(vocabulary_path("word_bpe_49k.json")), []
    encode_pieces = encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: given.extend(pieces) or encode_pieces(pieces))
    first = encoder.encode(pa.array(["one two three", "two " + "x" * 50], pa.large_string()), 1)
    assert sorted(given) == sorted(["one", " two", " three", "two", " " + "x" * 50])
    given.clear()
    again = encoder.encode(pa.array(["one two three", "two " + "x" * 50], pa.large_string()), 1)
    assert given == [" " + "x" * 50]  # long pieces aren't kept
    assert [a.tolist() for a in again] == [a.tolist() for a in first]


def test_piece_memory_keeps_the_latest():
    asked = []

    def sizes(pieces):
        asked.extend(pieces.to_pylist())
        return pa.record_batch({"piece": pieces, "size": pc.binary_length(pieces)})

    memory = PieceMemory(sizes, kept=3)
    for pieces, new in [("a bb", "a bb"), ("bb ccc dddd", "ccc dddd"), ("dddd a bb", "a"), ("e", "e"), ("dddd a bb", "bb"), ("1 2 3 4 5", "1 2 3 4 5"), ("3 5", "5"), ("", "")]:
        asked.clear()
        rows = memory.rows(pa.array(pieces.split(), pa.large_string()))
        assert (rows["size"].to_pylist(), asked) == ([len(p) for p in pieces.split()], new.split())
