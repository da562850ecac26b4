"""Token alignment against a reading byte by byte."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreline.llm import alignment
from scoreline.llm.tokens import vocabulary_path
from scoreline.session import materialize

A, B = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


def plain_tokens(text):
    """(id, bytes) of both tokenizers' tokens of a whole text."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    of = alignment.byte_level_characters()
    first = [(i, bytes(of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        second.append((i, bytes.fromhex(piece[3:5]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (first, second) if text and all(b"".join(t for _, t in side) == whole for side in (first, second)) else ([], [])


def owners(tokens):
    """For every byte, which token it belongs to."""
    return [n for n, (_, data) in enumerate(tokens) for _ in data]


def plain_alignment(texts):
    links, rows = [], []
    for text in texts:
        a, b = plain_tokens(text or "")
        of_a, of_b = owners(a), owners(b)
        links.append([(a[i][0], b[j][0]) for i, j in sorted(set(zip(of_a, of_b, strict=True)))])
        groups, last = [[set(), set()]], len(of_a) - 1
        for at, (i, j) in enumerate(zip(of_a, of_b, strict=True)):
            groups[-1][0].add(i)
            groups[-1][1].add(j)
            if at < last and of_a[at + 1] != i and of_b[at + 1] != j:
                groups.append([set(), set()])
        written = ";".join("|".join(",".join(str(side[k][0]) for k in sorted(part)) for side, part in zip((a, b), g, strict=True)) for g in groups)
        rows.append((len(a), len(b), len(groups) if a else 0, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    holders, most = defaultdict(int), defaultdict(int)
    for pair in (p for found in links for p in set(found)):
        holders[pair] += 1
        most[pair[0]] = max(most[pair[0]], holders[pair])
    return [
        (*row[:3], len(found), sum(holders[p] == most[p[0]] for p in found), sum(holders[p] for p in found), row[3])
        for row, found in zip(rows, links, strict=True)
    ]


def test_aligned_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 700)
    r = random.Random(3)
    signs = [*" \n\t ''abst中é́\U0001f642𐍈1 　", " the", " and", " Zürich", "<|endoftext|>", "<s>", "  "]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 30))) for _ in range(150)]
    texts += [None, "", " ", "a▁b", "twice over", "twice over", "trailing ", "x" * 5000, " the and" * 900]
    given = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], "doc_id long, text string, block int, pairs string").repartition(3)
    got = {row[0]: tuple(row[1:]) for row in alignment.align_tokens(given, A, B).collect()}
    for number, expected in enumerate(plain_alignment(texts)):
        assert got.pop(number) == expected, repr(texts[number])
    assert not got
    assert alignment.align_tokens(given.limit(0), A, B).count() == 0


def test_stored_blocks_share_no_pages(spark):
    docs = spark.createDataFrame([(n, f"word {n} " * 50) for n in range(60)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")  # a block holds no more than a batch
    try:
        stored = materialize(alignment.blocks(docs, A, B), **alignment.BLOCK_BY_BLOCK)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(name.removeprefix("file://")) for name in stored.inputFiles()]
    assert sum(f.metadata.num_rows for f in files) == sum(f.num_row_groups for f in files) == 3


def test_words_of_earlier_blocks_are_not_aligned_again(monkeypatch):
    both, given = alignment.Aligner(A, B), []
    spans = both.spans
    monkeypatch.setattr(both, "spans", lambda text: given.append(text) or spans(text))
    blocks = [alignment.block_of(both, pa.array([7]), pa.array([text], pa.large_string())) for text in ("one two", "two three one ", "one two")]
    assert given == [" one two", " three", " one "]
    assert blocks[0]["groups_sha256"] == blocks[2]["groups_sha256"]
