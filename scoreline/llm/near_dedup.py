"""Near copies among documents by SimHash fingerprints.

Fingerprints that differ in at most three of 64 bits are linked. Halves of 32
bits make this a search for one differing bit: three bits cannot spoil both
halves twice. Each half is compared around anchors, the words of a perfect Hamming code on
31 of its bits. Every value lies within one bit of an anchor, so two
values one bit apart both lie within two bits of an anchor of either. A
fingerprint is copied to the (at most 16) anchors that near in each half, and
fingerprints are compared where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.components import components
from scoreline.session import materialize

MOST_BITS = 3
SHORT_RUN = 24


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text, as a signed 64-bit number; 0 if it has no word.

    Words are what stands between ASCII white space, with A-Z in lower case.
    Shingles are runs of words joined by a space, repeats included; a text with
    fewer words is one shingle. A bit is set if it is in more than half of the hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], seed) for a, b in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)])
    count = np.zeros(64, "i8")
    every = np.frombuffer(hashes, "u1").reshape(-1, 8)
    for at in range(0, len(every), 100_000):
        count += np.unpackbits(every[at : at + 100_000], axis=1).sum(axis=0, dtype="i4")
    return int(np.packbits(count * 2 > len(every)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every document."""

    def of(batches):
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, "int64")], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words within two bits of the lower 31 bits of each value.

    Returns 16 anchors a value, and which of them are within one bit. A value that is a
    code word has only itself within two bits, given in the first place; the other 15 are -1.
    """
    low = values & np.int64(0x7FFFFFFF)
    syndrome = np.zeros(len(low), "i8")
    for place in range(1, 32):
        syndrome ^= np.where(low >> (place - 1) & 1, place, 0)
    bit = np.concatenate([[0], np.int64(1) << np.arange(31)])  # of each place; none for 0
    out = np.full((len(low), 16), -1, "i8")
    out[:, 0] = low ^ bit[syndrome]
    # Two places i < j with i ^ j = syndrome make the code words two bits away.
    pairs = np.array([[i for i in range(1, 32) if i < i ^ s] if s else [0] * 15 for s in range(32)], dtype=object)
    pairs = np.array([[p for p in row if p][:15] if s else [0] * 15 for s, row in enumerate(pairs)])
    some = syndrome > 0
    i = pairs[syndrome[some]]
    out[some, 1:] = low[some, None] ^ bit[i] ^ bit[i ^ syndrome[some, None]]
    near = np.zeros(out.shape, bool)
    near[:, 0] = True
    return out, near


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at its anchors, those of the upper half marked by bit 32."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for half in (0, 1):
            at, near = anchors((prints >> (32 * half)) & 0xFFFFFFFF)
            row, column = np.nonzero(at >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[row, column] | half << 32), pa.array(prints[row]), batch["doc_id"].take(pa.array(row)), pa.array(near[row, column])],
                ["anchor", "fingerprint", "doc_id", "near"],
            )


def _links_in(prints: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is within reach at one anchor, not all pairs: each print is reached once."""
    left = np.arange(len(prints))
    reached: list[int] = []
    while len(left) or reached:
        if not reached:
            reached, left = [int(left[0])], left[1:]
        now = reached.pop()
        close = np.bitwise_count(prints[left] ^ prints[now]) <= MOST_BITS
        if close.any():
            found = left[close]
            yield np.full(len(found), ids[now]), ids[found]
            reached.extend(found.tolist())
            left = left[~close]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the rows of each anchor; rows come ordered by anchor."""
    names = ["anchor", "fingerprint", "doc_id", "near"]

    def links(anchor, prints, ids, near):
        prints = prints.view("u8")
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.append(first, len(anchor)))
        short = np.repeat(size <= SHORT_RUN, size)
        for step in range(1, min(SHORT_RUN, len(anchor))):
            close = short[step:] & (anchor[step:] == anchor[:-step]) & (near[step:] | near[:-step])
            close[close] = np.bitwise_count(prints[step:][close] ^ prints[:-step][close]) <= MOST_BITS
            if close.any():
                yield ids[step:][close], ids[:-step][close]
        for a, n in zip(first[size > SHORT_RUN].tolist(), size[size > SHORT_RUN].tolist(), strict=True):
            if near[a : a + n].any():
                yield from _links_in(prints[a : a + n], ids[a : a + n])

    def out(rows):
        found = list(links(*rows)) if len(rows[0]) else []
        if found:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rest: list[list[np.ndarray]] = []  # batches of rows whose last anchor may go on
    for batch in batches:
        rest.append([batch[n].to_numpy(zero_copy_only=False) for n in names])
        if not len(batch) or rest[0][0][0] == rest[-1][0][-1]:
            continue
        rows = [np.concatenate(x) for x in zip(*rest, strict=True)]
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        yield from out([x[:cut] for x in rows])
        rest = [[x[cut:] for x in rows]]
    if rest:
        yield from out([np.concatenate(x) for x in zip(*rest, strict=True)])


def near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """A row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most three differing bits, the
    document's own included. Null and empty texts have fingerprint zero and link
    like any other. Rows with a null ``doc_id`` keep a null id, and are in the component of
    their fingerprint unless only null ids have it. Other columns are left out.
    """
    prints = materialize(fingerprints(docs, shingle))
    # One row stands for all documents of a fingerprint.
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    spread = distinct.where("doc_id IS NOT NULL").mapInArrow(_spread, "anchor long, fingerprint long, doc_id long, near boolean")
    links = spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "a long, b long")
    roots = components(links)
    of_print = distinct.join(roots, F.col("doc_id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(of_print, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each component, all columns kept.

    Rows without a ``doc_id`` stay: nothing names their component.
    """
    gone = near_copies(docs, shingle).where("doc_id != component_id").select(F.col("doc_id").alias("gone_id"))
    rows = docs.select(F.struct("*").alias("whole"))
    return rows.join(gone, F.col("whole.doc_id") == F.col("gone_id"), "left_anti").select("whole.*")
