"""Removing passages that an earlier document already has.

A suffix array that is built where texts can agree: a repeat is a string of
``LENGTH`` bytes, and equal strings hold the same least hash of their 16-byte
grams. That hash, the anchor, brings them together. Anchors met in one document only are
left out first; the stretches of text around the others are then sorted by suffix,
deep-shallow: by multikey sorting on 8-byte keys down to a fixed depth, and by
blind tries below it, where few suffixes with long common prefixes remain.

Documents that are whole copies of an earlier one are settled first by their
digests: they go altogether, and hold no string that the earlier one lacks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import materialize

LENGTH = 50
GRAM = 16
SHALLOW = 32
STRETCHES_AT_ONCE = 20_000


def eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one big-endian number; zeros follow the end."""
    wide = np.concatenate([data, np.zeros(8, "u1")]).astype("u8")
    for step in (1, 2, 4):
        wide = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    return wide[: len(data)]


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of each string of LENGTH bytes: the least hash of its grams.

    Hashes have 48 bits, above 16 zeros, which take little room when rows move.
    """
    key = eights(data)
    n = len(data) - GRAM + 1
    h = key[:n] * np.uint64(0x9E3779B97F4A7C15) ^ key[8 : 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) & np.uint64(0xFFFFFFFFFFFF0000)
    for step in (1, 2, 4, 8, 16, 3):  # minima over 2, 4, 8, 16, 32 and 35 grams
        h = np.minimum(h[:-step], h[step:])
    return h.view("i8")


def stretches(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of consecutive strings with one anchor."""
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return start, np.diff(np.append(start, len(anchor)))


class BlindTrie:
    """A trie whose nodes keep the depth at which strings part and the byte they part by, not the strings between."""

    def __init__(self, first: bytes):
        self.root: list | bytes = first

    def add(self, text: bytes) -> None:
        node = self.root
        while isinstance(node, list):  # blind descent to a string that shares all bytes tested
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node == text:
            return
        depth = next(i for i, (a, b) in enumerate(zip(node, text, strict=True)) if a != b)
        other, above, edge, node = node[depth], None, 0, self.root
        while isinstance(node, list) and node[0] < depth:
            above, edge = node, text[node[0]]
            node = node[1][edge]
        if isinstance(node, list) and node[0] == depth:
            node[1][text[depth]] = text
            return
        new = [depth, {other: node, text[depth]: text}]
        if above:
            above[1][edge] = new
        else:
            self.root = new

    def __iter__(self) -> Iterator[bytes]:
        todo = [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo += [node[1][edge] for edge in sorted(node[1], reverse=True)]
            else:
                yield node


def sort_suffixes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of LENGTH bytes that start ``at``, and a number for each that equal strings share.

    Both are given in sorted order.
    """
    key = eights(data)
    order = np.lexsort([key[at + d] for d in range(SHALLOW - 8, -1, -8)])
    at = at[order]

    def parts(depths):
        new = np.zeros(len(at), bool)
        new[:1] = True
        for d in depths:
            value = key[at + d]
            new[1:] |= value[1:] != value[:-1]
        return new

    shallow = parts(range(0, SHALLOW, 8))
    deep = parts([*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8])
    first = np.flatnonzero(shallow)
    last = np.append(first[1:], len(at))
    unsorted = np.add.reduceat((deep & ~shallow).astype("i8"), first) > 0 if len(first) else np.zeros(0, bool)
    new = shallow.copy()
    for a, b in zip(first[unsorted].tolist(), last[unsorted].tolist(), strict=True):
        tails = [data[p : p + LENGTH - SHALLOW].tobytes() for p in (at[a:b] + SHALLOW).tolist()]
        trie = BlindTrie(tails[0])
        for tail in set(tails):
            trie.add(tail)
        place = {tail: i for i, tail in enumerate(trie)}
        rank = np.array([place[tail] for tail in tails])
        by = np.argsort(rank, kind="stable")
        order[a:b] = order[a:b][by]
        new[a + 1 : b] = np.diff(rank[by]) > 0
    return order, np.cumsum(new) - 1


def repeated(pieces: list[bytes], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the pieces that a piece of a smaller document also has: piece number, start, end."""
    size = np.fromiter(map(len, pieces), "i8", len(pieces))
    data = np.frombuffer(b"".join(pieces), "u1")
    count = size - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    order, same = sort_suffixes(data, (np.cumsum(size) - size)[piece] + inside)
    owner = doc[piece[order]]
    first = np.flatnonzero(np.diff(same, prepend=-1))
    hit = np.zeros(len(piece), bool)
    hit[order] = np.minimum.reduceat(owner, first)[same] < owner
    hit = np.flatnonzero(hit)
    if not len(hit):
        return hit, hit, hit
    new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(piece[hit]) > 0)]))
    last = np.append(new[1:], len(hit)) - 1
    return piece[hit[new]], inside[hit[new]], inside[hit[last]] + LENGTH


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.compute.and_(batch["doc_id"].is_valid(), batch["size"].is_null()))
        found = []
        for text in batch["text"].to_pylist():
            data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
            found.append(np.unique(anchors(data)) if len(data) >= LENGTH else np.zeros(0, "i8"))
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        if len(rows):
            row = pa.array(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), batch["doc_id"].take(row), batch["row_key"].take(row)], ["anchor", "doc_id", "row_key"])


def _emit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in np.flatnonzero(batch["anchors"].is_valid().to_numpy(zero_copy_only=False)).tolist():
            data = np.frombuffer(batch["text"][n].as_py().encode("utf-8", "replace"), "u1")
            shared = np.sort(batch["anchors"][n].values.to_numpy())
            anchor = anchors(data)
            start, count = stretches(anchor)
            anchor = anchor[start]
            some = shared[np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)] == anchor
            start, end = start[some], (start + count + LENGTH - 1)[some]
            text = data.tobytes()
            row = pa.array([n] * len(start), "int64")
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[some]), batch["doc_id"].take(row), batch["row_key"].take(row), pa.array(start), pa.array([text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], "binary")],
                ["anchor", "doc_id", "row_key", "start", "piece"],
            )


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans; rows come ordered by anchor and document.

    Of an anchor that goes on in the next rows, only distinct pieces are
    carried on, each with its first document: memory doesn't grow with copies.
    """
    kept: dict[bytes, int] = {}
    kept_anchor = None
    for whole in batches:
        for at in range(0, len(whole), STRETCHES_AT_ONCE):
            batch = whole.slice(at, STRETCHES_AT_ONCE)
            anchor, doc, start = (batch[n].to_numpy() for n in ("anchor", "doc_id", "start"))
            pieces = batch["piece"].to_pylist()
            if anchor[0] != kept_anchor:
                kept = {}
            number, first, last = repeated([*kept, *pieces], np.concatenate([np.fromiter(kept.values(), "i8", len(kept)), doc]))
            own = number >= len(kept)
            number = number[own] - len(kept)
            if len(number):
                row = pa.array(number)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["row_key"].take(row), pa.array(start[number] + first[own]), pa.array(start[number] + last[own])], ["doc_id", "row_key", "first", "last"]
                )
            kept = kept if anchor[0] == anchor[-1] == kept_anchor else {}
            kept_anchor = anchor[-1]
            for n in np.flatnonzero(anchor == kept_anchor).tolist():
                kept.setdefault(pieces[n], int(doc[n]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            data, kept, at, removed, runs = text.encode("utf-8", "replace"), [], 0, 0, 0
            for span in sorted((s["first"], s["last"]) for s in spans or []):
                if not runs or span[0] > at:
                    kept.append(data[at : span[0]])
                    runs += 1
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        kinds = ["int64", "int64", "int64", "string", "binary"]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names])


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents of at least LENGTH bytes whose whole text an earlier one has: doc_id, row_key, size."""
    rows = docs.select("doc_id", "row_key", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
    rows = materialize(rows.where(F.col("doc_id").isNotNull() & (F.col("size") >= LENGTH)))
    # Written first, so that the join is between plain tables and a large group can be split.
    groups = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest"))
    return materialize(rows.join(groups, "digest").where("doc_id > earliest").select("doc_id", "row_key", "size").distinct())


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Each document without what a document of smaller ``doc_id`` has: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Every byte inside a string of LENGTH bytes that also starts in an earlier
    document goes; strings are taken from the whole input. A null text counts as empty. Documents
    without ``doc_id`` have no place in the order and stay whole; rows that share
    a ``doc_id`` don't cut each other, and are told apart by a hash of their text. Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.pmod(F.xxhash64(text), F.lit(1 << 15)).cast("short").alias("row_key"))
    key = "doc_id long, row_key short"
    copies = whole_copies(docs)
    # All three joins read the documents in the same way, so texts move once.
    met = docs.join(copies, ["doc_id", "row_key"], "left").select("doc_id", "row_key", "text", "size").mapInArrow(_emit_anchors, f"anchor long, {key}")
    same = Window.partitionBy("anchor")
    shared = met.withColumns({"least": F.min("doc_id").over(same), "most": F.max("doc_id").over(same)}).where("least < most")
    of_doc = shared.groupBy("doc_id", "row_key").agg(F.collect_set("anchor").alias("anchors"))
    spans = (
        docs.join(of_doc, ["doc_id", "row_key"], "left")
        .select("doc_id", "row_key", "text", "anchors")
        .mapInArrow(_emit_stretches, f"anchor long, {key}, start long, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_find, f"{key}, first long, last long")
        .unionByName(copies.select("doc_id", "row_key", F.lit(0).cast("long").alias("first"), F.col("size").alias("last")))
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )
    return (
        docs.join(spans, ["doc_id", "row_key"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
