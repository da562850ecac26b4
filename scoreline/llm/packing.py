"""Packing tokenized documents into training sequences of a fixed length.

Vector best-fit: a sequence has three capacities (tokens, documents, attention
cost, the sum of squared document lengths). Pieces are placed longest first, each in the open
sequence that can take it in every capacity and whose weighted residual is
smallest afterwards, or whose residual is best aligned with the piece (dot
product).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tokens import BYTES_AT_ONCE, slices, text_encoder
from scoreline.session import materialize


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each residual weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"  # or "dot"


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int = 1, bytes_at_once: int = BYTES_AT_ONCE) -> DataFrame:
    """Encode ``text``, close each document with ``end_id`` and cut it every ``size`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens
    before it), length, ids_crc32 (over little-endian unsigned 32-bit ids). A null text
    counts as empty and gives one piece holding the end id. Rows that share a
    ``doc_id`` are separate documents. Words are encoded once per ``bytes_at_once`` of text: fewer take less memory and more time.
    """

    def cut(batches):
        encoder = text_encoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], bytes_at_once):
                ids, offsets = encoder.encode(texts, end_id)
                rows = [
                    (done + i, k, at - first, len(part), zlib.crc32(part))
                    for i, (first, last) in enumerate(pairwise(offsets.tolist()))
                    for k, at in enumerate(range(first, last, size))
                    for part in [ids[at : min(at + size, last)]]
                ]
                row, piece, start, length, crc = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(piece, "int32"), pa.array(start, "int64"), pa.array(length, "int64"), pa.array(crc, "int64")],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, none over ``capacity.tokens``."""
    most = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    demands = np.stack([lengths, np.ones(len(lengths)), np.square(lengths.astype(float))], axis=1) / most
    if len(lengths) and demands.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    number, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    left, used, ids, opened = np.empty((len(lengths), 3)), np.zeros(len(lengths), "i8"), np.empty(len(lengths), "i8"), 0
    n = 0  # open sequences are the first n rows of left and ids
    least = demands[:, 0].min(initial=1)
    for i in np.argsort(-lengths, kind="stable"):
        need = demands[i]
        after = left[:n] - need
        fits = (after > -1e-9).all(axis=1)
        if fits.any():
            score = np.square(after) @ weights if capacity.rule == "norm" else -(left[:n] * need) @ weights
            k = int(np.where(fits, score, np.inf).argmin())
        else:
            k, n = n, n + 1
            left[k], ids[k], opened = 1.0, opened, opened + 1
        left[k] -= need
        number[i], offset[i] = ids[k], used[ids[k]]
        used[ids[k]] += lengths[i]
        if left[k, 0] < least - 1e-9:  # nothing fits any more: the last open one takes its place
            n -= 1
            left[k], ids[k] = left[n], ids[n]
    return number, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_rows: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Rows are dealt by hash into groups of about ``group_rows``, each packed by
    itself: every group sees the same mix of lengths, and at most its last few
    sequences stay part empty. An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // group_rows))

    def place(table: pa.Table) -> pa.Table:
        number, offset = best_fit(table["length"].to_numpy(), capacity)
        first = table["packing_group"][0].as_py() << 32
        return table.drop(["packing_group"]).append_column("sequence_id", pa.array(number + first)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("packing_group")
        .applyInArrow(place, f"{kinds}, sequence_id long, offset long")
    )
