"""Exact copies among documents, found snapshot by snapshot.

Documents that were seen before lie in immutable snapshots: groups of equal
digests in buckets, each bucket with a static binary-fuse filter over its
digests. A new batch is grouped by itself first. Its digests are then screened
by the filters; only what passes is joined to the snapshot's exact buckets. A
last check compares the bytes of every group's texts before anything is dropped.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty. Only digests move between tasks, but for the texts of the byte check.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

BUCKET_ROWS = 2048
GROUP = "bucket int, digest binary, keep struct<doc_id: bigint, row: bigint>, copies bigint"


def folded(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slots(keys: np.ndarray, seed: int, segments: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in consecutive segments for each key, and its 8-bit fingerprint."""
    h = (keys ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    first = ((h >> np.uint64(40)) * np.uint64(segments)) >> np.uint64(24)
    inside = np.stack([h, h >> np.uint64(12), h >> np.uint64(24)]) % np.uint64(length)
    slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(length) + inside
    return slots.astype("i8"), ((h * np.uint64(0xA24BAED4963EE407)) >> np.uint64(56)).astype("u1")


def build_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter over distinct 64-bit keys: 8 bits a slot, one false hit in 256.

    Keys are peeled off slots that hold them alone; slots are then filled in
    the reverse order, so that the three slots of each key combine to its
    fingerprint. A seed that leaves keys unpeeled is replaced by the next.
    """
    length = max(4, 1 << int(np.log2(max(len(keys), 4)) / 1.6))
    segments = max(1, int(np.ceil(len(keys) * 1.3 / length)))
    for seed in range(1, 1000):
        size = (segments + 2) * length
        slots, prints = _slots(keys, seed, segments, length)
        load = np.bincount(slots.ravel(), minlength=size)
        held = np.zeros(size, "i8")  # sum of the key numbers in each slot
        for row in slots:
            np.add.at(held, row, np.arange(len(keys)))
        rounds, left = [], len(keys)
        while left and len(alone := np.flatnonzero(load == 1)):
            key, at = np.unique(held[alone], return_index=True)
            rounds.append((key, alone[at]))
            for row in slots:
                np.subtract.at(load, row[key], 1)
                np.subtract.at(held, row[key], key)
            left -= len(key)
        if not left:
            table = np.zeros(size, "u1")
            for key, at in reversed(rounds):
                table[at] = prints[key] ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
            return np.array([seed, segments, length], "<i8").tobytes() + table.tobytes()
        segments += 1 + segments // 8
    raise ValueError("no seed gives a filter; are the keys distinct?")


def passes(filter_: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter and for about one in 256 others."""
    seed, segments, length = np.frombuffer(filter_[:24], "<i8").tolist()
    slots, prints = _slots(keys, seed, segments, length)
    return np.bitwise_xor.reduce(np.frombuffer(filter_, "u1", offset=24)[slots], axis=0) == prints


def _keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in table["digest"].to_pylist()), "<u8")


def snapshot_filters(groups: DataFrame) -> DataFrame:
    """One filter per bucket of a snapshot: bucket, filter."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([build_filter(np.unique(_keys(table)))], "binary")})

    return groups.select("bucket", "digest").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The digests of a new batch that a snapshot may hold: bucket, digest."""

    def keep(new: pa.Table, filter_: pa.Table) -> pa.Table:
        if not len(new) or not len(filter_):
            return new.slice(0, 0)
        return new.filter(pa.array(passes(filter_["filter"][0].as_py(), _keys(new))))

    new = groups.select("bucket", "digest")
    return new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(keep, "bucket int, digest binary")


def grouped(rows: DataFrame) -> DataFrame:
    """Copies within one batch: the row that stays (largest doc_id) and how many there are, by digest."""
    return rows.groupBy("bucket", "digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("copies"))


def merged(snapshot: DataFrame, filters: DataFrame, batch: DataFrame) -> DataFrame:
    """The groups of a snapshot and of a new batch together."""
    on = ["bucket", "digest"]
    known = (
        screen(batch, filters)
        .join(batch, on)
        .join(snapshot.select(*on, F.col("keep").alias("old"), F.col("copies").alias("more")), on)
        .select(*on, F.greatest("keep", "old").alias("keep"), (F.col("copies") + F.col("more")).alias("copies"))
    )
    known = materialize(known)
    return snapshot.unionByName(batch).join(known.select(*on), on, "left_anti").unionByName(known)


def find_copies(docs: DataFrame, snapshots: int = 2) -> DataFrame:
    """A row per document: doc_id, keep_id, group_size, kept, text_sha256, row.

    The table is taken as ``snapshots`` batches that arrive one after the
    other. Of equal texts the row with the largest ``doc_id`` stays, a null one
    only if there is no other; of rows repeated with their ``doc_id`` one stays.
    Should texts of one digest differ in their bytes, all of them stay.
    ``row`` numbers the rows in the order read. Other columns are left out.
    """
    digest = F.sha2(folded(F.col("text")), 256)
    rows = materialize(docs.select(F.col("doc_id").cast("long"), F.unhex(digest).alias("digest"), F.monotonically_increasing_id().alias("row")))
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))
    batch = F.pmod(F.xxhash64("row"), F.lit(snapshots))
    groups = materialize(grouped(rows.where(batch == 0)))
    for n in range(1, snapshots):
        groups = materialize(merged(groups, snapshot_filters(groups), materialize(grouped(rows.where(batch == n)))))

    # Bytes are compared within each group by its least and greatest text: a
    # partial aggregate, so copies meet on their way and not in one task.
    repeated = groups.where("copies > 1").select("bucket", "digest")
    key = F.xxhash64("doc_id")
    members = rows.join(repeated, ["bucket", "digest"]).select(key.alias("id_key"), "digest").distinct()
    texts = docs.select(key.alias("id_key"), folded(F.col("text")).alias("text")).join(members, "id_key").where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
    differing = texts.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differs")).where("differs")
    # Written first, so that the join below is between two plain tables, whose
    # large groups Spark can split.
    groups = materialize(groups.drop("bucket").join(differing, "digest", "left"))
    return (
        rows.join(groups, "digest")
        .select(
            "doc_id",
            F.when(F.col("differs"), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
            F.when(F.col("differs"), F.lit(1)).otherwise(F.col("copies")).cast("long").alias("group_size"),
            (F.coalesce("differs", F.lit(False)) | (F.col("row") == F.col("keep.row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "row",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of copies, all columns kept."""
    kept = find_copies(docs).where("kept").select(F.xxhash64("doc_id").alias("id_key"), F.unhex("text_sha256").alias("digest"))
    rows = docs.select(F.struct("*").alias("whole"))
    keyed = rows.select("whole", F.xxhash64("whole.doc_id").alias("id_key"), F.unhex(F.sha2(folded(F.col("whole.text")), 256)).alias("digest"))
    return keyed.join(kept, ["id_key", "digest"], "left_semi").dropDuplicates(["id_key", "digest"]).select("whole.*")
