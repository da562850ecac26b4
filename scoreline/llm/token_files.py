"""Token ids of documents in ORC files.

ORC stores the ids with integer run-length encoding, in stripes that tasks
read in parallel. Rows are in ascending ``doc_id`` order over all files, so
stripe and row-group statistics skip what a range of ids leaves out, and Bloom
filters on ``doc_id`` do the same for single documents.

Columns: ``ordinal`` (file number in the upper bits, row in the lower 33),
``doc_id``, ``n_tokens``, ``ids``.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.tokens import slices, text_encoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
ROW_BITS = 33  # monotonically_increasing_id keeps the row number in these


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode ``text`` and write the ids, each document closed by ``end_id``.

    A null text counts as empty and gives the end id alone. Rows with a null
    ``doc_id`` come first; rows that share a ``doc_id`` are all written, ordered
    by text. An empty table writes files without rows. Other columns are left out.
    """

    def encode(batches):
        encoder = text_encoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                ids, offsets = encoder.encode(texts, end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(texts)),
                        pa.array(np.diff(offsets).astype("i4")),
                        pa.ListArray.from_arrays(pa.array(offsets.astype("i4")), pa.array(ids.view("<i4"))),
                    ],
                    ["doc_id", "n_tokens", "ids"],
                )
                done += len(texts)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>")
        .select(F.monotonically_increasing_id().alias("ordinal"), "doc_id", "n_tokens", "ids")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """The written rows, or those of a range of ``doc_id``; the range is checked against stripe metadata first."""
    rows = spark.read.schema("ordinal long, doc_id long, n_tokens int, ids array<int>").orc(path)
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    if last_id is not None:
        rows = rows.where(F.col("doc_id") <= last_id)
    return rows


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per written document: where its ids start among all ids, how many there are, and their CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit
    integers. Starts are running totals inside each file plus the total of the
    files before it, so no task sees more than one file's rows.
    """

    def checksum(batches):
        for batch in batches:
            ids = batch["ids"]
            flat = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4").view("u1")
            at = ids.offsets.to_numpy().astype("i8") * 4
            crc = np.fromiter((zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)), "i8", len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["ordinal"], batch["doc_id"], pa.array(np.diff(at) // 4), pa.array(crc)], ["ordinal", "doc_id", "n_tokens", "ids_crc32"]
            )

    file = F.shiftrightunsigned("ordinal", ROW_BITS)
    rows = read_token_files(spark, path)
    # One row per file: the only window without a partition key is over these.
    totals = rows.groupBy(file.alias("file")).agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.select("ordinal", "doc_id", "ids")
        .mapInArrow(checksum, "ordinal long, doc_id long, n_tokens long, ids_crc32 long")
        .withColumn("file", file)
        .withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(bases, "file")
        .select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
