"""Runnable corpus jobs: ``job(spark, base_dir) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import alignment, exact_dedup, language, mixing, near_dedup, neighbours, packing, quality, repeats, text_scores, token_files, toxicity
from scoreline.llm.tokens import vocabulary_path
from scoreline.session import new_run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of another, and which one stays."""
    return exact_dedup.find_copies(table(spark, base_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    return near_dedup.near_copies(table(spark, base_dir, "documents"))


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files and index what they hold."""
    path = new_run_dir(spark, "tokens") + "/ids"
    token_files.write_token_files(table(spark, base_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"))
    return token_files.token_index(spark, path)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, base_dir, "documents"), vocabulary_path("word_bpe_49k.json"), 4096)
    return packing.pack(pieces)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_plan(table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    return quality.quality_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    return neighbours.search(table(spark, base_dir, "embeddings"))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.train(docs, ~held_out)
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def cut_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeats.cut_repeats(table(spark, base_dir, "documents")).drop("kept")


def text_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    return text_scores.scores(table(spark, base_dir, "documents"))


TOXIC_FROM = 0.7


def toxicity_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and offending passages of every document, learned from two thirds of the labels."""
    docs = table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, table(spark, base_dir, "labels"), ~held_out)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans"
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document, and how usual the links between their tokens are."""
    return alignment.align_tokens(table(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
