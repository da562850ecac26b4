"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns a table,
which is written as Parquet and read again as the next stage's input. All but
the last return the columns of ``documents``.

Repeated rows are copies of each other, null and empty texts are documents like others, and an empty table gives
an empty result. Further columns of ``documents`` are kept up to packing, whatever their names.

Stages that hand texts to Python take ``ROWS_AT_ONCE`` at a time, which they set for the session: the
stages run one after another in the same executors, whose memory Spark's own default of 10,000 long texts would fill.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from scoreline.llm import exact_dedup, mixing, near_dedup, packing, quality
from scoreline.llm.source_report import before_and_after, stage_counts
from scoreline.llm.tokens import vocabulary_path
from scoreline.session import materialize, new_run_dir


ROWS_AT_ONCE = 1000


def hand_over_few_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    hand_over_few_rows(spark)
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    hand_over_few_rows(spark)
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document piece in a training sequence of 4096 tokens."""
    hand_over_few_rows(spark)
    return packing.pack(packing.token_pieces(docs, vocabulary_path("word_bpe_49k.json"), 4096))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def outcomes(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents of a data folder, then what each stage makes of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    yield "documents", docs
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    *_, (_, packed) = outcomes(spark, sf_dir)
    return packed


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, words and copies per source before and after all stages; the counts after every stage are written beside it."""
    folder = new_run_dir(spark, "corpus_source_report")
    stage_counts(list(outcomes(spark, sf_dir))).write.parquet(f"{folder}/stages")
    return before_and_after(spark.read.parquet(f"{folder}/stages"), len(STAGES))
