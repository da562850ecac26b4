"""What each stage of a corpus pipeline leaves of every source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

FIGURES = ["documents", "words", "copies"]


def facts(docs: DataFrame) -> DataFrame:
    """What is counted of each row: doc_id, source, words and digest. A word is a run of characters other than Unicode white space; a null text has none, nor a digest."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("words"), F.sha2("text", 256).alias("digest"))


def source_counts(rows: DataFrame) -> DataFrame:
    """Per source, null included, over ``facts``: documents, words and copies (texts that a smaller doc_id of any source has too).

    Copies are all texts less the first of each kind, so that no group of copies has to come together in one task.
    """
    firsts = rows.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min(F.struct("doc_id", "source")).alias("first"))
    counted = rows.select("source", F.lit(1).alias("documents"), "words", F.col("digest").isNotNull().cast("int").alias("copies"))
    less = firsts.select("first.source", F.lit(0).alias("documents"), F.lit(0).cast("long").alias("words"), F.lit(-1).alias("copies"))
    return counted.unionByName(less).groupBy("source").agg(*[F.sum(name).alias(name) for name in FIGURES])


def stage_counts(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """``source_counts`` after each stage: stage (its number), name, source and the figures.

    The first entry is the input. Later ones count a document once however often it was drawn. An entry without texts, such as
    packed pieces, says which documents of the entry before are left.

    The facts of each entry are stored, so that its texts are read only once.
    """
    counts = []
    for number, (name, docs) in enumerate(stages):
        if "text" in docs.columns:
            rows = materialize(facts(docs).distinct() if number else facts(docs))
        else:
            rows = rows.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        counts.append(source_counts(rows).select(F.lit(number).alias("stage"), F.lit(name).alias("name"), "source", *FIGURES))
    return reduce(DataFrame.unionByName, counts)


def before_and_after(counts: DataFrame, last: int) -> DataFrame:
    """One row per source of the input with its figures before the first and after the last stage, 0 where nothing is left."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col(name))), F.lit(0)).alias(f"{name}_{when}")
        for when, stage in (("before", 0), ("after", last))
        for name in FIGURES
    ]
    return counts.groupBy("source").agg(*sums)
