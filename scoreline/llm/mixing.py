"""Mixing document sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that each source is to give: source, source_size, target, rate.

    ``sizes`` has a row per source (source, source_size). Sources in code-point
    order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source; what is over goes to the others
    by weight. All windows run over this table, one row per source.

    With the sources ordered by the share at which they reach their limit,
    those that do are the first ones, so one pass finds the level of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    full = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    onward = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    return (
        sizes.withColumn("weight", turn[(F.row_number().over(order) - 1) % len(weights)])
        .withColumn("reach", limit / F.col("weight"))
        .withColumn("wanted", F.least(F.lit(float(share)), F.lit(float(most))) * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(full))
        .withColumn("level", F.min(F.when(F.col("reach") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
        .select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    )


def copies(rate: Column, *key: Column, seed: int = 7) -> Column:
    """Whole part of ``rate``, plus one copy with the probability of its fraction, drawn by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(docs: DataFrame, **targets) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    Size is the number of words; a null text has none. Rows that share a
    ``doc_id`` draw alike. Runs agree, because draws depend on ``doc_id`` alone.
    Null sources form a source of their own. Other columns are left out.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    return (
        sized.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", copies(F.col("rate"), F.col("doc_id")).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_documents(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: every column of ``docs``, each row as often as ``mix_plan`` takes it."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    rates = materialize(source_targets(sizes, **targets).select(F.col("source").alias("mix_source"), "rate"))
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("mix_source")))
        .select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("rate"), F.col("row.doc_id")).cast("int"))))
        .select("row.*")
    )
