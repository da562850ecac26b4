"""Quality of documents: a text classifier whose evidence is weighed with that of the site.

Hierarchical empirical Bayes: each host's rate of good documents is shrunk
towards the rate of all, each section's towards its host's, and the more so the
fewer documents they have. How much is learned from how far rates differ
between groups. A document's score is its own evidence moved by its section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

# Kinds of bytes: other letters and signs, lower case, upper case, digits, white space, sentence marks, symbols.
KIND = np.zeros(256, "u1")
KIND[97:123], KIND[65:91], KIND[48:58] = 1, 2, 3
KIND[[32, *range(9, 14)]] = 4
KIND[[ord(c) for c in ".,;:'\"-()?"]] = 5
KIND[[c for c in range(33, 127) if not KIND[c]]] = 6
TRAINING_ROWS = 8192


def style(text: str | None) -> list[float]:
    """Shares of kinds of characters, repetition of words and lines, and lengths."""
    data = (text or "").encode("utf-8", "replace")
    share = np.bincount(KIND[np.frombuffer(data, "u1")], minlength=7) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    variety = len(set(words)) / n**0.8
    apart = sum(not w[:1].isalnum() and w[:1] < b"\x80" for w in words) / n
    return [1.0, *share[1:], min(2.0, variety), apart, len(set(lines)) / len(lines), min(30.0, len(data) / n) / 10, np.log1p(n) / 10]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Classifier weights from at most ``rows`` labelled documents, chosen by a hash of their id.

    Without any usable label every document has even odds.
    """
    chosen = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(rows)
    features = F.pandas_udf(lambda t: pd.Series([style(x) for x in t]), "array<double>")
    # The broadcast side has at most ``rows`` rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("x"), "quality").toPandas()
    if not len(sample):
        return np.zeros(len(style("")))
    return fit_logistic(np.stack(sample["x"]), sample["quality"].to_numpy(float))


def evidence(weights: np.ndarray, text: Column) -> Column:
    """Log-odds of a good document by its text alone."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(np.clip(np.dot(style(t), weights), -20, 20)) for t in texts])

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def _strength(groups: DataFrame, mean: str) -> float:
    """Number of documents that the prior counts for, by the method of moments.

    What groups differ by beyond chance is the variance of a beta distribution around ``mean``.
    """
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(mean)) ** 2)
    row = groups.agg(spread.alias("spread"), F.sum(F.col(mean) * (1 - F.col(mean))).alias("chance"), F.sum("n").alias("n"), F.count("*").alias("k")).first()
    if not row.k or not row.chance:
        return 100.0
    even = row.chance / row.k
    between = max((row.spread - row.chance) / max(row.n, 1), even * 1e-4)
    return max(1.0, even / between - 1)


def site_priors(scored: DataFrame) -> DataFrame:
    """Log-odds by which each section moves its documents: host, section, shift.

    ``scored`` has host, section and evidence per document. Sums are partial
    aggregates over all documents; the tables joined have a row per section.
    """
    good = F.sum(1 / (1 + F.exp(-F.col("evidence"))))
    sections = materialize(scored.groupBy("host", "section").agg(good.alias("good"), F.count("*").alias("n")))
    total = sections.agg((F.sum("good") / F.sum("n")).alias("all")).first()["all"]
    total = min(max(total or 0.5, 1e-6), 1 - 1e-6)
    hosts = sections.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("all", F.lit(total))
    m = _strength(hosts, "all")
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + m * total) / (F.col("n") + m)).alias("host_rate"))
    nested = sections.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    m = _strength(nested, "host_rate")
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), (F.col("good") + m * F.col("host_rate")) / (F.col("n") + m)))
    return materialize(nested.select("host", "section", (F.log(rate / (1 - rate)) - float(np.log(total / (1 - total)))).alias("shift")))


def _with_score(rows: DataFrame, priors: DataFrame) -> DataFrame:
    priors = priors.select(F.col("host").alias("of_host"), F.col("section").alias("of_section"), "shift")
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("section").eqNullSafe(F.col("of_section"))
    return rows.join(priors, same).withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - F.col("shift"))))


def _score(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, DataFrame, DataFrame]:
    weights = train(docs, labels)
    site = [F.col("source").alias("host"), F.col("lang").alias("section")]
    scored = materialize(docs.select("doc_id", *site, evidence(weights, F.col("text")).alias("evidence")))
    return weights, scored, site_priors(scored)


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """A row per document: doc_id, text_score, site_shift, score (0 to 1), kept.

    ``source`` is the host and ``lang`` its section; nulls are groups of their own.
    A null text counts as empty. Repeated rows score alike. Other columns are left out.
    """
    _, scored, priors = _score(docs, labels)
    return _with_score(scored, priors).select(
        "doc_id", (1 / (1 + F.exp(-F.col("evidence")))).alias("text_score"), F.col("shift").alias("site_shift"), "score", (F.col("score") >= least).alias("kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, all columns kept; texts are scored where they are read."""
    weights, _, priors = _score(docs, labels)
    rows = docs.select(F.struct("*").alias("whole"))
    rows = rows.select("whole", F.col("whole.source").alias("host"), F.col("whole.lang").alias("section"), evidence(weights, F.col("whole.text")).alias("evidence"))
    return _with_score(rows, priors).where(F.col("score") >= least).select("whole.*")
