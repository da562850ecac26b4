"""Toxic passages and documents, by a linear-chain conditional random field over words.

A word is harmless or toxic. How likely depends on its letters and on the words
beside it. Forward and backward passes give each word's probability;
words that are more likely toxic than not make up the offending passages, and
these the score of the document.

Labels come per document, so words are labelled first: those of toxic training documents are
toxic whose form, or beginning, such documents have far more often than chance allows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tokens import cut_pieces, slices

FEATURES = 1 << 18
WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 6)
SURE = 25.0  # a likelihood ratio that chance hardly gives to any word
TRAINING_WINDOW = 64
BYTES_AT_ONCE = 8 << 20


def forms(piece: str) -> list[str]:
    """What is known of a piece of text: its words, and their beginnings."""
    return [form for word in WORD.findall(piece.lower()) for form in (word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n))]


def features(pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed forms of all pieces in a row, and where each piece's begin; every piece has at least one."""
    found = [[zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in ("", *forms(p))] for p in pieces]
    return np.array([i for part in found for i in part], "i8"), np.cumsum([0, *map(len, found)])


def chain(evidence: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each word is toxic, from the words before it with itself, and from those after it.

    ``evidence`` has each word's own log odds, sequence by sequence from ``first`` on (with the total at the end). ``step``
    has the weight of each passage from harmless (0) or toxic (1) to either.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    longest = int(lengths.max(initial=0))
    running = np.searchsorted(-lengths, -np.arange(longest), "left")  # sequences longer than each place
    before, after = evidence.copy(), np.zeros(len(evidence))
    for place in range(1, longest):
        at = start[: running[place]] + place
        came = before[at - 1]
        before[at] += np.logaddexp(came + step[1, 1], step[0, 1]) - np.logaddexp(came + step[1, 0], step[0, 0])
    for place in range(longest - 2, -1, -1):
        at = start[: running[place + 1]] + place
        comes = after[at + 1] + evidence[at + 1]
        after[at] = np.logaddexp(comes + step[1, 1], step[1, 0]) - np.logaddexp(comes + step[0, 1], step[0, 0])
    return before, after


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    step: np.ndarray

    def evidence(self, pieces: list[str]) -> np.ndarray:
        ids, first = features(pieces)
        return np.add.reduceat(self.weights[ids], first[:-1]) if len(pieces) else np.empty(0)

    def score(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Score of each text, and its offending passages as byte offsets.

        The score is the probability that any word of a passage is toxic, or without passages that of the likeliest word.
        """
        pieces, first = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        evidence = self.evidence(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        before, after = chain(evidence, first, self.step)
        toxic = chance(before + after)
        filled = first[:-1] < first[1:]
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        if filled.any():
            scores[filled] = np.maximum.reduceat(toxic, first[:-1][filled])
        offsets = np.frombuffer(pieces.buffers()[1], "<i8")
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        harmless = np.ones(len(texts))
        for at in np.flatnonzero(toxic > 0.5):
            n, begin, end = text[at], int(offsets[at]), int(offsets[at + 1])
            harmless[n] *= 1 - toxic[at]
            base = int(offsets[first[n]])
            if spans[n] and spans[n][-1][1] == begin - base:
                spans[n][-1] = (spans[n][-1][0], end - base)
            else:
                spans[n].append((begin - base, end - base))
        return np.maximum(scores, 1 - harmless), spans


def telling_forms(pieces: list[str], word: np.ndarray, toxic: np.ndarray) -> set[str]:
    """Forms that stand in toxic texts far more often than these texts' share of all words explains.

    ``word`` has the place in ``pieces`` of every word of the texts, ``toxic`` whether its text is toxic. A word counts once
    behind the same word before it, so that copies of a text say no more than the text itself.
    """
    counts = []
    for label in (False, True):
        here = np.flatnonzero(toxic == label)
        once = np.unique(word[np.maximum(here - 1, 0)] * len(pieces) + word[here])
        counts.append(np.bincount(once % len(pieces), minlength=len(pieces)))
    share = counts[1].sum() / (counts[0].sum() + counts[1].sum())
    toxic_n, other_n = Counter(), Counter()
    for piece, other, n in zip(pieces, *(c.tolist() for c in counts), strict=True):
        for form in set(forms(piece)):
            toxic_n[form] += n
            other_n[form] += other
    telling = set()
    for form, n in toxic_n.items():
        other = other_n[form]
        rate = n / max(n + other, 1)
        if rate > (1 + share) / 2 and 2 * (n * np.log(rate / share) + (other * np.log((1 - rate) / (1 - share)) if other else 0)) > SURE:
            telling.add(form)
    return telling


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> ToxicityModel:
    """A model from texts labelled 0 or 1 as a whole. All of each text is learned from, in windows of 64 words."""
    coded = [cut_pieces(pa.array([text], pa.large_string()))[0].to_pylist() for text in texts]
    distinct = {piece: n for n, piece in enumerate(dict.fromkeys(p for pieces in coded for p in pieces))}
    word = np.array([distinct[p] for pieces in coded for p in pieces], "i8")
    of_toxic = np.repeat(toxic.astype(bool), [len(p) for p in coded])
    telling = telling_forms(list(distinct), word, of_toxic) if len(word) else set()
    marked = np.array([not telling.isdisjoint(forms(p)) for p in distinct], bool)
    label = (marked[word] & of_toxic).astype("f8") if len(word) else np.empty(0)
    ends = np.cumsum([0, *map(len, coded)])
    first = np.unique(np.concatenate([ends, *(np.arange(a, b, TRAINING_WINDOW) for a, b in zip(ends[:-1], ends[1:], strict=True))]))
    inner = np.ones(len(word), bool)  # words with one after them in their window
    inner[first[1:] - 1] = False
    here = np.flatnonzero(inner)
    seen = np.array([[np.sum((label[here] == i) & (label[here + 1] == j)) for j in (0, 1)] for i in (0, 1)], "f8")

    ids, start = features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(start))
    weights, step = np.zeros(FEATURES), np.zeros((2, 2))
    moments = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros((2, 2)), np.zeros((2, 2))]
    for turn in range(1, rounds + 1 if len(word) else 1):
        evidence = np.add.reduceat(weights[ids], start[:-1])[word]
        before, after = chain(evidence, first, step)
        wrong = np.bincount(word, chance(before + after) - label, len(distinct))
        follows = after[here + 1] + evidence[here + 1]
        both = np.stack([np.full(len(here), step[0, 0]), follows + step[0, 1], before[here] + step[1, 0], before[here] + follows + step[1, 1]])
        both = np.exp(both - both.max(axis=0))
        slopes = [np.bincount(ids, wrong[owner], FEATURES) + decay * weights, (both / both.sum(axis=0)).sum(axis=1).reshape(2, 2) - seen + decay * step]
        for n, (value, slope) in enumerate(zip((weights, step), slopes, strict=True)):  # Adam
            mean, square = moments[2 * n : 2 * n + 2]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return ToxicityModel(weights.astype("f4"), step)


def train(docs: DataFrame, labels: DataFrame, allowed: Column, rows: int = 1000) -> ToxicityModel | None:
    """A model from at most ``rows`` toxic and twice as many other documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0, 1 or null, which isn't learned from); ``allowed`` is a condition on doc_id. None if no document fits.
    """
    known = labels.where(allowed & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id", F.lit("toxicity")), "doc_id", "toxic"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(rows).unionByName(known.where("toxic = 0").orderBy(*order).limit(2 * rows))
    # At most 3 * rows ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull()).orderBy("doc_id", "text", "toxic").limit(3 * rows).collect()
    return fit([r.text for r in sample], np.array([r.toxic for r in sample])) if sample else None


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start and end of each offending passage, in bytes) of every document, by its whole text alone.

    Null and empty texts have score 0 and no spans, and so has every text without a model. Repeated rows each get a row, an
    empty table gives none, and other columns are left out.
    """

    def tag(batches):
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], BYTES_AT_ONCE):
                scores, spans = model.score(texts) if model else (np.zeros(len(texts)), [[] for _ in texts])
                found = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(texts)), pa.array(scores), found], ["doc_id", "score", "spans"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, "doc_id long, score double, spans array<struct<start: long, end: long>>")
