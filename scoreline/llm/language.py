"""Language of documents by string kernels.

The kernel of two texts is the share of byte n-grams (2 to 4 bytes, hashed)
that both contain, however often. Texts are compared with a fixed set of landmark texts (Nyström);
kernel ridge regression gives one weight per landmark and language, so a
batch of texts is scored by two matrix products. A long text would contain nearly every
hashed n-gram, so it is scored in consecutive parts, whose values are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tokens import slices

DIMENSIONS = 8192
PART_BYTES = 4096
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 1 << 20


def presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams each part of a text has; an n-gram belongs to the part that it starts in."""
    data = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-8", "replace"), "u1").astype("u4")
    parts = max(1, -(-len(data) // PART_BYTES))
    seen = np.zeros((parts, DIMENSIONS), bool)
    ends = np.arange(1, parts + 1) * len(data) // parts
    gram = data
    for n in (2, 3, 4):
        if len(data) < n:
            break
        gram = gram[:-1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
        slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(19)
        for part, of_part in zip(seen, np.split(slot, ends[:-1]), strict=True):
            part[of_part] = True
    return seen


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common n-grams over the geometric mean of both counts."""
    a, b = a.astype("f4"), b.astype("f4")
    size = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return (a @ b.T) / size


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def decide(self, seen: np.ndarray) -> np.ndarray:
        """A value per text and language, near 1 for its own and -1 for others."""
        return kernel(seen, self.landmarks) @ self.weights

    def values(self, texts: list[str]) -> np.ndarray:
        """The same for whole texts: the mean over the parts of each."""
        seen = [presence(t) for t in texts]
        count = np.array([len(x) for x in seen])
        return np.add.reduceat(self.decide(np.concatenate(seen)), np.cumsum(count) - count) / count[:, None]


def fit(seen: np.ndarray, lang: list[str], share: np.ndarray, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """One-versus-rest ridge regression on kernel values with landmarks taken in turn from each language.

    ``share`` is how much of its document each row is, and how much it counts.
    """
    names = sorted(set(lang))
    where = [[i for i, x in enumerate(lang) if x == name] for name in names]
    turns = [rows[i] for i in range(landmarks) for rows in where if i < len(rows)]
    marks = seen[turns[: max(landmarks, len(names))]]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype("f8"))
    some = values > 1e-6
    root = vectors[:, some] / np.sqrt(values[some])
    x = kernel(seen, marks) @ root
    y = np.where(np.array(lang)[:, None] == np.array(names), 1.0, -1.0)
    weight = share / np.array([share[rows].sum() for rows in where])[np.searchsorted(names, lang)]  # languages count alike
    weight *= share.sum() / len(names)
    solved = np.linalg.solve((x.T * weight) @ x + ridge * np.eye(x.shape[1]), (x.T * weight) @ y)
    return LanguageModel(names, marks, (root @ solved).astype("f4"))


def train(docs: DataFrame, allowed: Column, rows: int = 500) -> LanguageModel | None:
    """A model from about ``rows`` documents of each language among those ``allowed``, chosen by a hash of their id.

    All parts of a long document are learned from and share its weight, so that one document doesn't outweigh others.
    None if no allowed document has a language.
    """
    known = docs.where(allowed & F.col("lang").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row per language
    if not counts:
        return None
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows / n)])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)

    def pack(batches):
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                bits = [np.packbits(x).tobytes() for x in presence(text.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(bits)), pa.array(bits, "binary"), pa.repeat(1 / len(bits), len(bits))], ["lang", "seen", "share"]
                )

    sample = known.where(draw < rate).select("lang", "text").mapInArrow(pack, "lang string, seen binary, share double").collect()
    if not sample:
        return None
    seen = np.stack([np.unpackbits(np.frombuffer(r.seen, "u1")) for r in sample]).astype(bool)
    return fit(seen, [r["lang"] for r in sample], np.array([r["share"] for r in sample]))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) of every document, by its whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts without a model. Of equally likely languages the first in order is given.
    Repeated rows each get a row, an empty table gives none, and other columns are left out.
    """

    def label(batches):
        for batch in batches:
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), "und", object), np.zeros(len(batch))
            if model:
                for at in range(0, len(batch), ROWS_AT_ONCE):
                    values = np.concatenate([model.values(texts.to_pylist()) for texts in slices(batch["text"].slice(at, ROWS_AT_ONCE), BYTES_AT_ONCE)])
                    part = slice(at, at + len(values))
                    names[part] = np.array(model.languages, object)[values.argmax(axis=1)]
                    scores[part] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
            names[~letters], scores[~letters] = "und", 0
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, "string"), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")).mapInArrow(label, "doc_id long, lang_pred string, score double")
