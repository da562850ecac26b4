"""Spelling variants: words one letter apart, and the form that most texts use.

If one edit turns a word into another, their left or their right halves are
equal. So words are dealt by both halves, and near words meet in some
group. A group's words, each closed by a delimiter, are indexed by the ranks of their suffixes
(an FM-index), once as written and once backwards. The words themselves
are then looked up: one half exactly, narrowing an interval of ranks letter by letter,
and on through the other half with one letter changed, added or left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

LETTERS = r"[a-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SuffixRanks:
    """FM-index of words given as one array of letters (from 1 on) and their lengths."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.words = len(lengths)
        text = np.insert(letters, np.cumsum(lengths), 0)  # 0 closes each word
        word = np.repeat(np.arange(self.words), lengths + 1)
        # Delimiters rank by their word, so that all suffixes differ. Ranks by the first letters are doubled until they do.
        rank = np.where(text == 0, word, self.words + text)
        step = 1
        while True:
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == len(text):
                break
            rank = rank * len(text) + np.append(rank[step:], np.zeros(min(step, len(text)), "i8"))
            step *= 2
        start = np.argsort(rank)
        before = text[start - 1]
        self.size = len(text) + 1
        self.symbols = range(1, int(text.max(initial=0)) + 1)
        self._sorted = np.sort(before * self.size + np.arange(len(text)))
        self._part = np.searchsorted(self._sorted, np.arange(len(self.symbols) + 2) * self.size)
        self._first_of = word[start[before == 0]]

    def before(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Interval bounds after putting a letter in front of what the intervals stand for."""
        return np.searchsorted(self._sorted, symbols * self.size + ranks)

    def each_before(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """The same for one letter in front of all."""
        a, b = self._part[symbol : symbol + 2]
        return a + np.searchsorted(self._sorted[a:b], symbol * self.size + ranks)

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals stand for a whole word, and for which."""
        low, high = self.each_before(0, low), self.each_before(0, high)
        found = np.flatnonzero(low < high)
        return found, self._first_of[low[found]]


def one_edit_away(index: SuffixRanks, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked word, indexed word) that one edit turns into each other and whose last ``exact`` letters are equal.

    A pair may come more than once.
    """
    ends = np.cumsum(lengths)

    def put_next(state: np.ndarray) -> np.ndarray:
        """The states that have letters left, with the next one put in front."""
        state = state[:, state[1] > 0]
        asked, left, low, high = state
        symbol = letters[ends[asked] - lengths[asked] + left - 1]
        state = np.stack([asked, left - 1, index.before(symbol, low), index.before(symbol, high)])
        return state[:, state[2] < state[3]]

    n = len(lengths)
    # Rows: asked word, letters left, interval of ranks. At first, that of all word ends.
    clean = np.stack([np.arange(n), lengths, np.zeros(n, "i8"), np.full(n, index.words)])
    waiting = exact.copy()
    while waiting.any():
        moved = put_next(clean[:, waiting[clean[0]] > 0])
        clean = np.concatenate([clean[:, waiting[clean[0]] == 0], moved], axis=1)
        waiting = np.maximum(waiting - 1, 0)
    edited, found = np.empty((4, 0), "i8"), []
    while clean.size or edited.size:
        edited = put_next(edited)
        parts = [edited]
        asked, left, low, high = clean
        some = left > 0
        own = np.where(some, letters[ends[asked] - lengths[asked] + np.maximum(left, 1) - 1], 0)
        parts.append(np.stack([asked, left - 1, low, high])[:, some])  # left out
        for symbol in index.symbols:
            after = np.stack([asked, left, index.each_before(symbol, low), index.each_before(symbol, high)])
            there = after[2] < after[3]
            parts.append(after[:, there])  # added
            parts.append((after - [[0], [1], [0], [0]])[:, there & some & (own != symbol)])  # changed
        clean = put_next(clean)
        edited = np.concatenate(parts, axis=1)
        done = edited[:, edited[1] == 0]
        edited = edited[:, edited[1] > 0]
        which, word = index.whole(done[2], done[3])
        found.append(np.stack([done[0][which], word]))
    return tuple(np.concatenate([np.empty((2, 0), "i8"), *found], axis=1))


def near_in_group(group: pa.Table) -> pa.Table:
    """Near words among a group's: each asked word with each indexed one that lies near."""
    backwards = group["backwards"][0].as_py()
    words = group.group_by("word").aggregate([("n", "max"), ("indexed", "max")])
    names, counts, indexed = words["word"].to_pylist(), words["n_max"], words["indexed_max"].to_numpy()
    lengths = np.fromiter(map(len, names), "i8", len(names))
    points = np.frombuffer("".join(w[::-1] if backwards else w for w in names).encode("utf-32-le"), "<u4")
    letters = np.unique(points, return_inverse=True)[1] + 1
    index = SuffixRanks(letters[np.repeat(indexed, lengths)], lengths[indexed])
    asked, found = one_edit_away(index, letters, lengths, lengths // 2 if backwards else (lengths - 1) // 2)
    pairs = np.unique(asked * len(names) + np.flatnonzero(indexed)[found])
    asked, found = np.divmod(pairs, len(names))
    return pa.table({"word": words["word"].take(pa.array(asked)), "near": words["word"].take(pa.array(found)), "near_n": counts.take(pa.array(found))})


def near_words(words: DataFrame, group_words: int = 50_000) -> DataFrame:
    """All ordered pairs of near words, each once: word, near, near_n. ``words`` has word (distinct) and n.

    Words are dealt into groups of about ``group_words`` by their halves. A half that more words share is indexed in
    blocks of that size, and all of its words are looked up in each.
    """
    size = F.length("word")

    def halves(backwards: bool, *lengths) -> list:
        side = F.left if backwards else F.right
        return [F.struct(F.lit(backwards).alias("backwards"), side(F.col("word"), n.cast("int")).alias("half")) for n in lengths]

    # The longer word of a pair may be this one or have a letter more.
    keys = F.array_distinct(F.array(*halves(True, F.floor(size / 2), F.floor((size + 1) / 2)), *halves(False, F.floor((size - 1) / 2), F.floor(size / 2))))
    dealt = materialize(words.select("word", "n", F.explode(keys).alias("key")).select("word", "n", "key.*"))
    large = dealt.groupBy("backwards", "half").agg(F.ceil(F.count("*") / group_words).alias("blocks")).where("blocks > 1")
    groups = max(1, -(-dealt.count() // group_words))
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        dealt.join(large, ["backwards", "half"], "left")
        .withColumn("own", F.pmod(F.xxhash64("word"), blocks))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("word", "n", "backwards", (F.col("block") == F.col("own")).alias("indexed"), F.pmod(F.xxhash64("half", "block"), F.lit(groups)).alias("deal"))
        .groupBy("backwards", "deal")
        .applyInArrow(near_in_group, "word string, near string, near_n long")
        .dropDuplicates(["word", "near"])
    )


def words_of(docs: DataFrame) -> DataFrame:
    """Every word of the texts: doc_id, word. Words are runs of letters (up to U+00FF), with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def follow(forms: DataFrame) -> DataFrame:
    """Adds ``root``, the end of each word's chain of forms (the word itself if it has none).

    Every step looks twice as far ahead. A form is at least twice as frequent, so chains are short and have no circles.
    """
    chain = materialize(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        ahead = chain.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(chain.join(ahead, "root").select("word", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")))
        chain = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return forms.join(chain, "word")


def spelling_variants(words: DataFrame, shortest: int = 5, rarest: int = 3, group_words: int = 50_000) -> DataFrame:
    """Per distinct word of at least ``shortest`` letters that occurs ``rarest`` times or more: word, form, root, n, n_near, form_n.

    ``words`` has a row per occurrence (see ``words_of``). Near words (n_near of them) differ by one letter changed, added or left
    out. A word's form is the most frequent near word (of equal ones the first in code-point order), if that is at
    least twice as frequent as the word; its root is where the chain of forms ends.

    Null words don't count, repeated rows count each time, an empty table gives no rows, and other columns are left out.
    """
    counts = materialize(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest))
    near = near_words(counts, group_words)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    ruled = -F.col("best.n") >= 2 * F.col("n")
    forms = materialize(
        counts.join(best, "word", "left").select(
            "word",
            F.when(ruled, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(ruled, -F.col("best.n")).alias("form_n"),
        )
    )
    return follow(forms).select("word", "form", "root", "n", "n_near", "form_n")
