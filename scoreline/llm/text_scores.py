"""Scoring texts by a language model that mixes bit predictors.

Each word is told in binary steps, down a tree that has frequent words near its
root. At each step the corpus and each of its languages predict the branch from
the words they have counted below it. A mixer adds their logits under weights that
a gate picks by the language the text looks like so far. The weights adapt while a
text is read, so each text ends with its own.

One leaf of the tree stands for all words that the corpus doesn't have. These are
spelled, again bit by bit: each byte (A-Z in lower case) is one of 64 symbols, told
in six binary steps. Predictors with contexts of none to three earlier symbols, the
longest ones hashed, give the odds they have counted, and a mixer adds their logits
under weights that a gate picks by step and by how well known the longest context
is. These weights are learned online, with each predictor counting without the
text it is asked about.

At last the probability of each word is weighed against what the text has said before.

Spelling is only asked for what new words look like, so it is learned from the
words that a group of texts has once. The counts of four successive symbols are
sums over all groups; there are at most 2**24 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize

STEPS = 6
SYMBOLS = 1 << STEPS
END, RARE = 0, 1
HASHED = 1 << 15
GATES = 12
GROUP_ROWS = 1500
END_WORD = b""  # no word is empty
ADAPTING = (3000.0, 3.0, 0.7)  # how many occurrences the corpus weighs as much as, after none, one and two words of context
LOT = 256  # texts read side by side
STRETCH = 64  # most words read under the same weights
RATE = 0.0005
FARTHEST = 1.0  # how far one stretch can move the weights, so texts of one odd word over and over don't upset them
LEAST = -600.0  # natural logarithm; lower ones would be zero as plain probabilities
SPELLING = -1  # marks counts of four symbols among those of words
FREQUENT = 1 << 17  # a word that is at least one in so many has a leaf of its own; others of a language share one and are told apart by their counts


def folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").lower()


class Alphabet:
    """A symbol for the end, one for all rare bytes and one for each of the 62 most frequent bytes."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        self.symbol = np.full(256, RARE, "u1")
        self.symbol[order[: SYMBOLS - 2]] = np.arange(2, SYMBOLS)
        rare = np.where(self.symbol == RARE, counts + 0.1, 0)
        # What it costs to tell a rare byte from the other rare ones.
        self.extra = np.where(self.symbol == RARE, np.log10(np.maximum(rare, 1e-9) / rare.sum()), 0)

    def codes(self, data: bytes) -> np.ndarray:
        """Each symbol of a text and its end, with the three before it, as a 24-bit number.

        What lies before the last space is left out (zero), so words are spelled alike after any other word.
        """
        s = np.zeros(len(data) + 4, "i4")
        s[3:-1] = self.symbol[np.frombuffer(data, "u1")]
        one, space = s[2:-1], self.symbol[ord(" ")]
        two = np.where(one == space, 0, s[1:-2])
        three = np.where((one == space) | (two == space), 0, s[:-3])
        return ((three << 6 | two) << 6 | one) << 6 | s[3:]


class Mixer:
    """The fitted predictors and weights."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, passes: int = 4, rate: float = 0.02):
        self.tables = []
        for context in self._contexts(codes):
            size = 1 + int(context.max(initial=0))
            flat = np.bincount(context * SYMBOLS + (codes & 63), counts, size * SYMBOLS).astype("f4").reshape(size, SYMBOLS)
            # For each step, the count below every node of the binary tree over symbols.
            self.tables.append([flat.reshape(size, -1, 1 << level).sum(axis=2) for level in range(STEPS + 1)])
        self.weights = np.full((STEPS, GATES, len(self.tables)), 0.4, "f8")
        random = np.random.default_rng(2)
        # Texts come in the order of chance; codes stand for as many places as they were counted.
        share = np.sqrt(counts / max(1, counts.sum()))
        for n in range(passes if len(codes) else 0):
            for part in np.array_split(random.permutation(len(codes)), max(1, len(codes) // 2048)):
                self._learn(codes[part], share[part] / max(1e-12, share[part].mean()), rate / (1 + n))

    @staticmethod
    def _contexts(codes: np.ndarray) -> list[np.ndarray]:
        one, two, three = (codes >> 6) & 63, (codes >> 6) & 4095, (codes >> 6).astype("i8")
        return [np.zeros(len(codes), "i8"), one, two, (three * 0x9E3779B1 >> 9) % HASHED]

    def _inputs(self, codes: np.ndarray, own: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Step, bit, gate and the predictors' logits; ``own`` is left out of every count."""
        symbol = codes & 63
        contexts = [np.minimum(c, len(t[0]) - 1) for c, t in zip(self._contexts(codes), self.tables, strict=True)]
        known = [c < len(t[0]) for c, t in zip(self._contexts(codes), self.tables, strict=True)]
        for level in range(STEPS - 1, -1, -1):
            node = symbol >> level
            bit = node & 1
            logits = np.empty((len(codes), len(self.tables)))
            for k, table in enumerate(self.tables):
                one = np.where(known[k], table[level][contexts[k], node | 1], 0) - own * bit
                zero = np.where(known[k], table[level][contexts[k], node & ~1], 0) - own * (1 - bit)
                logits[:, k] = np.log((np.maximum(one, 0) + 0.05) / (np.maximum(zero, 0) + 0.05))
            seen = np.maximum(one + zero, 0)
            yield level, bit, np.minimum(GATES - 1, np.log2(seen + 1)).astype("i8"), logits

    def _learn(self, codes: np.ndarray, share: np.ndarray, rate: float) -> None:
        for level, bit, gate, logits in self._inputs(codes, 1):
            weights = self.weights[level]
            p = 1 / (1 + np.exp(-np.clip((logits * weights[gate]).sum(axis=1), -20, 20)))
            step = logits * (share * (bit - p))[:, None]
            times = np.maximum(1, np.bincount(gate, share, GATES))
            for k in range(weights.shape[1]):
                weights[:, k] += rate * np.bincount(gate, step[:, k], GATES) / times

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each code's last symbol after the three before."""
        total = np.zeros(len(codes))
        for level, bit, gate, logits in self._inputs(codes, 0):
            x = np.clip((logits * self.weights[level][gate]).sum(axis=1), -20, 20)
            total -= np.logaddexp(0, np.where(bit == 1, -x, x))
        return total / np.log(10)


class Speller:
    """Probabilities of spellings, with each run of four symbols worked out once."""

    def __init__(self, alphabet: Alphabet, mixer: Mixer):
        self.alphabet, self.mixer, self.table = alphabet, mixer, None

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's bytes and a space, after a space."""
        if self.table is None:
            self.table = np.full(1 << 24, np.nan, "f4")
        line = b" ".join([b"", *words, b""])
        codes = self.alphabet.codes(line)[1:-1]
        new = np.unique(codes[np.isnan(self.table[codes])])
        self.table[new] = self.mixer.log10(new)
        values = self.table[codes] + self.alphabet.extra[np.frombuffer(line, "u1")[1:]]
        ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
        return np.add.reduceat(values, np.append(0, ends[:-1]))


def alphabet_of(texts: DataFrame) -> Alphabet:
    """The alphabet for every row of ``texts`` (text)."""

    def histogram(batches):
        total = np.zeros(256, "i8")
        for batch in batches:
            for text in batch["text"].to_pylist():
                total += np.bincount(np.frombuffer(folded(text), "u1"), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), "int32"), pa.array(total)], ["byte", "n"])

    counts = np.zeros(256)
    for row in texts.mapInArrow(histogram, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[row["byte"]] = row["n"]
    return Alphabet(counts)


def _word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key occurred before its place."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    out = np.empty(len(keys), "i8")
    out[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    return out


def adapted(p: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Probabilities of a text's words once the text's earlier part is taken into account.

    ``words`` numbers the text's words, ``p`` has the probability of each.
    What followed the last none, one and two words earlier in the text is
    weighed in turn against the probability so far, by how often they occurred.
    """
    context, seen = np.zeros(len(words), "i8"), np.arange(len(words))
    for strength in ADAPTING:
        both = context * 0x9E3779B97F4A7 + words + 1  # hashed, wraps around
        hits = _earlier(both)
        p = (hits + strength * p) / (seen + strength)
        context, seen = np.append(0, both[:-1]), np.append(0, hits[:-1])
    return p


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordTree:
    """Words as series of binary steps, with what the corpus and each language predict at every step.

    ``counts`` has a row for each leaf and a column for each language; the last leaf is that of new words.
    """

    def __init__(self, counts: np.ndarray):
        counts = counts[:, counts.any(axis=0) | (np.arange(counts.shape[1]) == 0)]
        leaves = len(counts)
        below = np.zeros((2 * leaves - 1, counts.shape[1]))
        below[:leaves] = counts
        weight = counts.sum(axis=1).tolist()
        self.parent, self.sibling = np.full(len(below), -1), np.zeros(len(below), "i8")
        free = iter(range(leaves, len(below)))

        def joined(heap: list[tuple[float, int]]) -> tuple[float, int]:
            heapify(heap)
            while len(heap) > 1:
                (n, one), (m, other) = heappop(heap), heappop(heap)
                top = next(free)
                self.parent[[one, other]], self.sibling[[one, other]] = top, (other, one)
                below[top] = below[one] + below[other]
                heappush(heap, (n + m, top))
            return heap[0]

        # Words of one language share a branch, so the first steps tell the language.
        most = counts[:-1].argmax(axis=1)
        branches = [joined([(weight[i], i) for i in np.flatnonzero(most == k).tolist()]) for k in np.unique(most)]
        joined([*branches, (weight[-1], leaves - 1)])
        overall = below.sum(axis=1) + 0.5
        share = overall / (overall + overall[self.sibling])
        by_language = (below + share[:, None]) / (below[self.sibling] + 1 - share[:, None])
        # The logit of going to a node rather than to its sibling: by the corpus, then by each language.
        self.logits = np.log(np.column_stack([overall / overall[self.sibling], by_language])).astype("f4")
        self._lay_out(leaves)
        single = -np.logaddexp(0, -self.logits[self.steps, 1:])
        self.evidence = np.add.reduceat(single, self.first, axis=0)
        self.prior = np.log((below[-1] + 1) / (below[-1] + 1).sum())

    def _lay_out(self, leaves: int) -> None:
        """The nodes on the way to each leaf, one leaf after the other."""
        leaf, node, ways = np.arange(leaves), np.arange(leaves), []
        while len(leaf):
            ways.append((leaf, node))
            up = self.parent[node]
            on = self.parent[up] >= 0
            leaf, node = leaf[on], up[on]
        leaf, node = (np.concatenate(part) for part in zip(*ways, strict=True))
        self.steps = node[np.argsort(leaf, kind="stable")].astype("i4")
        self.length = np.bincount(leaf, minlength=leaves)
        self.first = np.cumsum(self.length) - self.length

    def log(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each word's leaf, for texts that follow each other in ``words``."""
        out = np.empty(len(words))
        starts = np.cumsum(lengths) - lengths
        longest = np.argsort(-lengths, kind="stable")
        for lot in np.array_split(longest, -(-len(lengths) // LOT) or 1):
            self._read(words, starts[lot], lengths[lot], out)
        return out

    def _read(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray) -> None:
        """Reads texts side by side, the longest first; weights and gates change after each stretch of words."""
        languages = len(self.prior)
        weights = np.tile(np.eye(languages, 1 + languages, 1), (len(starts), 1, 1))
        seen = np.tile(self.prior, (len(starts), 1))
        at, size = 0, 1
        while open_texts := int((lengths > at).sum()):
            taken = np.minimum(lengths[:open_texts] - at, size)
            places = _stretches(starts[:open_texts] + at, taken)
            leaf = words[places]
            steps = self.length[leaf]
            word_starts, text_starts = np.cumsum(steps) - steps, np.cumsum(taken) - taken
            nodes = self.steps.take(_stretches(self.first[leaf], steps))
            logits = np.ascontiguousarray(self.logits.take(nodes, axis=0, mode="clip").T)
            gate = np.exp(seen[:open_texts] - seen[:open_texts].max(axis=1, keepdims=True))
            gate /= gate.sum(axis=1, keepdims=True)
            mix = np.einsum("tg,tgk->kt", gate, weights[:open_texts]).astype("f4")
            mixed = np.einsum("ks,ks->s", logits, np.repeat(mix, np.add.reduceat(steps, text_starts), axis=1))
            wrong = np.exp(-np.clip(mixed, -20, 20))
            out[places] = -np.add.reduceat(np.log1p(wrong), word_starts)
            wrong /= 1 + wrong
            slope = np.stack([np.add.reduceat(one * wrong, word_starts[text_starts]) for one in logits], axis=1)
            rate = RATE / np.maximum(1, np.linalg.norm(slope, axis=1) * RATE / FARTHEST)
            weights[:open_texts] += (rate[:, None] * gate)[:, :, None] * slope[:, None, :]
            seen[:open_texts] += np.add.reduceat(self.evidence[leaf], text_starts, axis=0)
            at, size = at + size, min(STRETCH, max(1, at + size))


def _log10(log_p: np.ndarray, words: np.ndarray) -> float:
    """log10 probability of a text, from the natural logarithms of its words before they adapt to the text."""
    total = np.log10(adapted(np.exp(np.maximum(log_p, LEAST)), words)).sum()
    if log_p.min() < LEAST:
        # Only what the text says for the first time depends on how unlikely it was.
        total += np.minimum(log_p - LEAST, 0)[_earlier(words) == 0].sum() / np.log(10)
    return float(total)


class Words:
    """The fitted tree over a corpus, the leaves of its words, and the spelling of new ones.

    ``frequent`` has the counts by language of the words with leaves of their own, in the order of ``keys``, which are sorted;
    ``others`` those of all other words, ``once`` the number of words seen once, both by
    the language that has the word most.
    """

    def __init__(self, keys: np.ndarray, frequent: np.ndarray, others: np.ndarray, once: np.ndarray, speller: Speller):
        self.keys, self.others, self.speller = keys, others.sum(axis=1), speller
        self.tree = WordTree(np.vstack([frequent, others, once]))

    def leaves(self, words: list[bytes], keys: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each word, and the natural log probability of the word among those that share the leaf."""
        total, most = count.sum(axis=1), count.argmax(axis=1)
        leaf, share = len(self.keys) + most, np.zeros(len(words))
        own = np.isin(keys, self.keys)
        leaf[own] = np.searchsorted(self.keys, keys[own])
        other = ~own & (total > 0)
        share[other] = np.log(total[other] / self.others[most[other]])
        new = np.flatnonzero(total == 0)
        if len(new):
            leaf[new] = len(self.keys) + len(self.others)
            share[new] = self.speller.log10([words[i] for i in new]) * np.log(10)
        return leaf, share


def _kinds(rows: DataFrame, most: int) -> list[str]:
    """The ``most`` most frequent languages; all other texts are one further kind."""
    return [r["lang"] for r in rows.where("lang IS NOT NULL").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()]


def _counted(table: pa.Table, kinds: int) -> tuple[list[bytes], list[np.ndarray], np.ndarray]:
    """The different words of some texts, each text as numbers of words, and how often texts to learn from have each word, by kind."""
    texts = [[*folded(text.as_py()).split(), END_WORD] for text in table["text"]]
    every = [*set(chain.from_iterable(texts))]
    place = {word: i for i, word in enumerate(every)}
    numbers = [np.fromiter(map(place.__getitem__, words), "i8", len(words)) for words in texts]
    count = np.zeros((len(every), kinds), "i8")
    learn, kind = ~table["held_out"].to_numpy(), table["kind"].to_numpy()
    for k in range(kinds):
        some = [numbers[i] for i in np.flatnonzero(learn & (kind == k))]
        if some:
            count[:, k] = np.bincount(np.concatenate(some), minlength=len(every))
    return every, numbers, count


def scores(docs: DataFrame, folds: int = 7, held: int = 2, languages: int = 7) -> DataFrame:
    """Scores of every text, learned from those outside one fold: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    The fold of a document is the CRC-32 of its id as text, modulo ``folds``.
    ``base_score`` is that of a smoothed word count: tokens are the words and one
    end per text. ``score`` is the model's log10 probability of the same tokens, and
    ``bits_per_byte`` what they cost for each byte of the text and its end. A null
    text counts as empty, a null id as fold 0.

    Words are counted by language of the texts learned from: each of the most
    frequent ``languages``, and one for all others and null. Each is a predictor of
    the mixer, and the text itself tells which to trust; its own ``lang`` isn't read.

    Words travel as 64-bit hashes, once per group of documents, so frequent
    words make no hot keys. Words that only one group has aren't sent back to it.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang", (fold == held).alias("held_out"))
    names = _kinds(rows.where("NOT held_out"), languages)
    kinds = len(names) + 1
    kind = F.coalesce(*[F.when(F.col("lang") == name, n) for n, name in enumerate(names)], F.lit(len(names)))
    rows = rows.withColumn("kind", kind).drop("lang")
    alphabet = alphabet_of(rows.where("NOT held_out").select("text"))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    grouped = rows.withColumn("word_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))

    def words(table: pa.Table) -> pa.Table:
        every, _, count = _counted(table, kinds)
        keys = np.fromiter(map(_word_key, every), "i8", len(every))
        at, kind = np.nonzero(count)
        new = np.flatnonzero(~count.any(axis=1))
        once = b" ".join([b"", *(every[i] for i in np.flatnonzero(count.sum(axis=1) == 1) if every[i]), b""])
        code, times = np.unique(alphabet.codes(once)[1:-1], return_counts=True)
        return pa.table(
            {
                "word_group": pa.array([table["word_group"][0].as_py()] * (len(at) + len(new) + len(code)), "int32"),
                "word": np.concatenate([keys[at], keys[new], code]),
                "kind": pa.array(np.concatenate([kind, np.zeros(len(new), "i8"), np.full(len(code), SPELLING)]), "int32"),
                "n": np.concatenate([count[at, kind], np.zeros(len(new), "i8"), times]),
            }
        )

    noted = materialize(grouped.groupBy("word_group").applyInArrow(words, "word_group int, word long, kind int, n long"))
    grams = noted.where(F.col("kind") == SPELLING).groupBy("word").agg(F.sum("n").alias("n")).toPandas().sort_values("word")
    speller = Speller(alphabet, Mixer(grams["word"].to_numpy("i8"), grams["n"].to_numpy("f8")))
    met = noted.where(F.col("kind") != SPELLING)
    by_kind = [f"n{k}" for k in range(kinds)]
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(name) for k, name in enumerate(by_kind)]
    spread = (F.min("word_group") < F.max("word_group")).alias("shared")
    counts = materialize(met.groupBy("word").agg(spread, F.sum("n").alias("count"), *sums).where("count > 0").drop("count"))
    all_kinds = F.array(*by_kind)
    most = (F.array_position(all_kinds, F.array_max(all_kinds)) - 1).alias("most")
    summed = counts.select("word", *by_kind, sum(map(F.col, by_kind)).alias("n"), most)
    others, once, vocabulary = np.zeros((kinds, kinds), "i8"), np.zeros(kinds, "i8"), 0
    for row in summed.groupBy("most").agg(F.count("*").alias("v"), F.count_if(F.col("n") == 1).alias("once"), *[F.sum(n).alias(n) for n in by_kind]).collect():
        others[row["most"]], once[row["most"]] = [row[n] for n in by_kind], row["once"]
        vocabulary += row["v"]
    train_tokens = int(others.sum())
    frequent = summed.where(F.col("n") * FREQUENT >= train_tokens).toPandas().sort_values("word")
    np.subtract.at(others, frequent["most"].to_numpy("i8"), frequent[by_kind].to_numpy("i8"))
    fitted = Words(frequent["word"].to_numpy("i8"), frequent[by_kind].to_numpy("i8"), others, once, speller)
    model = rows.sparkSession.sparkContext.broadcast(fitted)
    known = met.select("word_group", "word").join(counts.where("shared").drop("shared"), "word")

    def score(table: pa.Table, counted: pa.Table) -> pa.Table:
        every, texts, count = _counted(table, kinds)
        keys = np.fromiter(map(_word_key, every), "i8", len(every))
        if len(counted):
            order = np.argsort(keys)
            at = order[np.searchsorted(keys, counted["word"].to_numpy(), sorter=order)]
            count[at] = np.stack([counted[n].to_numpy() for n in by_kind], axis=1)
        c = count.sum(axis=1)
        base = np.log10((c + 1) / (train_tokens + vocabulary + 1))
        out = []
        if texts:
            leaf, share = model.value.leaves(every, keys, count)
            words, lengths = np.concatenate(texts), np.fromiter(map(len, texts), "i8", len(texts))
            likely = np.split(model.value.tree.log(leaf[words], lengths) + share[words], np.cumsum(lengths)[:-1])
            out = [(len(at), int((c[at] > 0).sum()), float(base[at].sum()), _log10(log_p, at)) for at, log_p in zip(texts, likely, strict=True)]
        tokens, seen, base, whole = zip(*out, strict=True) if out else [[]] * 4
        size = 1 + pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(tokens, "int64"),
                "n_known": pa.array(seen, "int64"),
                "train_tokens": pa.array([train_tokens] * len(out), "int64"),
                "base_score": pa.array(base, "float64"),
                "score": pa.array(whole, "float64"),
                "bits_per_byte": pa.array(np.array(whole, "f8") * -np.log2(10) / size),
            }
        )

    return (
        grouped.groupBy("word_group")
        .cogroup(known.groupBy("word_group"))
        .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    )
