"""Which tokens of two tokenizers cover the same bytes of a text.

One vocabulary is a byte-level one of the tokenizers library (A), the other a
sentencepiece model (B). Each library tells where its tokens end in the text:
A in characters, B in bytes. These are coarse cuts, since tokens that share a character
have the same ones; the tokens' own bytes tell them apart.

Texts are worked on in blocks. A block knows its own token pairs and in how many of
its documents each stands; the counts of all blocks are added up, and each
block gets those of its own pairs back. So what travels grows with the
distinct pairs of a block, not with its tokens. A worker remembers how the words it met
last are aligned, for the blocks that follow.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tokens import PieceMemory, cut_pieces, gather, slices
from scoreline.session import materialize

BLOCK_BYTES = 8 << 20
PIECES_AT_ONCE = 1000
PIECES_KEPT = 1 << 18
LINKS_AT_ONCE = 500_000
# Each block is written and read by itself. By default a file's first hundred rows share their pages, and a block is a row of about 10 MB.
BLOCK_BY_BLOCK = {"parquet.block.row.count.limit": "1"}
SPACE = np.arange(256) == 32
SIGNS = pa.array([",", "|", ";"])
B_BITS = 32  # a pair is A's id above these bits and B's id in them

BLOCK_SCHEMA = """block long, pairs array<long>, holders array<int>, doc_id array<long>, n_a array<long>, n_b array<long>,
    n_groups array<long>, groups_sha256 array<string>, piece array<int>, first_piece array<long>, link array<int>, first_link array<long>"""
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(hidden)}


def columns(pairs: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(pairs), "i8", 2 * len(pairs)).reshape(-1, 2).T


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(values[1:] != values[:-1], True)] if len(values) else values


def refine(coarse: np.ndarray, closes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ends of tokens in bytes: as given where a token ``closes`` a character, else counted back from there by token sizes."""
    ends = np.cumsum(sizes)
    closing = np.flatnonzero(closes)[np.cumsum(closes) - closes]
    return coarse[closing] - (ends[closing] - ends)


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), "i8", len(tokens))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._flat = np.frombuffer(b"".join(tokens), "u1")

    def joined(self, ids: np.ndarray) -> bytes:
        return gather(self._flat, self._starts[ids], self.sizes[ids]).tobytes()


class Aligner:
    """Both tokenizers, and what a run of pieces looks like under them."""

    def __init__(self, byte_level: str, sentence_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=sentence_model)
        of = byte_level_characters()
        vocabulary = self._a.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self._a_bytes, self._b_bytes = TokenBytes(a_bytes), TokenBytes(b_bytes)
        self.memory = PieceMemory(self._align_each, PIECES_KEPT)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A's and of B's tokens in a text that begins with a space; None if either doesn't give the text back."""
        raw = text.encode()
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        a_ids, b_ids = np.array(a.ids, "i8"), np.array(b["ids"], "i8")
        if self._a_bytes.joined(a_ids) != raw or self._b_bytes.joined(b_ids) != raw:
            return None
        characters = np.append(np.flatnonzero((np.frombuffer(raw, "u1") & 0xC0) != 0x80), len(raw))
        starts, ends = columns(a.offsets)
        a_ends = refine(characters[ends], np.append(starts[1:] >= ends[:-1], True), self._a_bytes.sizes[a_ids])
        starts, ends = columns(b["offsets"]) + 1
        starts[0] = 0  # the space that B adds itself
        b_ends = refine(ends, ends > starts, self._b_bytes.sizes[b_ids])
        return a_ids, a_ends, b_ids, b_ends

    def align(self, pieces: list[str]) -> Iterator[Aligned]:
        """What the tokens of consecutive pieces are like. No piece but the last may end in a space, which would grow together with the next one's."""
        spans = self.spans("".join(pieces))
        if spans:
            yield describe(pieces, *spans)
        elif len(pieces) == 1:
            yield Aligned(np.array([[-1, 0, 0, 0]]), np.empty(0, "i8"), [b""])
        else:
            for piece in pieces:
                yield from self.align([piece])

    def _align_each(self, pieces: pa.LargeStringArray) -> pa.RecordBatch:
        # Pieces that end in a space come last and one by one.
        alone = pc.ends_with(pieces, " ").to_numpy(zero_copy_only=False)
        order = np.argsort(alone, kind="stable")
        together = len(order) - int(alone.sum())
        bounds = [*range(0, together, PIECES_AT_ONCE), *range(together, len(order) + 1)]
        found = [part for a, b in pairwise(bounds) for part in self.align(pieces.take(pa.array(order[a:b])).to_pylist())]
        sizes = np.concatenate([np.empty((0, 4), "i8"), *(f.sizes for f in found)])
        links = pa.array(np.concatenate([np.empty(0, "i8"), *(f.links for f in found)]))
        rows = {name: pa.array(size.astype("i4")) for name, size in zip(("n_a", "n_b", "n_groups"), sizes.T, strict=False)}
        rows["links"] = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[:, 3]))), links)
        rows["groups"] = pa.array([text for f in found for text in f.groups], pa.large_binary())
        return pa.record_batch({"piece": pieces, **{name: values.take(pa.array(np.argsort(order))) for name, values in rows.items()}})


@dataclass(frozen=True)
class Aligned:
    """Per piece, its number of A tokens (-1 if it has no tokens at all), B tokens, groups and links; all links; and per
    piece its groups as text, each closed by ``;``."""

    sizes: np.ndarray
    links: np.ndarray
    groups: list[bytes]


def describe(pieces: list[str], a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Aligned:
    ends = np.cumsum([len(p.encode()) for p in pieces])
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    again = cuts[1:] == cuts[:-1]
    groups, cuts = cuts[1:][again], cuts[np.append(~again, True)]
    # Between two cuts lies one A token and one B token.
    links = (a[np.searchsorted(a_ends, cuts)] << B_BITS) | b[np.searchsorted(b_ends, cuts)]
    # A's tokens of a group come before B's.
    side = np.concatenate([np.searchsorted(groups, a_ends) * 2, np.searchsorted(groups, b_ends) * 2 + 1])
    order = np.argsort(side, kind="stable")
    side = np.append(side[order], -1)
    step = side[1:] - side[:-1]
    sign = SIGNS.take(pa.array(np.where(step == 0, 0, np.where((step == 1) & (side[:-1] % 2 == 0), 1, 2))))
    written = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast("string"), sign, "")
    text, place = written.buffers()[2].to_pybytes(), np.frombuffer(written.buffers()[1], "<i4")
    until = np.stack([np.searchsorted(of, ends, "right") for of in (a_ends, b_ends, groups, cuts)], axis=1)
    at = [0, *place[until[:, 0] + until[:, 1]].tolist()]
    return Aligned(np.diff(until, axis=0, prepend=0), links, [text[i:j] for i, j in pairwise(at)])


@lru_cache(maxsize=1)
def aligner(byte_level: str, sentence_model: str) -> Aligner:
    """One per worker process."""
    return Aligner(byte_level, sentence_model)


def blocks(docs: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """One row per block of texts: its distinct pairs with the number of its documents that hold each, and what its documents are made of.

    ``piece`` has the number of each piece of the block's texts, text by text from ``first_piece`` on; ``link`` has the place
    in ``pairs`` of each link of each distinct piece, from ``first_link`` on.
    """

    def build(batches):
        both = aligner(byte_level, sentence_model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], BLOCK_BYTES):
                yield pa.RecordBatch.from_pylist([{"block": number, **block_of(both, batch["doc_id"].slice(done, len(texts)), texts)}], BLOCK_ARROW)
                done += len(texts)
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, BLOCK_SCHEMA)


LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
BLOCK_ARROW = pa.schema(
    {"block": pa.int64(), "pairs": LONGS, "holders": INTS, "doc_id": LONGS, "n_a": LONGS, "n_b": LONGS, "n_groups": LONGS}
    | {"groups_sha256": pa.list_(pa.string()), "piece": INTS, "first_piece": LONGS, "link": INTS, "first_link": LONGS}
)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each bound and the next."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def block_of(both: Aligner, doc_id: pa.Array, texts: pa.LargeStringArray) -> dict:
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    pieces, first = cut_pieces(spaced, SPACE)
    coded = pieces.dictionary_encode()
    aligned = both.memory.rows(coded.dictionary)
    piece = coded.indices.to_numpy()
    n_a, n_b, n_groups = (aligned[name].to_numpy() for name in ("n_a", "n_b", "n_groups"))
    # A text with a piece that has no tokens has none at all.
    whole = np.repeat(sums((n_a < 0)[piece], first) == 0, np.diff(first))
    piece, first = piece[whole], np.append(0, np.cumsum(whole))[first]
    written = aligned["groups"].to_pylist()
    digests = [hashlib.sha256(b"".join([written[i] for i in piece[a:b].tolist()])[:-1]).hexdigest() if b > a else "" for a, b in pairwise(first.tolist())]
    pairs, link = np.unique(aligned["links"].values.to_numpy(), return_inverse=True)
    first_link = aligned["links"].offsets.to_numpy()
    return {
        "pairs": pairs,
        "holders": holders(piece, first, link, first_link, len(pairs)),
        "doc_id": doc_id,
        "n_a": sums(n_a[piece], first),
        "n_b": sums(n_b[piece], first),
        "n_groups": sums(n_groups[piece], first),
        "groups_sha256": digests,
        "piece": piece,
        "first_piece": first,
        "link": link,
        "first_link": first_link,
    }


def holders(piece: np.ndarray, first: np.ndarray, link: np.ndarray, first_link: np.ndarray, pairs: int) -> np.ndarray:
    """In how many texts each pair of a block stands."""
    found = np.zeros(pairs, "i8")
    sizes = np.diff(first_link)
    ends = np.append(0, np.cumsum(sizes[piece]))[first]
    at = 0
    while at < len(first) - 1:  # runs of texts with a bounded number of links, or one longer text
        until = max(at + 1, int(np.searchsorted(ends, ends[at] + LINKS_AT_ONCE, "right")) - 1)
        here = piece[first[at] : first[until]]
        text = np.repeat(np.arange(until - at), np.diff(first[at : until + 1]))
        once = distinct(text * len(sizes) + here)  # each piece once a text
        text, here = np.divmod(once, max(len(sizes), 1))
        held = distinct(np.repeat(text, sizes[here]) * pairs + gather(link, first_link[here], sizes[here]))
        found += np.bincount(held % max(pairs, 1), minlength=pairs)
        at = until
    return found


def align_tokens(docs: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """How the tokens of both vocabularies cover each text, and how usual its links are.

    A text is encoded with a space before it. Where tokens of A and B end at the same byte, they are cut into groups; A and B
    tokens that share bytes are linked. A pair of ids counts as often as there are documents in which the two are linked.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair counts most, or as much as any, of those
    with the same A id), count_sum (over all links) and groups_sha256 (of groups written as ``a1,a2|b1;a3|b2,b3``).
    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have zeros and an empty digest. Repeated rows
    are documents of their own, an empty table gives no rows, and other columns are left out.
    """
    made = materialize(blocks(docs, byte_level, sentence_model), **BLOCK_BY_BLOCK)
    held = made.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select(F.col("block").alias("owner"), F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", B_BITS))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    values = held.select("owner", "pair").join(known, "pair")
    rest = made.drop("pairs", "holders")

    def finish(block: pa.Table, of_pairs: pa.Table) -> pa.Table:
        order = np.argsort(of_pairs["pair"].to_numpy())
        row = {name: block[name].chunk(0).values for name in block.column_names if name != "block"}
        link, first_link, piece, first = (row[n].to_numpy() for n in ("link", "first_link", "piece", "first_piece"))
        count, best = of_pairs["count"].to_numpy()[order], of_pairs["best"].to_numpy()[order]
        of_text = {
            "n_links": np.diff(first_link),
            "n_best": sums(best[link], first_link),
            "count_sum": sums(count[link], first_link),
        }
        columns = {name: row[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
        columns |= {name: pa.array(sums(of_piece[piece], first)) for name, of_piece in of_text.items()}
        return pa.table({**columns, "groups_sha256": row["groups_sha256"]})

    return rest.groupBy("block").cogroup(values.groupBy("owner")).applyInArrow(finish, RESULT_SCHEMA)
