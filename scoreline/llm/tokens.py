"""Token ids of whole texts, with every distinct word of a run of texts encoded once.

Byte-pair encoders never merge across the places where their own pattern splits
a text, and all of them split before the last white-space character in front of
a word. So texts are cut there, each distinct piece is encoded once, and
the ids are put together again. They equal those of encoding a text in one go.
A worker remembers the ids of the words it met last, for the texts that follow.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 16 << 20
PIECES_AT_ONCE = 1000
PIECES_A_LINE = 30  # the encoder's time for a piece grows with the line that it stands in
STRETCHES_AT_ONCE = 100_000
PIECES_KEPT = 1 << 20
LONGEST_KEPT = 40  # bytes: longer pieces seldom come again

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# First bytes of the white space outside ASCII: what starts with one of them isn't cut off.
MAYBE_WHITE = WHITE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[pa.LargeStringArray]:
    """The texts in order, in runs of at most ``size`` bytes (or one longer text); null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8"))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts[first:last]
        first = last


def cut_pieces(texts: pa.LargeStringArray, breaks: np.ndarray = WHITE) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts' pieces in order, and the number of the first piece of each text (with the total at the end).

    A piece begins with a single character of ``breaks`` (a flag per byte), or with its text.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "<i8")[texts.offset : texts.offset + len(texts) + 1]
    data = (data or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    raw = np.frombuffer(data, "u1")
    starts_piece = breaks[raw]
    starts_piece[1:] &= ~breaks[raw[:-1]]
    starts_piece[:-1] &= ~MAYBE_WHITE[raw[1:]]
    filled = offsets[:-1] < offsets[1:]
    starts_piece[offsets[1:][filled] - 1] = False  # the last character of a text has no word behind it
    starts_piece[offsets[:-1][filled]] = True
    starts = np.append(np.flatnonzero(starts_piece), len(raw)).astype("<i8")
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data), np.searchsorted(starts, offsets)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after another."""
    parts = [values[:0]]
    for at in range(0, len(starts), STRETCHES_AT_ONCE):  # positions take more room than what they point at
        start, length = starts[at : at + STRETCHES_AT_ONCE], lengths[at : at + STRETCHES_AT_ONCE]
        ends = np.cumsum(length)
        parts.append(values[np.repeat(start - ends + length, length) + np.arange(ends[-1])])
    return np.concatenate(parts)


class PieceMemory:
    """What ``work_out`` tells about pieces, remembered from one run of texts to the next.

    ``work_out`` takes distinct pieces and gives a row for each, in order, with the piece itself as ``piece``. Its rows must not
    depend on which pieces it is given together. Short pieces are remembered, at most ``kept``: those of the latest texts first.
    """

    def __init__(self, work_out: Callable[[pa.LargeStringArray], pa.RecordBatch], kept: int = PIECES_KEPT):
        self._work_out, self._kept = work_out, kept
        self._known = work_out(pa.array([], pa.large_string()))

    def rows(self, pieces: pa.LargeStringArray) -> pa.RecordBatch:
        """The rows of distinct pieces, in order."""
        pa.default_memory_pool().release_unused()  # what earlier texts took goes back to the system
        known = self._known
        found = pc.index_in(pieces, value_set=known["piece"])
        new = found.is_null().to_numpy(zero_copy_only=False)
        row = found.fill_null(0).to_numpy().astype("i8")
        row[new] = len(known) + np.arange(new.sum())
        rows = pa.concat_batches([known, self._work_out(pieces.filter(pa.array(new)))]).take(pa.array(row))
        latest = rows.filter(pc.less_equal(pc.binary_length(rows["piece"]), LONGEST_KEPT))[: self._kept]
        absent = np.ones(len(known), bool)
        absent[row[~new]] = False
        earlier = known.take(pa.array(np.flatnonzero(absent)[: self._kept - len(latest)]))
        self._known = pa.concat_batches([latest, earlier])
        return rows


class TextEncoder:
    """Encodes texts with a vocabulary file of the tokenizers library.

    Tokens added to the vocabulary, such as ``<|endoftext|>``, get their own id
    where a text holds them literally.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        if hasattr(self._tokenizer.model, "_resize_cache"):  # each piece comes once, so keeping its ids only takes time
            self._tokenizer.model._resize_cache(0)
        # An added token parts what stands around it, so it can stand between pieces that are encoded together.
        added = self._tokenizer.get_added_tokens_decoder()
        self._mark_id, self._mark = max((number, token.content) for number, token in added.items())
        self._memory = PieceMemory(self._ids_of_pieces)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, each piece's closed by the mark, and where the marks are."""
        lines = [self._mark.join([*pieces[at : at + PIECES_A_LINE], ""]) for at in range(0, len(pieces), PIECES_A_LINE)]
        ids = np.array([i for e in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], "<u4")
        marks = np.flatnonzero(ids == self._mark_id)
        if len(marks) != len(pieces):  # a text holds the mark itself
            each = [[*e.ids, self._mark_id] for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            ids, marks = np.array([i for e in each for i in e], "<u4"), np.cumsum([len(e) for e in each]) - 1
        return ids, marks

    def _ids_of_pieces(self, pieces: pa.LargeStringArray) -> pa.RecordBatch:
        ids, ends, total = [np.empty(0, "<u4")], [np.zeros(1, "i8")], 0
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some, marks = self._encode_pieces(pieces[at : at + PIECES_AT_ONCE].to_pylist())
            ids.append(np.delete(some, marks))
            ends.append(total + marks - np.arange(len(marks)))
            total += len(ids[-1])
        return pa.record_batch({"piece": pieces, "ids": pa.LargeListArray.from_arrays(pa.array(np.concatenate(ends)), pa.array(np.concatenate(ids)))})

    def encode(self, texts: pa.LargeStringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (unsigned 32-bit), each text closed by ``end_id``, and where each text's begin and the last one's end."""
        pieces, first_piece = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        ids = self._memory.rows(coded.dictionary)["ids"]
        which, bounds = coded.indices.to_numpy(), ids.offsets.to_numpy()
        lengths = np.diff(bounds)[which]
        flat = gather(ids.values.to_numpy(), bounds[which], lengths)
        offsets = np.append(0, np.cumsum(lengths))[first_piece]
        return np.insert(flat, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path)
