"""Splitting batches of text into words with numpy, on the UTF-8 bytes.

All separators are ASCII, so byte positions never cut a character."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character that is neither a digit nor a letter.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """The lower-cased words of a batch of texts, one after another."""

    words: pa.Array
    data: np.ndarray  # the words' bytes without separators
    offsets: np.ndarray  # of each word in data
    counts: np.ndarray  # words in each text
    starts: np.ndarray  # of each word in the batch's own text bytes
    ends: np.ndarray
    text_offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def limits(self) -> np.ndarray:
        """First word of each text, and the end of the last text."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and each text's offset; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def split_words(texts: pa.Array, separators: np.ndarray) -> Words:
    """Lower-case A-Z and split each text at runs of separator bytes."""
    data, at = text_bytes(texts)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    first, last = at[:-1][filled], at[1:][filled] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    kept = LOWER[data[inside]]
    counts = np.diff(np.searchsorted(starts, at))
    return Words(string_array(kept, offsets), kept, offsets, counts, starts, ends, at)


def with_spaces(split: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space after each word, and each word's start there."""
    starts = split.offsets + np.arange(len(split.offsets))
    letters = np.ones(starts[-1], bool)
    letters[starts[1:] - 1] = False
    data = np.full(len(letters), 0x20, np.uint8)
    data[letters] = split.data
    return data, starts[:-1]


def cut_out(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, at_once: int = 1 << 16) -> pa.Array:
    """The stretches of ``data`` between given positions, copied some at a time to bound memory."""
    sizes = ends - begins
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(offsets[-1], np.uint8)
    for k in range(0, len(sizes), at_once):
        a, b = offsets[k], offsets[min(k + at_once, len(sizes))]
        shift = np.repeat(begins[k:k + at_once] - offsets[k:-1][:at_once], sizes[k:k + at_once])
        out[a:b] = data[shift + np.arange(a, b)]
    return string_array(out, offsets)
