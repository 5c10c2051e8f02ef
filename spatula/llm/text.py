"""Words of whole Arrow text batches as 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are hashed together up to this size, which bounds the temporary arrays; a longer text goes alone."""

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
LETTER_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the 64-bit finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def byte_chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as (first row, UTF-8 bytes, text starts and end); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and for each text the index of its first word (and the end).

    A word is a longest run of bytes outside `separators`; words never cross texts.
    """
    letter = np.ones(256, bool)
    letter[list(separators)] = False
    inside = letter[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    kept = np.flatnonzero(inside)
    if not len(kept):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    values = LETTER_VALUES.copy()
    values[65:91] = values[97:123]
    first = np.flatnonzero(begins[kept])
    return run_hashes(data[kept], first, values), np.searchsorted(kept[first], starts)


def run_hashes(data: np.ndarray, first: np.ndarray, values: np.ndarray = LETTER_VALUES) -> np.ndarray:
    """A hash of each run of bytes; runs lie end to end and `first` says where each begins."""
    lengths = np.diff(first, append=len(data))
    powers = np.full(int(lengths.max(initial=1)), BASE)
    powers[0] = 1
    place = np.arange(len(data)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(values[data] * np.cumprod(powers)[place], first)) if len(first) else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each text's runs start; fewer words form one run."""
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(starts[:-1], runs) + np.arange(out_starts[-1]) - np.repeat(out_starts[:-1], runs)
    end = np.repeat(starts[1:], runs)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        there = at < end
        hashes = mix(hashes * BASE + np.where(there, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(k)))
    return hashes, out_starts
