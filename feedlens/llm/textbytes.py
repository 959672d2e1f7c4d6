"""Texts as flat byte arrays, and the word and shingle hashes computed on them.

An Arrow column of strings already lies in memory as one byte buffer with
offsets. Working on that buffer with numpy keeps whole documents out of Python
objects: a word is a pair of byte positions, its identity a 64-bit hash.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 16
#: For operators that need many times the memory of their text.
SMALL_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NON_WORD = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) <= n:
        size = 1 << n.bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch follows: ``mix((sums[end] - sums[start]) * down[start])``."""
    up, down = _power(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return sums, down


@dataclass
class Texts:
    """The bytes of several texts end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in order: byte range, number of the text each stands in, hash, and hashes of leading parts."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    stems: list[np.ndarray]


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(raw, at - at[0])


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps idle Python workers, with all they once took."""
    _powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, most_rows: int = BLOCK_ROWS) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, one row at least and ``most_rows`` at most."""
    for batch in batches:
        i = batch.schema.get_field_index(column)
        offsets = texts_of(batch.column(i)).offsets
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            stop = min(stop, start + most_rows)
            piece = batch.slice(start, stop - start)
            yield piece, texts_of(piece.column(i))
            start = stop
    release_memory()


def runs_of(texts: Texts, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each maximal run of non-separator bytes begins and ends; runs never reach into the next text."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~separators[texts.data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words_of(texts: Texts, separators: np.ndarray = SPACES, fold: np.ndarray | None = None, stems: tuple[int, ...] = ()) -> Words:
    """Split texts into maximal runs of non-separator bytes.

    ``fold`` maps bytes first, for example to lower case. ``stems`` asks for
    hashes of the first so many bytes of each word, the whole word if shorter.
    """
    data = texts.data if fold is None else fold[texts.data]
    first, last = runs_of(Texts(data, texts.offsets), separators)
    sums, down = byte_sums(data)
    upto = lambda end: mix((sums[end] - sums[first]) * down[first])
    return Words(first, last, np.searchsorted(texts.offsets, first, "right") - 1, upto(last), [upto(np.minimum(last, first + n)) for n in stems])


def shingles_of(words: Words, n_texts: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``width`` words and the text of each.

    A text with fewer words gives one shingle of all its words, a text
    without words gives none.
    """
    counts = np.bincount(words.text, minlength=n_texts)
    found, where = [], []
    begins = np.cumsum(counts) - counts
    for size in range(1, width + 1):
        if size == width:
            at = np.arange(max(0, len(words.text) - width + 1))
            at = at[words.text[at] == words.text[at + width - 1]]
        else:
            at = begins[counts == size]
        value = np.full(len(at), size, np.uint64)
        for k in range(size):
            value = value * np.uint64(_BASE) + words.hashes[at + k]
        found.append(mix(value))
        where.append(words.text[at])
    return np.concatenate(found), np.concatenate(where)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on."""
    sums, down = byte_sums(data)
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


class Lookup:
    """Finds the places of 64-bit keys in an array of distinct keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.shift = np.uint64(62 - max(4, int(len(keys)).bit_length()))
        self.slots = np.full((1 << (64 - int(self.shift))) + 64, -1, np.int32)
        left, home, step = np.arange(len(keys), dtype=np.int32), self._home(self.keys), 0
        while len(left):
            if step >= 64:
                raise ValueError("keys must be distinct")
            slot = home[left] + step
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            left, step = left[self.slots[slot] != left], step + 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        keys = keys.astype(np.uint64, copy=False)
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = self._home(keys)
        found = self.slots[slot]
        open_keys = np.flatnonzero((self.keys[found] != keys) & (found >= 0))
        found[(self.keys[found] != keys)] = -1
        step = 0
        while len(open_keys):
            step += 1
            at = self.slots[slot[open_keys] + step]
            hit = (at >= 0) & (self.keys[at] == keys[open_keys])
            found[open_keys[hit]] = at[hit]
            open_keys = open_keys[(at >= 0) & ~hit]
        return found
