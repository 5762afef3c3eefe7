"""Vectorised word splitting and hashing over whole Arrow batches of texts.

Texts are handled as UTF-8 bytes: the two word rules used here only ever split at ASCII
characters, and every byte of a non-ASCII character belongs to a word, so byte positions
give exactly the words that the character rules give.

* :data:`SPACE_WORDS`: runs of anything but blanks and ``\\t \\n \\v \\f \\r``.
* :data:`PLAIN_WORDS`: runs of ``0-9``, ``a-z`` and non-ASCII characters (after A-Z are
  lower-cased), so ASCII punctuation separates words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CODES = np.arange(256)
#: Lower-cases the bytes A-Z and leaves all others.
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
SPACE_WORDS = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
PLAIN_WORDS = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next batch."""
    if len(_powers[kind]) < n:
        steps = np.full(n, _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch of texts: ``hashes[first[i]:first[i + 1]]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def split_words(column: pa.Array, is_word: np.ndarray, lower: bool = True) -> Words:
    """Find and hash every word of every text; a null text has no words."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, none.astype(np.uint8))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    # A word starts where the byte before is no word byte or belongs to another text.
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begin[edges] = inside[edges]
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    finish[before] = inside[before]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power("up", len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def window_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions of a text mix two texts."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + words.hashes[k:k + n]
    return mix(out)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text; fewer words make one shingle of them all."""
    windows, out = window_hashes(words, size), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            own = np.sort(windows[a:b - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in words.hashes[a:b]:
                    whole = whole * _BASE + h
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
