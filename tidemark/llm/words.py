"""Words and word shingles of whole texts, hashed in vectorised numpy.

A word is a run of characters other than space and the control characters
tab to carriage return, with A-Z lower-cased. All functions take an Arrow
string array (null counts as empty text) and handle a batch of texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240131).integers(0, 2**64, 256, np.uint64)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15 | 5
_BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word; no word crosses from one text to the next.

    ``between`` tells for each byte value whether it stands between words.
    """
    inside = ~between[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[offsets < len(data)]
    before[cuts] = False
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and the index of each text's first word (one more at the end)."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, A-Z lower-cased; both ends are in order."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # blocks of whole words keep the working arrays small
        first = starts[done]
        upto = int(np.searchsorted(ends, first + _BLOCK, "right"))
        if upto <= done:  # a single word longer than a block
            hashes[done] = _long_word(data[first:ends[done]])
            done += 1
            continue
        part = data[first:ends[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _DOWN[:len(part)], dtype=np.uint64, out=sums[1:])
        a, b = starts[done:upto] - first, ends[done:upto] - first
        hashes[done:upto] = (sums[b] - sums[a]) * _UP[a]
        done = upto
    return mix(hashes)


def _long_word(word: np.ndarray) -> np.uint64:
    total = 0
    for i in range(0, len(word), _BLOCK):
        part = word[i:i + _BLOCK]
        total += int((_BYTE[part] * _DOWN[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, -i, 2**64)
    return np.uint64(total % 2**64)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order and with repeats, and each text's first index.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words none.
    """
    words, first = word_hashes(texts)
    return shingles_of_words(words, first, size)


def shingles_of_words(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], counts)
    width = np.repeat(np.minimum(n, size), counts)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        word = padded[at + i]
        if (width <= i).any():
            word = np.where(width > i, word, np.uint64(0))
        total = (total ^ word) * np.uint64(0xFF51AFD7ED558CCD) + np.uint64(i + 1)
        total ^= total >> np.uint64(29)
    return mix(total), out_first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
