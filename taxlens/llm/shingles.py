"""Word shingles of whole texts as 64-bit hashes, computed a buffer at a time."""

from __future__ import annotations

import numpy as np

from taxlens.llm.texts import Chunk

WORDS = 5

# Words are runs of letters and digits; every character beyond ASCII counts as a letter.
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = True
_IS_WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_BACK = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base * base and so on, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(part: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word: first byte, last byte (exclusive), hash without regard to A-Z or a-z, and its text's place in `part`."""
    data = _LOWER[np.frombuffer(part.data, np.uint8)]
    inside = _IS_WORD[data]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers(_BASE, len(data)), dtype=np.uint64)])
    word = mixed((run[ends] - run[starts]) * powers(_BACK, len(data))[starts])
    return starts, ends, word, np.searchsorted(part.starts, starts, side="right") - 1


def shingles(part: Chunk, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes, numbers of occurrences, and the text's place in `part`.

    Sorted by text. A text of fewer words is one shingle; a text without
    words has none.
    """
    _, _, word, owner = word_hashes(part)
    if not len(word):
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)
    count = np.bincount(owner, minlength=len(part))
    last = np.cumsum(count)[owner]
    place = np.arange(len(word))
    # A shingle starts at each word with enough words after it, or at the first of a short text.
    begins = (place + words <= last) | ((count[owner] < words) & (place == last - count[owner]))
    at = np.flatnonzero(begins)
    value = np.zeros(len(at), np.uint64)
    for i in range(words):
        step = np.minimum(at + i, len(word) - 1)
        value = mixed(value * np.uint64(31) + np.where(at + i < last[at], word[step], np.uint64(i)))
    order = np.lexsort((value, owner[at]))
    value, own = value[order], owner[at][order]
    new = np.flatnonzero((np.diff(value, prepend=value[:1] + np.uint64(1)) != 0) | (np.diff(own, prepend=-1) != 0))
    return value[new], np.diff(np.append(new, len(value))).astype(float), own[new]
