"""Words of whole batches of texts as 64-bit hashes, computed on byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII letters and digits and every byte of a longer UTF-8 character belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUES = np.arange(1, 257, dtype=np.uint64)

_powers: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 4096)
        steps = (np.full(size, b, np.uint64) for b in (_BASE, _INVERSE))
        _powers = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (SplitMix64's finishing steps)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(texts: Iterable[str | None], in_word: np.ndarray = _IN_WORD, values: np.ndarray | None = None,
               fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, for each text, where its words begin (one more entry ends the last).

    A word is a run of letters and digits; case does not count. A null text has no words.
    ``in_word`` can name other bytes that belong to words, and ``values`` gives
    each byte a number of its own, for a second, independent hash.
    """
    raw = [(t.lower() if fold_case else t).encode("utf-8", "replace") if t else b"" for t in texts]
    values = _VALUES if values is None else values
    bounds = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    hashes, begins, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < bounds[-1]:
        end = min(at + PIECE_BYTES, int(bounds[-1]))
        while end < bounds[-1] and in_word[data[end - 1]]:  # never cut a word
            ahead = np.flatnonzero(~in_word[data[end:end + 4096]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + 4096, int(bounds[-1]))
        piece = data[at:end]
        inside = np.concatenate([[False], in_word[piece], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        if len(edges):
            power, inverse = _power_tables(len(piece) + 1)
            terms = np.append(values[piece] * power[:len(piece)], np.uint64(0))
            starts = edges[::2]
            hashes.append(mix(np.add.reduceat(terms, edges)[::2] * inverse[starts]))
            begins.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by the position of its first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mix(total)


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The same for long runs, in time that does not depend on ``n``; the hashes are others."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(words) + 1)
    total = np.concatenate([[np.uint64(0)], np.add.accumulate(words * power[:len(words)])])
    return mix((total[n:] - total[:-n]) * inverse[:len(words) - n + 1])


def in_pieces(texts: list, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Slices of a batch holding about ``limit`` characters each, so memory follows the slice."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
