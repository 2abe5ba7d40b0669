"""Hashes of words and word shingles, computed for many texts at once in numpy."""

from __future__ import annotations

import numpy as np

from funnelkit.llm.texts import as_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
#: Lower-cases A-Z; white space (blank, tab to carriage return) becomes 0, which no other byte becomes.
_PLAIN = np.array([0 if c == 32 or 9 <= c <= 13 else c + 33 if 65 <= c <= 90 else c + 1 for c in range(256)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    found = np.ones(max(n, 1), np.uint64)
    found[1:] = base
    return np.multiply.accumulate(found)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (run without white space, A-Z in lower case) and each text's first word."""
    raw, ends = as_bytes([f"{t or ''} " for t in texts])
    data = _PLAIN[raw]
    blank = data == 0
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    stops = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    # The sum of byte * base**place over a word, shifted to the word's start, depends on the word alone.
    sums = np.append(np.uint64(0), np.cumsum(data * powers(len(data))))
    hashes = (sums[stops] - sums[starts]) * powers(len(data), _INVERSE)[starts] if len(starts) else sums[:0]
    return mixed(hashes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, ends)


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words; a shorter text is one run, an empty one none."""
    return [found for found, _ in ranked_shingle_sets(texts, length, np.zeros(1, np.uint16))]


def ranked_shingle_sets(texts: list[str | None], length: int, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``shingle_sets``, each with the count of every run's rarest word by ``counts`` (see ``word_counts``)."""
    words, first = word_hashes(texts)
    seen = counts[(words & np.uint64(len(counts) - 1)).astype(np.int64)]
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    rarest = np.full(len(runs), np.iinfo(counts.dtype).max, counts.dtype)
    for k in range(length):
        runs = runs * _ODD + words[k : k + len(runs)]
        rarest = np.minimum(rarest, seen[k : k + len(runs)])
    runs = mixed(runs)
    found = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= length:
            shingles, at = np.unique(runs[lo : hi - length + 1], return_index=True)
            found.append((shingles, rarest[lo + at]))
        elif hi > lo:
            run = (words[lo:hi] * powers(hi - lo)).sum(keepdims=True)
            found.append((mixed(run + np.uint64(hi - lo)), seen[lo:hi].min(keepdims=True)))
        else:
            found.append((np.zeros(0, np.uint64), seen[:0]))
    return found


def word_counts(texts: list[str | None], slots: int) -> np.ndarray:
    """How many words fall into each of ``slots`` (a power of two), by their hashes."""
    words, _ = word_hashes(texts)
    return np.bincount((words & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
