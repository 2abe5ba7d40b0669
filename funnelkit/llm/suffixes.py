"""Sampled suffixes of texts, and exact comparison of the strings around them, in numpy.

A string of ``LENGTH`` bytes is sampled at the place in it whose next ``SEED`` bytes have the smallest hash. The place
depends on the string alone, so two equal strings are sampled alike, wherever they stand. Neighbouring strings mostly
share their sampled suffix; such a run of strings is one entry of a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from funnelkit.llm.shingles import _INVERSE, mixed, powers

LENGTH = 100  # bytes of a string that counts as repeated
SEED = 32  # bytes that choose and order suffixes
RIGHT = (LENGTH + SEED) // 2  # a string around a suffix's start holds this many bytes from there on,
LEFT = LENGTH - RIGHT  # or this many before it
BLOCK = 8  # neighbouring strings of an entry that stay together when a crowded key is split
SEGMENT = 1 << 17  # bytes worked on at once, few enough for a processor's cache; longer texts are cut with an overlap
_PLACE = np.uint64((1 << 22) - 1)  # bits that hold any place in a segment
_TABLE = mixed(np.arange(1, 257, dtype=np.uint64))


def packed(start: np.ndarray, tag: np.ndarray, count: np.ndarray) -> np.ndarray:
    """An entry's first byte, 15 bits of its text's hash, and its number of strings, in the order of first bytes."""
    return start.astype(np.int64) << 27 | (tag.astype(np.int64) & 0x7FFF) << 12 | count


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> 27, place & 0xFFF


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which the hash of any substring follows, and the factors that make it independent of place."""
    sums = np.append(np.uint64(0), np.cumsum(_TABLE[data] * powers(len(data))))
    return sums, powers(len(data) + 1, _INVERSE)


def _hashes(sums: np.ndarray, factors: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * factors[start] + (end - start).astype(np.uint64))


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of whole texts or of overlapping pieces: data, and per piece its text, its offset there and its end."""
    parts, owner, offset, size = [], [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SEGMENT):
            piece = text[at : at + SEGMENT + LENGTH - 1]
            parts.append(piece)
            owner.append(k)
            offset.append(at)
            size += len(piece)
            if size >= SEGMENT:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(owner), np.array(offset), np.cumsum([len(p) for p in parts])
                parts, owner, offset, size = [], [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(owner), np.array(offset), np.cumsum([len(p) for p in parts])


def entries(doc: np.ndarray, tag: np.ndarray, texts: list[bytes]) -> Iterator[pd.DataFrame]:
    """Suffix array entries, unsorted: key (the suffix's first four bytes, then a hash of the next), sides, whole,
    doc, place.

    ``whole`` is a 64-bit hash of all bytes that the entry's strings cover; entries of one key that share it count as
    equal. ``sides`` has 16 bits each for the bytes left and right of the suffix's start. An equal string in another entry reaches LEFT bytes back or RIGHT bytes
    on, so entries without an equal side share none.
    """
    for data, owner, offset, ends in segments(texts):
        sums, factors = _sums(data)
        seeds = np.arange(len(data) - SEED + 1)
        values = mixed((sums[SEED:] - sums[:-SEED]) * factors[: len(seeds)] + np.uint64(SEED))  # as _hashes gives them
        # The last bits of a seed's hash give way to its place, so the least value also tells where its first seed is.
        least, width = values & ~_PLACE | seeds.astype(np.uint64), 1
        span = LENGTH - SEED + 1  # seeds in a string
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
        begins = np.append(0, ends[:-1])
        piece = np.repeat(np.arange(len(ends)), ends - begins - LENGTH + 1)
        counts = ends - begins - LENGTH + 1
        strings = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begins[piece]
        smallest = least[strings]
        # Strings of an entry share the place of their seed. So no entry holds a string twice, also in text that repeats itself.
        moved = (smallest[1:] != smallest[:-1]) | (piece[1:] != piece[:-1])
        first = np.flatnonzero(np.append(True, moved))
        count = np.diff(np.append(first, len(strings)))
        start = strings[first]
        suffix = (smallest[first] & _PLACE).astype(np.int64)
        lead = np.zeros(len(suffix), np.uint64)
        for k in range(4):
            lead = lead << np.uint64(8) | data[suffix + k]
        low, high = begins[piece[first]], ends[piece[first]]
        left = _hashes(sums, factors, np.maximum(suffix - LEFT, low), suffix + SEED) >> np.uint64(48)
        right = _hashes(sums, factors, suffix, np.minimum(suffix + RIGHT, high)) >> np.uint64(48)
        whole = _hashes(sums, factors, start, start + count + LENGTH - 1)
        own = owner[piece[first]]
        yield pd.DataFrame({
            "key": (lead << np.uint64(32) | smallest[first] >> np.uint64(32)).view(np.int64),
            "sides": (left << np.uint64(16) | right).astype(np.uint32).view(np.int32),
            "whole": whole.view(np.int64),
            "doc": doc[own],
            "place": packed(start - begins[piece[first]] + offset[piece[first]], tag[own], count),
        })


def split_crowded(rows: pd.DataFrame) -> pd.DataFrame:
    """Splits entries (key, doc, place, bytes) of a crowded key into blocks of strings, each with a key of its own.

    The distance from a string's start to its sampled suffix depends on the string alone, so equal strings fall into
    blocks of the same distances. The bytes that all strings of a block hold make its new key: a passage that very many
    documents share is dealt over many keys, and the strings of one differ in their last few bytes only.
    """
    if not len(rows):
        return rows
    key, place = rows["key"].to_numpy(np.int64), rows["place"].to_numpy(np.int64)
    start, count = unpacked(place)
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    sums, factors = _sums(data)
    begins = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    seeds = begins[:, None] + np.arange(LENGTH - SEED + 1)
    sampled = _hashes(sums, factors, seeds, seeds + SEED) >> np.uint64(32) == (key.view(np.uint64) & np.uint64(0xFFFFFFFF))[:, None]
    suffix = sampled.argmax(axis=1)
    row = np.repeat(np.arange(len(rows)), count)
    shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    block = (suffix[row] - shift) // BLOCK
    first = np.flatnonzero(np.append(True, (np.diff(row) > 0) | (np.diff(block) != 0)))
    row, shift, block, held = row[first], shift[first], block[first], np.diff(np.append(first, len(row)))
    nearest, farthest = block * BLOCK, np.minimum(block * BLOCK + BLOCK - 1, LENGTH - SEED)
    at = begins[row] + suffix[row]
    core = _hashes(sums, factors, at - nearest, at + LENGTH - farthest)
    whole, lo = data.tobytes(), begins[row] + shift
    return pd.DataFrame({
        "key": mixed(core + block.astype(np.uint64)).view(np.int64),
        "doc": rows["doc"].to_numpy(np.int64)[row],
        "place": packed(start[row] + shift, place[row] >> 12, held),
        "bytes": [whole[a : a + n + LENGTH - 1] for a, n in zip(lo.tolist(), held.tolist())],
    })


def repeated_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges (doc, tag, lo, hi) of the bytes covered by strings that an earlier entry of the same key holds.

    Rows (key, doc, place, bytes) come in order of key, doc and place. Only hashes of the last key's strings are kept
    from one batch to the next.
    """
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        key, place = batch["key"].to_numpy(np.int64), batch["place"].to_numpy(np.int64)
        start, count = unpacked(place)
        data = np.frombuffer(b"".join(batch["bytes"]), np.uint8)
        sums, factors = _sums(data)
        begins = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
        row = np.repeat(np.arange(len(batch)), count)
        shift = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = begins[row] + shift
        hashes = _hashes(sums, factors, at, at + LENGTH) ^ mixed(key.view(np.uint64))[row]
        known = np.ones(len(hashes), bool)
        known[np.unique(hashes, return_index=True)[1]] = False
        if key[0] == last:
            known |= np.isin(hashes, seen)
        own = np.unique(hashes[key[row] == key[-1]])
        seen = np.union1d(seen, own) if key[-1] == last else own
        last = key[-1]
        # Neighbouring repeated strings of an entry make one range.
        hit = np.flatnonzero(known)
        if len(hit):
            opens = np.append(True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))
            lo, hi = hit[opens], hit[np.append(opens[1:], True)]
            yield pd.DataFrame({"doc": batch["doc"].to_numpy(np.int64)[row[lo]], "tag": place[row[lo]] >> 12 & 0x7FFF,
                                "lo": start[row[lo]] + shift[lo], "hi": start[row[hi]] + shift[hi] + LENGTH})
