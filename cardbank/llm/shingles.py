"""Word shingles of whole texts as 64-bit hashes, computed on Arrow string buffers with numpy.

Words are runs of anything but space and the control characters tab to carriage return, with
A to Z lower-cased. The set of a text holds its distinct runs of ``SIZE`` words; a shorter text
has its whole word sequence as its only shingle, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SIZE = 5
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODE = _rng.integers(0, 1 << 64, 256, np.uint64)
_CODE[65:91] = _CODE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = _rng.integers(0, 1 << 64, SIZE, np.uint64) | np.uint64(1)
_LENGTH = _rng.integers(0, 1 << 64, SIZE + 1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``CHUNK_BYTES``; one longer text is a slice of its own."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).cast(pa.int64()))
    at = 0
    while at < len(texts):
        limit = (sizes[at - 1] if at else 0) + CHUNK_BYTES
        end = max(at + 1, int(np.searchsorted(sizes, limit, "right")))
        yield texts.slice(at, end - at)
        at = end


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    bounds = ends - ends[0]
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers, out=sums[1:])
    powers.fill(_INVERSE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return mix((sums[end] - sums[start]) * powers[start]), np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    sets: list[np.ndarray] = []
    for part in chunks(texts):
        words, at = _word_hashes(part)
        runs = np.full(max(0, len(words) - SIZE + 1), _LENGTH[SIZE])
        for k in range(SIZE):
            runs += words[k:k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
            n = end - begin
            if n >= SIZE:
                own = np.sort(runs[begin:end - SIZE + 1])
                fresh = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                sets.append(own[fresh])
            elif n:
                whole = (words[begin:end] * _PLACE[:n]).sum(dtype=np.uint64, keepdims=True)
                sets.append(mix(whole + _LENGTH[n]))
            else:
                sets.append(np.empty(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash signatures (texts x coordinates, int32); the sets must not be empty."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 64, coordinates, np.uint64) | np.uint64(1)
    masks = rng.integers(0, 1 << 64, coordinates, np.uint64)
    out = np.empty((len(sets), coordinates), np.int32)
    at = 0
    while at < len(sets):
        end, total = at, 0
        while end < len(sets) and (end == at or total + len(sets[end]) <= 1 << 16):
            total += len(sets[end])
            end += 1
        own = np.concatenate(sets[at:end])
        starts = np.cumsum([0, *map(len, sets[at:end - 1])])
        for k in range(coordinates):
            hashed = (((own ^ masks[k]) * factors[k]) >> np.uint64(32)).astype(np.uint32)
            out[at:end, k] = np.minimum.reduceat(hashed, starts).view(np.int32)
        at = end
    return out


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """The number of hashes that two sorted distinct arrays share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))
