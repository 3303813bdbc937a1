"""Words of UTF-8 texts, and 64-bit hashes of words and word windows in whole arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Letters a-z, digits and everything outside ASCII form words; A-Z counts as a-z.
ALNUM = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 17
_ODD = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                 0x589965CC75374CC3], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of the hash base and of its inverse, modulo 2^64."""
    def run(base: int) -> np.ndarray:
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        return np.multiply.accumulate(p)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(17, int(n).bit_length()))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: any stretch's hash follows from its two ends."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def _blocks(text: bytes):
    """The text in blocks of about 128 kilobytes that end at white space."""
    at = 0
    while len(text) - at > _BLOCK:
        end = at + _BLOCK
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, words being stretches free of ASCII white space."""
    parts = []
    for block in _blocks(text):
        data = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(_SPACE[data], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        run = prefix_hash(data)
        _, down = powers(len(data))
        parts.append(mix((run[ends] - run[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash of each window of ``size`` consecutive words (at most five); of the whole
    sequence when it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out += words[i : i + n] * _ODD[i]
    return mix(out)
