"""64-bit hashes of the words of many texts at once, computed on arrays.

A word is a run of characters other than ASCII white space; A-Z count as lower case.  A word's hash is a polynomial
in its bytes, read off the running sum over the whole text, so no word is ever made into an object of its own.
Two words share a hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed together; a longer text is a group of its own.
GROUP_BYTES = 1_000_000

_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_ROOT = 0x9E3779B97F4A7C15
_ROOT_INVERSE = pow(_ROOT, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(root: int, n: int) -> np.ndarray:
    out = np.full(n, root, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes texts group by group, keeping the powers that every group needs."""

    def __init__(self):
        self._grow(GROUP_BYTES)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_ROOT, n), _powers(_ROOT_INVERSE, n)

    def hash_groups(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(hashes, counts)`` for each group of texts in turn: all words' hashes, and how many each text has."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            if group and size + len(data) >= GROUP_BYTES:
                yield self._hash_group(group)
                group, size = [], 0
            group.append(data)
            size += len(data) + 1
        if group:
            yield self._hash_group(group)

    def _hash_group(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join([*texts, b""]).translate(_FOLDED), np.uint8)
        if len(data) >= len(self.up):
            self._grow(len(data) + 1)
        inside = data != 32
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        total = np.cumsum(_BYTE_VALUES[data] * self.up[:len(data)], dtype=np.uint64)
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        hashes = mix((total[stops - 1] - before) * self.down[starts])
        ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)
