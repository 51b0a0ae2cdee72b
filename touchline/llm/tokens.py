"""Word and shingle hashes of UTF-8 texts, computed with numpy inside Spark tasks.

A text is handled as one byte array: a running sum of byte values times powers
of an odd number gives the hash of any word from its two ends, so no word is
built as a Python object. Memory follows the text in hand, not the partition.
"""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Finds and hashes the words of texts; A-Z count as a-z unless fold_case is false.

    separators: the bytes that stand between words. All others belong to words,
    so multi-byte characters do unless their bytes are listed.
    """

    def __init__(self, separators: bytes, fold_case: bool = True):
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.values = mixed(codes + np.uint64(1))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = self.inside[np.frombuffer(text, dtype=np.uint8)]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def hashes(self, text: bytes, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """A 64-bit hash of each word, in text order."""
        starts, ends = spans or self.spans(text)
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        n = len(text)
        if len(self.powers) < n:
            size = 2 * n
            self.powers = np.cumprod(np.full(size, FACTOR, dtype=np.uint64))
            self.inverses = np.cumprod(np.full(size, INVERSE, dtype=np.uint64))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values[np.frombuffer(text, dtype=np.uint8)] * self.powers[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= np.uint64(FACTOR)
        total += words[k:k + n]
    return mixed(total)


def shingle_set(text: bytes | None, words: Words, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `length` words.

    A text with fewer words is one run; without words the set is empty.
    """
    found = words.hashes(text or b"")
    return np.unique(run_hashes(found, min(length, len(found)))) if len(found) else found
