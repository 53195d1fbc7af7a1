"""One level of an n-gram trie, in a memory-mapped file.

The level holds the n-grams that add one word to some contexts.  Successors of a
context lie side by side, sorted by word; a pointer says where each context's
successors begin.  Pointers never fall, so they are kept in Elias-Fano form: low bits
as they are, high bits as gaps in a bit string.  Each n-gram has its smoothed
log-probability in 16 bits.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 16 / 65535  # a stored weight is a negative decimal logarithm in these steps
POPCOUNT = np.array([b.bit_count() for b in range(256)], np.uint8)
#: The place of the k-th one in each byte.
NTH_ONE = np.array([[([p for p in range(8) if b >> p & 1] + [8] * 8)[k] for k in range(8)] for b in range(256)], np.uint8)


def quantise(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-logs / STEP), 0, 65534).astype(np.uint16)


class EliasFano:
    """A non-falling sequence of integers with direct access to each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, bits: int):
        self.low, self.high, self.ones, self.bits = low, high, ones, bits

    @staticmethod
    def parts(values: np.ndarray) -> tuple[dict[str, np.ndarray], int]:
        """Arrays to store, and the number of low bits."""
        bits = max(0, int(np.log2(max(int(values[-1]), 1) / len(values)))) if values[-1] > len(values) else 0
        places = (values >> bits) + np.arange(len(values))
        string = np.zeros(int(places[-1]) // 64 * 64 + 64, np.uint8)
        string[places] = 1
        high = np.packbits(string, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(POPCOUNT[high].reshape(-1, 8).sum(axis=1, dtype=np.int64))[:-1]])
        return {"low": (values & (1 << bits) - 1).astype(np.uint16 if bits <= 16 else np.uint64), "high": high, "ones": ones.astype(np.int64)}, bits

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, index, side="right") - 1
        rest = index - self.ones[word]
        octets = self.high.reshape(-1, 8)[word]
        before = np.cumsum(POPCOUNT[octets], axis=1, dtype=np.int64)
        octet = (before <= rest[:, None]).sum(axis=1)
        at = np.arange(len(index))
        rest = rest - np.where(octet > 0, before[at, octet - 1], 0)
        place = word * 64 + octet * 8 + NTH_ONE[octets[at, octet], rest]
        return (place - index << self.bits) + self.low[index].astype(np.int64)


class Level:
    """N-grams by (context, word), both integers, given sorted by both."""

    def __init__(self, context: np.ndarray, word: np.ndarray, log_p: np.ndarray):
        contexts, begin = np.unique(context, return_index=True)
        pointers, bits = EliasFano.parts(np.append(begin, len(context)))
        mapped = {name: self.mapped(a) for name, a in {"contexts": contexts, "words": word, "log_p": quantise(log_p), **pointers}.items()}
        self.contexts, self.words, self.log_p = mapped["contexts"], mapped["words"], mapped["log_p"]
        self.begin = EliasFano(mapped["low"], mapped["high"], mapped["ones"], bits)

    @staticmethod
    def mapped(array: np.ndarray) -> np.ndarray:
        """The array in a nameless temporary file, so that the system may page it out."""
        with tempfile.TemporaryFile() as file:
            file.write(array.tobytes())
            file.flush()
            return np.memmap(file, array.dtype, "r") if len(array) else array

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The place of each n-gram, or -1: a search among its context's successors."""
        if not len(self.contexts):
            return np.full(len(context), -1)
        node = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        known = self.contexts[node] == context
        low, end = self.begin[node], np.where(known, self.begin[node + 1], 0)
        high = end
        while (high > low).any():
            middle = np.minimum((low + high) // 2, len(self.words) - 1)
            open_, less = high > low, self.words[middle] < word
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = low < end
        found[found] = self.words[low[found]] == word[found]
        return np.where(found, low, -1)

    def log_probabilities(self, place: np.ndarray) -> np.ndarray:
        return -STEP * self.log_p[place]
