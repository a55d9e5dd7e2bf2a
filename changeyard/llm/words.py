"""Hashes of words and word sequences, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
#: Odd factor between the positions of a word, and what undoes it.
_FACTOR = int(_RANDOM.integers(2**63, dtype=np.uint64)) | 1
_UNDO = pow(_FACTOR, -1, 2**64)
#: Bytes hashed at a time.
_STEP = 1 << 20

#: ASCII white space.
SPACE = b" \t\n\v\f\r"


def byte_codes(is_word: bytes) -> np.ndarray:
    """A random code for each byte of ``is_word``, the same for A-Z as for a-z, and 0 for all others."""
    codes = np.zeros(256, np.uint64)
    members = np.frombuffer(is_word, np.uint8)
    codes[members] = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)[members]
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


#: Words are runs of anything but white space.
ANY_WORD = byte_codes(bytes(b for b in range(256) if b not in SPACE))


def _powers(base: int) -> np.ndarray:
    row = np.full(_STEP + 1, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


_UP, _DOWN = _powers(_FACTOR), _powers(_UNDO)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one to one."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: list[bytes], codes: np.ndarray = ANY_WORD) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, words of each text); A-Z count as a-z."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = (codes != 0)[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2)
    hashes = np.zeros(len(edges), np.uint64)
    first = 0
    while first < len(edges):
        # As many whole words as one step holds, or one longer word by itself, whose parts are summed up.
        start = int(edges[first, 0])
        last = max(first + 1, int(np.searchsorted(edges[:, 1], start + _STEP, side="right")))
        stop = int(edges[last - 1, 1])
        if stop - start <= _STEP:
            sums = np.zeros(stop - start + 1, np.uint64)
            np.cumsum(codes[data[start:stop]] * _UP[:stop - start], out=sums[1:])
            begin, end = (edges[first:last] - start).T
            hashes[first:last] = (sums[end] - sums[begin]) * _DOWN[begin]
        else:
            for at in range(start, stop, _STEP):
                part = data[at:min(at + _STEP, stop)]
                hashes[first] = mixed(hashes[first:first + 1] + (codes[part] * _UP[:len(part)]).sum())[0]
        first = last
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(edges[:, 0], ends), prepend=0)
    return mixed(hashes), counts


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of two-word sequences, given the hashes of their words."""
    return mixed(first * np.uint64(_FACTOR) + second)


def hash_sequences(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` neighbouring words; fewer words make one run, none too."""
    if len(hashes) < words:
        hashes = np.concatenate([hashes, np.zeros(words - len(hashes), np.uint64)])
    runs = len(hashes) - words + 1
    total = np.zeros(runs, np.uint64)
    for at in range(words):
        total = total * np.uint64(_FACTOR) + hashes[at:at + runs]
    return mixed(total)
