"""Document fingerprints by one-permutation MinHash.

All five-word shingles of a text are hashed once. The top bits of a hash
choose one of 512 bins, and each bin keeps its smallest hash. An empty bin
borrows from a bin that a fixed random sequence of its own leads to (optimal
densification), and mixes its own number in, so that a text of few shingles does
not repeat the same few bits. The fingerprint stores the low four bits of every bin. Two
fingerprints agree in a bin with the Jaccard similarity of the shingle sets,
plus chance agreement, which the estimate takes off.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from changeyard.llm.words import hash_sequences, hash_words, mixed
from changeyard.workspace import ship_package

WORDS, BINS, BITS = 5, 512, 4

_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_EDGES = np.arange(BINS, dtype=np.uint64) << _SHIFT
#: Steps of the random sequences that all texts take together. Texts of few shingles go on by a table.
_TOGETHER = 8


def _lender(place: np.ndarray, step: int) -> np.ndarray:
    """The bin that the sequence of each bin in ``place`` leads to at a step."""
    return (mixed((place + step * BINS).astype(np.uint64)) >> _SHIFT).astype(np.int64)


@cache
def _first_steps() -> np.ndarray:
    """For each bin (row) the step at which its sequence first leads to each other bin."""
    steps, places, step = np.zeros((BINS, BINS), np.int32), np.arange(BINS), 0
    while not steps.all():
        step += 1
        lender = _lender(places, step)
        steps[places, lender] = np.where(steps[places, lender], steps[places, lender], step)
    return steps


def sketch(texts: list[bytes]) -> np.ndarray:
    """Packed fingerprints, one row of ``BINS * BITS / 8`` bytes for each text."""
    hashes, counts = hash_words(texts)
    lowest = np.zeros((len(texts), BINS), np.uint64)
    filled = np.zeros((len(texts), BINS), bool)
    start = 0
    for row, count in enumerate(counts.tolist()):
        own = np.sort(hash_sequences(hashes[start:start + count], WORDS))
        start += count
        first = np.searchsorted(own, _EDGES)
        filled[row] = np.diff(first, append=len(own)) > 0
        lowest[row, filled[row]] = own[first[filled[row]]]
    row, place = np.nonzero(~filled)
    for step in range(1, _TOGETHER + 1):
        lender = _lender(place, step)
        found = filled[row, lender]
        lowest[row[found], place[found]] = mixed(lowest[row[found], lender[found]] + place[found].astype(np.uint64))
        row, place = row[~found], place[~found]
    rows, begin = np.unique(row, return_index=True)
    for text, own in zip(rows, np.split(place, begin[1:])):
        lenders = np.flatnonzero(filled[text])
        nearest = lenders[_first_steps()[own[:, None], lenders].argmin(axis=1)]
        lowest[text, own] = mixed(lowest[text, nearest] + own.astype(np.uint64))
    low = (lowest & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return low[:, ::2] | low[:, 1::2] << 4


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column as lower-case hex.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text of fewer than five words is one shingle; null counts as empty.
    """
    @arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 256):
            found.extend(sketch([t or b"" for t in texts[at:at + 256].cast(pa.binary()).to_pylist()]))
        return pa.array([row.tobytes().hex() for row in found], pa.string())

    ship_package()
    return fingerprints(text)


def likeness(one: Column | str, two: Column | str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprint columns; null if either is."""
    chance = 0.5 ** BITS

    @arrow_udf("double")
    def agreement(ones: pa.Array, twos: pa.Array) -> pa.Array:
        known = pc.and_(ones.is_valid(), twos.is_valid())
        a, b = (np.frombuffer("".join(side.filter(known).to_pylist()).encode(), np.uint8).reshape(-1, BINS) for side in (ones, twos))
        like = np.full(len(ones), np.nan)
        like[known.to_numpy(zero_copy_only=False)] = np.maximum(0, ((a == b).mean(axis=1) - chance) / (1 - chance))
        return pa.array(like, from_pandas=True)

    ship_package()
    return agreement(one, two)
