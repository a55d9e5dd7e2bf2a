"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers share its other 60 bits:
60 of one bit, 30 of two, and so on to a single one. Numbers are coded in
blocks, whose first words are listed, so that all blocks are read at once.
A number of more than 60 bits is kept aside; its word says where.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word, by selector. The selector after the last one marks a number kept aside.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = len(COUNTS)
#: Numbers in a block.
BLOCK = 256


def _blocks(values: np.ndarray) -> np.ndarray:
    """``values`` in rows of one block, each followed by zeros that a last word may run into."""
    rows = -(-len(values) // BLOCK)
    full = np.zeros(rows * BLOCK, np.uint64)
    full[:len(values)] = values
    return np.pad(full.reshape(rows, BLOCK), ((0, 0), (0, max(COUNTS))))


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, numbers kept aside) for an array of unsigned numbers."""
    padded = _blocks(np.asarray(values, np.uint64))
    selector = np.full((len(padded), BLOCK), ESCAPE, np.int8)
    for number, count in reversed(list(enumerate(COUNTS))):
        # Grows from "this number is narrow enough" to "this one and the next ones are", as many as the word holds.
        narrow, run = (padded < np.uint64(1 << 60 // count)).ravel(), 1
        while run < count:
            step = min(run, count - run)
            narrow, run = narrow[:-step] & narrow[step:], run + step
        narrow = np.append(narrow, np.zeros(padded.size - len(narrow), bool)).reshape(padded.shape)[:, :BLOCK]
        np.copyto(selector, number, where=narrow)
    # Every block takes its next word at the same time, until all are used up.
    width = np.array([*COUNTS, 1])
    opens = np.zeros((len(padded), BLOCK), bool)
    block, at = np.arange(len(padded)), np.zeros(len(padded), np.int64)
    while len(block):
        opens[block, at] = True
        at = at + width[selector[block, at]]
        block, at = block[at < BLOCK], at[at < BLOCK]
    row, start = np.nonzero(opens)
    chosen = selector[row, start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number, count in enumerate(COUNTS):
        own = np.flatnonzero(chosen == number)
        if len(own):
            slots = padded.ravel()[row[own] * padded.shape[1] + start[own] + np.arange(count)[:, None]]
            words[own] |= np.bitwise_or.reduce(slots << (np.arange(count) * (60 // count)).astype(np.uint64)[:, None], axis=0)
    own = np.flatnonzero(chosen == ESCAPE)
    words[own] |= np.arange(len(own), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(len(padded))).astype(np.uint32), padded[row[own], start[own]]


def decode(words: np.ndarray, first_words: np.ndarray, aside: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` numbers that :func:`encode` packed."""
    if not length:
        return np.zeros(0, np.uint64)
    chosen = (words >> np.uint64(60)).astype(np.int64)
    width = np.array([*COUNTS, 1])[chosen]
    block = np.repeat(np.arange(len(first_words)), np.diff(first_words, append=len(words)))
    start = np.cumsum(width) - width
    start -= start[first_words.astype(np.int64)][block]
    padded = np.zeros((len(first_words), BLOCK + max(COUNTS)), np.uint64)
    place = block * padded.shape[1] + start
    for number, count in enumerate(COUNTS):
        own, bits = np.flatnonzero(chosen == number), 60 // count
        if len(own):
            slots = words[own] >> (np.arange(count) * bits).astype(np.uint64)[:, None]
            padded.ravel()[place[own] + np.arange(count)[:, None]] = slots & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(chosen == ESCAPE)
    padded.ravel()[place[own]] = aside[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return padded[:, :BLOCK].ravel()[:length]
