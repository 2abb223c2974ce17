"""Sets of word shingles of whole texts."""

from __future__ import annotations

import numpy as np

from echoscope.llm.texts import hash_words, scramble

_PLACE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text its distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole sequence of words as one shingle, one without words none.
    """
    words, firsts = hash_words(data, offsets)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = scramble(rolled * _PLACE + words[k : k + len(rolled)] + np.uint64(k))
    found = []
    for start, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(rolled[start : end - width + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            short = np.zeros(int(end > start), np.uint64)
            for k, word in enumerate(words[start:end]):
                short = scramble(short * _PLACE + word + np.uint64(k + 1000))
            found.append(short)
    return found
