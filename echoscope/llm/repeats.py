"""Where a text repeats long strings of others, from a Burrows-Wheeler transform.

:func:`first_owners` sorts the suffixes of a collection of byte strings and finds which of them
share their first ``length`` bytes, by expanding intervals. An interval holds all suffixes that
start with some string. Extending the string to the left by each byte in front of it gives the
intervals of the next level, so levels yield the common prefixes of neighbouring suffixes in
increasing order. A boundary between neighbours is settled by the first interval that ends there,
and an interval that settles none is not followed. Expansion stops at ``length``: neighbours that
are still not parted share at least so many bytes.
"""

from __future__ import annotations

import numpy as np

from echoscope.llm.texts import join_ranges

SEPARATOR = 255  # in no UTF-8 text


START = 8  # bytes that fit one number; expansion starts from the strings of this length


def sort_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in the order of their first ``length`` bytes at least.

    Also returns, for each place in the order, whether the first ``START`` bytes differ from the
    suffix before. Only suffixes that are not told apart yet are sorted again.
    """
    n = len(text)
    padded = np.concatenate((text, np.full(START, SEPARATOR, np.uint8))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(START):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    parted = new.copy()
    rank = np.full(n + length, n, np.uint64)
    reach = START
    while reach < length:
        groups = np.flatnonzero(new)
        rank[order] = np.repeat(groups, np.diff(np.append(groups, n)))
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        own = order[tied]
        key = rank[own] << np.uint64(32) | rank[own + reach]
        by_key = np.argsort(key)
        order[tied], key = own[by_key], key[by_key]
        new[tied[1:]] |= key[1:] != key[:-1]
        reach *= 2
    return order, parted


def part_suffixes(text: np.ndarray, order: np.ndarray, parted: np.ndarray, length: int) -> np.ndarray:
    """For each place in the order, whether less than ``length`` bytes are shared with the one before.

    ``parted`` tells the same for ``START`` bytes.
    """
    n = len(text)
    first = text[order].astype(np.int64)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    in_front = place[order - 1]  # where the suffix one byte longer stands
    starts = np.flatnonzero(parted)
    parted = np.append(parted, True)
    ends = np.append(starts[1:], n)
    # Strings across a separator are no common prefixes of interest.
    separators = np.concatenate(([0], np.cumsum(text == SEPARATOR)))
    inside = np.minimum(order[starts] + START, n)
    whole = (separators[inside] == separators[order[starts]]) & (order[starts] + START <= n)
    starts, ends = starts[whole], ends[whole]
    # The string that brought each suffix in, as its number and the byte in front.
    family = np.full(n + 2, -1, np.int64)
    for _ in range(START, length):
        sizes = ends - starts
        found = in_front[join_ranges(starts, sizes)]
        byte = first[found]
        own = np.repeat(np.arange(len(sizes)) << 8, sizes) | byte
        text_only = byte != SEPARATOR
        found, own = found[text_only], own[text_only]
        family[found + 1] = own
        starts = np.sort(found[family[found] != own])
        ends = np.sort(found[family[found + 2] != own]) + 1
        family[found + 1] = -1
        new = ~parted[ends]
        starts, ends = starts[new], ends[new]
        if not len(starts):
            break
        parted[ends] = True
    return parted[:-1]


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The least owner of the ``length`` bytes at each place of the strings laid end to end.

    Returns the owners and where each string begins; a separator follows each string. Places with
    fewer than ``length`` bytes left in their string mean nothing. ``length`` is 8 or more.
    """
    text = np.frombuffer(bytes([SEPARATOR]).join([*strings, b""]), np.uint8)
    sizes = np.array([len(x) for x in strings]) + 1
    order, parted = sort_suffixes(text, length)
    groups = np.flatnonzero(part_suffixes(text, order, parted, length))
    least = np.minimum.reduceat(np.repeat(owners, sizes)[order], groups)
    found = np.empty(len(text), owners.dtype)
    found[order] = np.repeat(least, np.diff(np.append(groups, len(text))))
    return found, np.cumsum(sizes) - sizes
