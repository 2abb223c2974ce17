"""The probability of each byte of a text, by mixing predictions from contexts of several lengths.

A byte is predicted bit by bit. For the 0 to 5 bytes before it, each together with the bits known
so far, a hashed table tells how often a 0 and a 1 followed in the training texts. The log odds
of these predictions are combined by weights. Which weights is gated by the longest context that was
seen at all and by the bit's position. A last table refines the mix: it holds what really followed
where the mix was so sure.

What follows after five given bytes always costs the same, so costs are worked out once for each
distinct run of six bytes (an event) and not for each place in the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from echoscope.llm.texts import count_sorted, scramble

END = 255  # stands for the end of a text, and for what is before its start
ORDERS = 6
CELL_BITS = (8, 16, 18, 19, 20, 20)  # size of the table for each context length
N_CELLS = sum(1 << bits for bits in CELL_BITS)
GRADES = 33  # of how sure the mix is
BLOCK = 1 << 15  # events at a time, few enough to stay in a processor's cache
MOST_STEPS = 30
_ONE = np.uint64(1)


def events_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end of the texts: the six bytes that end there as a number, and the text."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spaced = np.full(len(data) + 5 * (len(sizes) + 1), END, np.uint8)
    places = np.arange(len(data)) + 5 * (owner + 1)
    spaced[places] = data
    spaced = spaced.astype(np.uint64)
    events = np.zeros(len(spaced) - 5, np.uint64)
    for k in range(6):
        events = events << np.uint64(8) | spaced[k : k + len(events)]
    ends = offsets[1:] + 5 * np.arange(1, len(offsets))
    return (
        np.concatenate((events[places - 5], events[ends - 5])),
        np.concatenate((owner, np.arange(len(sizes)))),
    )


def _bit(events: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bit at a place (0 is the highest), the bits before it, and each order's table cell."""
    byte = events & np.uint64(255)
    bit = (byte >> np.uint64(7 - place)) & _ONE
    known = byte >> np.uint64(8 - place) | np.uint64(1 << place)
    cells, start = [], 0
    for order, bits in enumerate(CELL_BITS):
        before = events >> np.uint64(8) & np.uint64((1 << 8 * order) - 1)
        cell = before << np.uint64(8) | known
        if order > 1:
            cell = scramble(cell) >> np.uint64(64 - bits)
        cells.append(cell.astype(np.int64) + start)
        start += 1 << bits
    return bit.astype(np.int64), known.astype(np.int64), cells


def _blocks(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for at in range(0, len(arrays[0]), BLOCK):
        yield tuple(x[at : at + BLOCK] for x in arrays)


def count_bits(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 followed, for each cell of the tables."""
    table = np.zeros(2 * N_CELLS)
    for own, n in _blocks(events, counts.astype(np.float64)):
        for place in range(8):
            bit, _, cells = _bit(own, place)
            for cell in cells:
                np.add.at(table, cell * 2 + bit, n)
    return table.reshape(N_CELLS, 2)


def log_odds(table: np.ndarray) -> np.ndarray:
    """Log odds of a 1 for each cell. They are 0 where nothing was seen, and only there."""
    odds = (np.log(table[:, 1] + 0.4) - np.log(table[:, 0] + 0.4)).astype(np.float32)
    return np.where((odds == 0) & table.any(axis=1), np.float32(1e-30), odds)


def odds_without(table: np.ndarray) -> np.ndarray:
    """For each cell the log odds with one 0 less, and with one 1 less.

    In training, a place must not vote for itself.
    """
    less = [np.maximum(table - np.eye(2)[bit], 0) for bit in (0, 1)]
    return np.stack([log_odds(x) for x in less], axis=1)


def _votes(odds: np.ndarray, cells: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The log odds by each order, and the longest order that was seen."""
    votes, longest = np.empty((len(cells[0]), ORDERS)), np.zeros(len(cells[0]), np.int64)
    for order, cell in enumerate(cells):
        votes[:, order] = odds[cell]
        longest[votes[:, order] != 0] = order
    return votes, longest


def _mix(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("ij,ij->i", votes, weights), -12, 12)


def _grade(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(mixed * 2 + GRADES // 2), 0, GRADES - 1).astype(np.int64)


@dataclass(frozen=True)
class ContextMixer:
    """The log odds of the tables' cells, the weights by bit place and longest context, and the refining table."""

    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def bits(self, events: np.ndarray) -> np.ndarray:
        """The cost of each event's last byte in bits, given the five before it."""
        total = np.zeros(len(events))
        for own, cost in _blocks(events, total):
            for place in range(8):
                bit, known, cells = _bit(own, place)
                votes, longest = _votes(self.odds, cells)
                mixed = _mix(votes, self.weights[place, longest])
                one = (1 / (1 + np.exp(-mixed)) + self.refined[known, _grade(mixed)]) / 2
                cost -= np.log2(np.where(bit == 1, one, 1 - one))
        return total


def slopes(without: np.ndarray, weights: np.ndarray, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the events cost at these weights, with the first and second derivatives by the weights.

    One row of 1 + 6 + 36 numbers for each bit place and longest context. Rows of several sets of events add up.
    """
    found = np.zeros((8, ORDERS, 1 + ORDERS + ORDERS**2))
    for own, n in _blocks(events, counts):
        for place in range(8):
            bit, _, cells = _bit(own, place)
            votes, longest = _votes(without.reshape(-1), [cell * 2 + bit for cell in cells])
            for order in range(ORDERS):
                gated = np.flatnonzero(longest == order)
                x, y, size = votes[gated], bit[gated], n[gated]
                mixed = x @ weights[place, order]
                one = 1 / (1 + np.exp(-np.clip(mixed, -500, 500)))
                found[place, order, 0] += (np.logaddexp(0, np.where(y == 1, -mixed, mixed)) * size).sum()
                found[place, order, 1 : 1 + ORDERS] += ((one - y) * size) @ x
                found[place, order, 1 + ORDERS :] += (x.T @ (x * (one * (1 - one) * size)[:, None])).reshape(-1)
    return found


def learn_weights(total_slopes: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weights at which all events cost least, by Newton's method.

    ``total_slopes`` gives the :func:`slopes` of all events at some weights. Every bit place and longest
    context is a problem of its own; where a step made it cost more, half the step is tried next.
    """
    start = np.full((8, ORDERS, ORDERS), 1 / ORDERS)
    best, least, step = start, np.full((8, ORDERS), np.inf), np.zeros_like(start)
    for _ in range(MOST_STEPS):
        tried = best + step
        found = total_slopes(tried)
        # Being away from the start costs a little, so weights of contexts never seen have a value too.
        cost = found[:, :, 0] + ((tried - start) ** 2).sum(axis=2) / 2
        slope = found[:, :, 1 : 1 + ORDERS] + tried - start
        curve = found[:, :, 1 + ORDERS :].reshape(8, ORDERS, ORDERS, ORDERS) + np.eye(ORDERS)
        newton = -np.linalg.solve(curve, slope[..., None])[..., 0]
        better = cost <= least
        gain = np.where(better, -(slope * newton).sum(axis=2) / 2, least * 1e-5)
        best, step = np.where(better[..., None], tried, best), np.where(better[..., None], newton, step / 2)
        least = np.minimum(cost, least)
        if gain.sum() <= 1e-6 * least.sum():
            break
    return best


def count_grades(without: np.ndarray, weights: np.ndarray, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often a 0 and a 1 followed, by the bits known so far and how sure the mix was."""
    seen = np.zeros((256, GRADES, 2))
    for own, n in _blocks(events, counts.astype(np.float64)):
        for place in range(8):
            bit, known, cells = _bit(own, place)
            votes, longest = _votes(without.reshape(-1), [cell * 2 + bit for cell in cells])
            np.add.at(seen, (known, _grade(_mix(votes, weights[place, longest])), bit), n)
    return seen


def refine(seen: np.ndarray) -> np.ndarray:
    """The refining table from the counts of :func:`count_grades`."""
    prior = 1 / (1 + np.exp(-(np.arange(GRADES) - GRADES // 2) / 2))
    return np.clip((seen[:, :, 1] + 4 * prior) / (seen.sum(axis=2) + 4), 1e-5, 1 - 1e-5)


class CostBook:
    """Costs of texts, with the events seen so far; starts afresh beyond ``limit`` of them."""

    def __init__(self, mixer: ContextMixer, limit: int = 4_000_000):
        self.mixer, self.limit = mixer, limit
        self.events, self.costs = np.zeros(0, np.uint64), np.zeros(0)

    def text_bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text with its end. The part holds fewer than 65,536 texts."""
        events, owner = events_of(data, offsets)
        packed = events << np.uint64(16) | owner.astype(np.uint64)
        packed.sort()
        distinct, counts = count_sorted(packed >> np.uint64(16))
        at = np.searchsorted(self.events, distinct)
        inside = np.minimum(at, max(len(self.events) - 1, 0))
        new = distinct[self.events[inside] != distinct] if len(self.events) else distinct
        if len(new):
            if len(self.events) + len(new) > self.limit:
                self.events, self.costs, new = self.events[:0], self.costs[:0], distinct
            costs = np.concatenate((self.costs, self.mixer.bits(new)))
            events = np.concatenate((self.events, new))
            order = np.argsort(events)
            self.events, self.costs = events[order], costs[order]
            at = np.searchsorted(self.events, distinct)
        owner = (packed & np.uint64(65535)).astype(np.int64)
        return np.bincount(owner, np.repeat(self.costs[at], counts), minlength=len(offsets) - 1)
