"""Find documents that contain benchmark items, word for word or reworded.

1. Words are weighted by inverse document frequency over all documents; a word in all of them
   still weighs something. A passage is a window of words about as long as the items it is
   compared with; longer items are cut into pieces that fit the longest window.
2. A randomised singular value decomposition gives a space of few dimensions for the items' words.
   Each task multiplies its passages with a random matrix and Spark adds the products up; one
   pass is enough (Nystrom's method). It learns from the passages of all texts and from the items
   themselves, which have a higher weight.
3. Passages close to an item or piece in that space are candidates. Where the passage weighs more than the
   item, the item's own weight is the measure: rare words around a widespread item don't hide it.
   A passage that has too little weight on the items' words can't be one and is skipped before.
4. The words around a candidate are compared with the item's by their longest common
   subsequence. If most of the item is there in order, the document contains it. If less is there,
   it does if the end of the item, where questions have their answer, is there in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.tallies import TABLE_SCHEMA, sum_tables, table_slices
from echoscope.llm.texts import count_sorted, hash_words, join_ranges, read_documents, text_parts

CELL_BITS = 18
ITEMS_PER_BLOCK = 2000
WINDOWS = (16, 32, 64, 128)  # words
DIMENSIONS = 256
MIN_COSINE = 0.4  # or, for a passage that weighs more than the item, the share of the item's weight
MIN_SHARE = 0.75  # of an item's words, in order
MIN_SHARE_WITH_ANSWER = 0.5
ANSWER_WORDS = 5


def word_weights(texts: DataFrame) -> np.ndarray:
    """The weight of each hash cell of words, log(1 + documents / documents with it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((1 << CELL_BITS) + 1, np.int32)
        for part, data, offsets in text_parts(batches):
            words, firsts = hash_words(data, offsets)
            owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(firsts))
            packed = owner << np.uint64(CELL_BITS) | words >> np.uint64(64 - CELL_BITS)
            packed.sort()
            once = count_sorted(packed)[0] & np.uint64((1 << CELL_BITS) - 1)
            cells[:-1] += np.bincount(once.astype(np.int64), minlength=1 << CELL_BITS)
            cells[-1] += part.num_rows
        yield from table_slices(cells)

    counts = sum_tables(texts.select("text").mapInArrow(count, TABLE_SCHEMA), ((1 << CELL_BITS) + 1,))
    total = max(int(counts[-1]), 1)
    return np.log1p(total / (counts[:-1] + 1)).astype(np.float32)


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes, their distinct words, and the weights of all words."""

    numbers: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, words: np.ndarray) -> np.ndarray:
        return self.weights[words >> np.uint64(64 - CELL_BITS)]

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The item, first word and length of each piece, in order; most items are one piece."""
        sizes = np.array([len(x) for x in self.words])
        numbers = -(-sizes // WINDOWS[-1])
        item = np.repeat(np.arange(len(sizes)), numbers)
        place = join_ranges(np.zeros(len(sizes), np.int64), numbers)
        starts, ends = (k * sizes[item] // numbers[item] for k in (place, place + 1))
        return item, starts, ends - starts


def _items(rows: list, weights: np.ndarray) -> Items:
    texts = pa.array([row.text for row in rows], pa.large_string())
    batch = pa.RecordBatch.from_arrays([texts, pa.array(range(len(rows)))], ["text", "k"])
    numbers, words = [], []
    for part, data, offsets in text_parts([batch]):
        hashes, firsts = hash_words(data, offsets)
        own = [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        kept = [(rows[k].item_id, x) for k, x in zip(part.column("k").to_pylist(), own, strict=True) if len(x)]
        numbers += [number for number, _ in kept]
        words += [x for _, x in kept]
    terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    return Items(numbers, words, terms, weights)


@dataclass(frozen=True)
class Passages:
    """Windows of one length that have enough weight on the items' words."""

    starts: np.ndarray
    sizes: np.ndarray
    norms: np.ndarray


def _passages(
    words: np.ndarray, firsts: np.ndarray, weights: np.ndarray, terms: np.ndarray, window: int,
    ceilings: tuple[np.ndarray, np.ndarray] | None = None,
) -> Passages:
    """The passages of all texts, half overlapping, as places in ``words``.

    With ``ceilings`` given, those that can't be close to any item are left out.
    """
    n_words = np.diff(firsts)
    step = window // 2
    numbers = np.where(n_words > 0, np.maximum(-(-(n_words - window) // step), 0) + 1, 0)
    starts = join_ranges(np.zeros(len(numbers), np.int64), numbers) * step + np.repeat(firsts[:-1], numbers)
    ends = np.minimum(starts + window, np.repeat(firsts[1:], numbers))
    squares = weights.astype(np.float64) ** 2
    every, own = (np.concatenate(([0], np.cumsum(x))) for x in (squares, squares * (terms >= 0)))
    every, own = every[ends] - every[starts], own[ends] - own[starts]
    if ceilings is None:
        enough = (own >= MIN_COSINE**2 * every) & (own > 0)
    else:
        most = (np.concatenate(([0], np.cumsum(x[terms]))) for x in ceilings)
        by_square, by_norm = (x[ends] - x[starts] for x in most)
        enough = (by_square >= MIN_COSINE) | (by_norm >= MIN_COSINE * np.sqrt(every)) & (own > 0)
    return Passages(starts[enough], (ends - starts)[enough], np.sqrt(every[enough]))


def _project(terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Sums of the weighted rows of ``space``, for runs of terms; a term below 0 adds nothing."""
    found = np.zeros((len(sizes), space.shape[1]), np.float32)
    space, weights = np.ascontiguousarray(space), np.where(terms >= 0, weights, np.float32(0))
    firsts = np.cumsum(sizes) - sizes
    for a in range(0, len(sizes), 256):  # few enough runs to stay in a processor's cache
        first, size, total = (x[a : a + 256] for x in (firsts, sizes, found))
        for k in range(size.max()):
            longer = slice(None) if k < size.min() else np.flatnonzero(size > k)
            places = first[longer] + k
            rows = space.take(terms[places], axis=0, mode="wrap")
            rows *= weights[places, None]
            total[longer] += rows
    return found


def _find_terms(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    return np.where(terms[at] == words, at, -1)


def _products(terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, random: np.ndarray) -> np.ndarray:
    """The passages' matrix, transposed, times the passages times the random matrix."""
    total = np.zeros(random.shape)
    own = terms >= 0
    passage = np.repeat(np.arange(len(sizes)), sizes)[own]
    terms, weights = terms[own], weights[own]
    firsts = np.searchsorted(passage, np.arange(0, len(sizes) + 64, 64))
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):  # few enough passages to stay in a processor's cache
        if a == b:
            continue
        words, term = np.unique(terms[a:b], return_inverse=True)
        row = passage[a:b] - passage[a] // 64 * 64
        matrix = np.bincount(row * len(words) + term, weights[a:b], 64 * len(words))
        matrix = matrix.astype(np.float32).reshape(64, len(words))
        total[words] += matrix.T @ (matrix @ random[words])
    return total


def latent_space(texts: DataFrame, items: Items, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Orthonormal directions of the items' words, from all passages of the texts and the items."""
    n_terms = len(items.terms)
    dimensions = min(dimensions, n_terms)
    random = np.random.Generator(np.random.PCG64(3)).standard_normal((n_terms, dimensions)).astype(np.float32)
    shared = texts.sparkSession.sparkContext.broadcast((items, random))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, random = shared.value
        total = np.zeros(random.shape)
        for _, data, offsets in text_parts(batches):
            words, firsts = hash_words(data, offsets)
            terms, weights = _find_terms(words, items.terms), items.weigh(words)
            found = _passages(words, firsts, weights, terms, WINDOWS[1])
            for a in range(0, len(found.starts), 4096):
                starts, sizes = found.starts[a : a + 4096], found.sizes[a : a + 4096]
                places = join_ranges(starts, sizes)
                total += _products(terms[places], weights[places], sizes, random)
        yield from table_slices(total.astype(np.float32))

    total = sum_tables(texts.select("text").mapInArrow(multiply, TABLE_SCHEMA), random.shape, np.float32)
    flat = np.concatenate(items.words)
    _, _, sizes = items.pieces()
    own = _products(_find_terms(flat, items.terms), items.weigh(flat), sizes, random)
    total = total.astype(np.float64) + own * max(10.0, np.abs(total).max() / max(np.abs(own).max(), 1e-9))
    inner = random.T.astype(np.float64) @ total
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    kept = values > values.max() * 1e-7
    if not kept.any():
        return np.zeros((n_terms, 1), np.float32)
    root = total @ (vectors[:, kept] / np.sqrt(values[kept]))
    directions, strength, _ = np.linalg.svd(root, full_matrices=False)
    return np.ascontiguousarray(directions[:, strength > strength[0] * 1e-4], np.float32)


def common_subsequence(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    every = (1 << len(item)) - 1
    row = every
    for word in words:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & every
    return len(item) - row.bit_count()


def item_share(item: list[int], words: list[int]) -> float:
    """The share of the item found in the words, or 0 if it does not count as contained.

    An item of fewer than eight words must be there without a gap.
    """
    if len(item) < 8:
        return float(any(words[k : k + len(item)] == item for k in range(len(words) - len(item) + 1)))
    present = set(words)
    if sum(word in present for word in item) < MIN_SHARE_WITH_ANSWER * len(item):
        return 0.0
    share = common_subsequence(item, words) / len(item)
    if share >= MIN_SHARE:
        return share
    answer = item[-ANSWER_WORDS:]
    there = any(words[k : k + len(answer)] == answer for k in range(len(words) - len(answer) + 1))
    return share if there and share >= MIN_SHARE_WITH_ANSWER else 0.0


def _ceilings(
    terms: np.ndarray, squares: np.ndarray, sizes: np.ndarray, norms: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """The most that one use of each term can add to a passage's product with any of the pieces.

    Divided by the piece's squared norm, and by its norm; the last entry is for unknown words.
    """
    piece = np.repeat(np.arange(len(sizes)), sizes)
    both, at, counts = np.unique(piece * n_terms + terms, return_index=True, return_counts=True)
    by_square, by_norm = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    np.maximum.at(by_square, both % n_terms, counts * squares[at] / norms[both // n_terms] ** 2)
    np.maximum.at(by_norm, both % n_terms, counts * squares[at] / norms[both // n_terms])
    return by_square, by_norm


def _search(texts: DataFrame, items: Items, space: np.ndarray) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((items, space))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space = shared.value
        flat = np.concatenate(items.words)
        item_of, offsets_in_item, sizes = items.pieces()
        vectors = _project(_find_terms(flat, items.terms), items.weigh(flat), sizes, space)
        squares = np.concatenate(([0], np.cumsum(items.weigh(flat).astype(np.float64) ** 2)))
        norms = np.sqrt(squares[np.cumsum(sizes)] - squares[np.cumsum(sizes) - sizes])
        # The space keeps only a part of an item. Divided by that part, an item has cosine 1 with itself.
        vectors *= (norms / np.maximum((vectors.astype(np.float64) ** 2).sum(axis=1), 1e-9))[:, None]
        window_of = np.searchsorted(WINDOWS, sizes)  # the shortest that holds the piece
        lists = [x.tolist() for x in items.words]
        own_terms, own_squares = _find_terms(flat, items.terms), items.weigh(flat).astype(np.float64) ** 2
        ceilings = {}
        for k in np.unique(window_of):
            inside = np.repeat(window_of == k, sizes)
            wanted = window_of == k
            ceilings[k] = _ceilings(own_terms[inside], own_squares[inside], sizes[wanted], norms[wanted], len(items.terms))
        for part, data, offsets in text_parts(batches):
            words, firsts = hash_words(data, offsets)
            terms, weights = _find_terms(words, items.terms), items.weigh(words)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for k, window in enumerate(WINDOWS):
                wanted = np.flatnonzero(window_of == k)
                if not len(wanted):
                    continue
                found = _passages(words, firsts, weights, terms, window, ceilings[k])
                for a in range(0, len(found.starts), 4096):
                    starts, lengths = found.starts[a : a + 4096], found.sizes[a : a + 4096]
                    owners = np.searchsorted(firsts, starts, side="right") - 1
                    places = join_ranges(starts, lengths)
                    cosines = _project(terms[places], weights[places], lengths, space) @ vectors[wanted].T
                    near = cosines >= MIN_COSINE * np.minimum(found.norms[a : a + 4096, None], norms[wanted])
                    cosines /= found.norms[a : a + 4096, None]
                    for row, column in zip(*np.nonzero(near), strict=True):
                        piece, start = wanted[column], int(starts[row])
                        owner, item = int(owners[row]), int(item_of[piece])
                        if best.get((owner, item), (0.0, 0.0))[0] == 1:
                            continue
                        reach = max(window, len(lists[item]))
                        start -= int(offsets_in_item[piece])
                        low = max(start - reach // 2, firsts[owner])
                        high = min(start + reach + reach // 2, firsts[owner + 1])
                        share = item_share(lists[item], words[low:high].tolist())
                        if share > best.get((owner, item), (0.0, 0.0))[0]:
                            best[owner, item] = share, float(cosines[row, column])
            pairs = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array([owner for owner, _ in pairs], pa.int64())),
                    pa.array([items.numbers[item] for _, item in pairs], pa.int64()),
                    pa.array([min(best[pair][1], 1.0) for pair in pairs], pa.float64()),
                    pa.array([best[pair][0] for pair in pairs], pa.float64()),
                ],
                ["doc_id", "item_id", "cosine", "share"],
            )

    rows = texts.select("doc_id", "text")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, item_id long, cosine double, share double")


def find_leaks(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``share`` is how much of the item is there in order, ``cosine`` how close the passage is. Items
    go against all documents in blocks of about ``ITEMS_PER_BLOCK``. Items without words and null
    texts match nothing; repeated rows and repeated items are compared one by one.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK)
    weights = word_weights(texts)
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        own = _items(rows, weights)
        if own.numbers:
            found.append(_search(texts, own, latent_space(texts, own)))
    if not found:
        return texts.where("false").selectExpr("doc_id", "0L item_id", "0D cosine", "0D share")
    return reduce(DataFrame.union, found)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return find_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
