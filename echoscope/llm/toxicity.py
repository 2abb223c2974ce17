"""Toxic text, learned from confirmed toxic examples and unlabelled text only.

Moderators confirm toxic texts but rarely certify harmless ones, so the classifier treats all
other text as unlabelled: a mixture that holds toxic text at a known rate, the class prior. The
risk of calling a text harmless is estimated on the unlabelled texts, less what their toxic share
contributes, as estimated on the confirmed ones. Where that difference falls below zero the model
is overfitting, and the step climbs back instead (non-negative positive-unlabelled learning).

The model is linear in the words of a text and their beginnings, which stand for inflected and
compound forms. Each counts once if it is there, and once more if it is frequent in the text.
Most weights are exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.texts import (
    count_sorted, held_out_rows, read_documents, running_hash, scramble, span_hashes, text_parts, word_spans,
)

MAX_CONFIRMED = 4000
MAX_UNLABELLED = 10000
BEGINNINGS = (4, 6, 8)  # bytes
FREQUENT = 100  # a feature is frequent if it makes more than one in so many words


@dataclass(frozen=True)
class ToxicWords:
    """Weights by word hash (sorted), and the value of a text without any of them.

    The first column of ``weights`` is for words that are there, the second for frequent ones.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and beginnings of longer words, the text of each, and words per text."""
    starts, ends, firsts = word_spans(data, offsets)
    sums = running_hash(data, lower=True)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    hashes, owners = [span_hashes(sums, starts, ends)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + size) + np.uint64(size))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners), np.diff(firsts)


def _frequent(words: np.ndarray) -> np.ndarray:
    return scramble(words + np.uint64(1))


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    hashes, owner, n_words = _words(data, offsets)
    order = np.argsort(owner, kind="stable")
    found = []
    for k, words in enumerate(np.split(hashes[order], np.cumsum(np.bincount(owner, minlength=len(n_words)))[:-1])):
        words, counts = np.unique(words, return_counts=True)
        found.append(np.concatenate((words, _frequent(words[counts * FREQUENT > n_words[k]]))))
    return found


def sample_words(texts: DataFrame, ids: np.ndarray) -> dict[int, np.ndarray]:
    """The distinct words of the texts with the given ids (a bounded sample, sorted)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), ids)
            for part, data, offsets in text_parts([batch.filter(pa.array(found))]):
                words = [x.tobytes() for x in _distinct_words(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.binary())], ["doc_id", "words"]
                )

    rows = texts.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = rows.mapInArrow(read, "doc_id long, words binary").collect()
    return {row.doc_id: np.frombuffer(row.words, np.uint64) for row in found}


def fit(
    confirmed: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    min_texts: int = 3,
    sparsity: float = 3e-4,
    steps: int = 300,
    rate: float = 0.1,
) -> ToxicWords:
    """Fit word weights by proximal gradient steps on the non-negative risk.

    Words in fewer than ``min_texts`` confirmed texts are left out. Without confirmed texts
    nothing is toxic: every score is the prior, at most 0.49.
    """
    words, texts_with = np.unique(np.concatenate(confirmed or [np.zeros(0, np.uint64)]), return_counts=True)
    words = words[texts_with >= min_texts]
    prior = min(max(prior, 1e-4), 0.49)
    bias = np.log(prior / (1 - prior))
    if not len(words) or not unlabelled:
        return ToxicWords(words[:0], np.zeros((0, 2)), float(bias))

    def pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat = np.concatenate(texts)
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        at = np.minimum(np.searchsorted(words, flat), len(words) - 1)
        known = words[at] == flat
        return owner[known], at[known]

    sides = [(len(x), *pairs(x)) for x in (confirmed, unlabelled)]
    weights, mean, spread = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    weights[-1] = bias
    for step in range(1, steps + 1):
        values = [
            weights[-1] + np.bincount(owner, weights[at], minlength=n) for n, owner, at in sides
        ]
        toxic = [1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in values]
        harmless_risk = np.logaddexp(0, values[1]).mean() - prior * np.logaddexp(0, values[0]).mean()
        # Derivatives of the risks by each text's value.
        by_confirmed = -prior * toxic[0] / len(confirmed)
        by_unlabelled = toxic[1] / len(unlabelled)
        if harmless_risk >= 0:
            by_confirmed = by_confirmed - prior * (1 - toxic[0]) / len(confirmed)
        else:
            by_confirmed, by_unlabelled = -by_confirmed, -by_unlabelled
        slope = np.zeros(len(weights))
        for (_, owner, at), by in zip(sides, (by_confirmed, by_unlabelled), strict=True):
            slope[:-1] += np.bincount(at, by[owner], minlength=len(words))
            slope[-1] += by.sum()
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        scale = rate / (np.sqrt(spread / (1 - 0.99**step)) + 1e-4)
        weights -= scale * mean / (1 - 0.9**step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - scale[:-1] * sparsity, 0)
    more = _frequent(words)
    at = np.minimum(np.searchsorted(words, more), len(words) - 1)
    both = np.stack((weights[:-1], np.where(words[at] == more, weights[at], 0)), axis=1)
    used = both.any(axis=1)
    return ToxicWords(words[used], both[used], float(weights[-1]))


def learn(
    texts: DataFrame,
    labels: DataFrame,
    held_out: Column,
    max_confirmed: int = MAX_CONFIRMED,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicWords:
    """Learn from labelled rows outside ``held_out``, on at most the given numbers of texts.

    Texts are chosen by the hash of their id. The class prior is the toxic share of all labelled
    rows outside ``held_out``; labels of harmless texts serve for nothing else.
    """
    learnable = labels.where(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    prior = learnable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0

    def choose(rows: DataFrame, most: int) -> np.ndarray:
        ids = rows.select(F.col("doc_id").cast("long")).distinct()
        chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()
        return np.array(sorted(row.doc_id for row in chosen), np.int64)

    confirmed = choose(learnable.where("toxic = 1"), max_confirmed)
    unlabelled = choose(texts.where(~held_out & F.col("doc_id").isNotNull()), max_unlabelled)
    words = sample_words(texts, np.union1d(confirmed, unlabelled))
    return fit(
        [words[k] for k in confirmed.tolist() if k in words],
        [words[k] for k in unlabelled.tolist() if k in words],
        prior,
    )


def score_texts(texts: DataFrame, model: ToxicWords, keep: str = "doc_id") -> DataFrame:
    """The toxicity of every whole text, 0 to 1; null and empty texts score as having no word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_parts(batches):
            values = np.full(part.num_rows, model.bias)
            if len(model.words):
                words, owner, n_words = _words(data, offsets)
                at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                known = model.words[at] == words
                found, counts = count_sorted(np.sort(owner[known] * len(model.words) + at[known]))
                owner, at = np.divmod(found, len(model.words))
                often = counts * FREQUENT > n_words[owner]
                weights = model.weights[at, 0] + np.where(often, model.weights[at, 1], 0)
                values += np.bincount(owner, weights, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(keep), 1 / (1 + np.exp(-np.clip(values, -30, 30)))], [keep, "score"]
            )

    rows = texts.select(keep, "text")
    return rows.mapInArrow(score, f"`{keep}` {rows.schema[0].dataType.simpleString()}, score double")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out of learning."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = held_out_rows("doc_id", 5, 0)
    scored = score_texts(documents, learn(documents, labels, held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
