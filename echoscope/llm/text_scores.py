"""How probable each text is: a word count baseline and a byte model with mixed contexts.

Both learn from all training texts. Word counts stay in Spark: the most frequent words, up to a
fixed number, go to every task, and the others are looked up by a join. The byte model's tables
(:mod:`echoscope.llm.context_mixing`) have a fixed size; tasks fill their own and Spark adds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.context_mixing import (
    GRADES, N_CELLS, ORDERS, ContextMixer, CostBook, count_bits, count_grades, events_of, learn_weights, log_odds,
    odds_without, refine, slopes,
)
from echoscope.llm.tallies import TABLE_SCHEMA, Tally, sum_tables, table_slices
from echoscope.llm.texts import hash_words, held_out_rows, read_documents, text_parts
from echoscope.operators.components import stored

TEXT_END = np.uint64(1)
MAX_SENT_WORDS = 500_000


def _counts_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys.view(np.int64), counts], ["key", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n): how often each word hash occurs in the texts; each text's end counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for part, data, offsets in text_parts(batches):
            words, _ = hash_words(data, offsets)
            tally.add(np.concatenate((words, np.full(part.num_rows, TEXT_END))))
            if tally.full:
                yield _counts_batch(*tally.drain())
        yield _counts_batch(*tally.drain())

    counts = texts.select("text").mapInArrow(count, "key long, n long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tally = Tally()
    for _, data, offsets in text_parts(batches):
        tally.add(events_of(data, offsets)[0])
        if tally.full:
            yield tally.drain()
    yield tally.drain()


def learn_byte_model(texts: DataFrame) -> ContextMixer:
    """The tables, the weights and the refining table, each learned from all texts.

    The texts are read once. What is learned from then on is learned from their distinct events and counts.
    """
    spark = texts.sparkSession

    def list_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for events, counts in _count_events(batches):
            yield _counts_batch(events, counts)

    listed = texts.select("text").mapInArrow(list_events, "key long, n long")
    events = stored(listed.groupBy("key").agg(F.sum("n").alias("n")), "byte-events")

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(shape)
            for batch in batches:
                found += measure(batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy())
            yield from table_slices(found.astype(kind))

        return sum_tables(events.mapInArrow(add, TABLE_SCHEMA), shape, kind)

    table = total(count_bits, (N_CELLS, 2), np.float32)
    without = spark.sparkContext.broadcast(odds_without(table))
    weights = learn_weights(
        lambda tried: total(partial(_with_shared, slopes, without, tried), (8, ORDERS, 1 + ORDERS + ORDERS**2), np.float64)
    )
    seen = total(partial(_with_shared, count_grades, without, weights), (256, GRADES, 2), np.float64)
    return ContextMixer(log_odds(table), weights, refine(seen))


def _with_shared(
    measure: Callable[..., np.ndarray], shared: Broadcast, weights: np.ndarray, events: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return measure(shared.value, weights, events, counts)


def score_texts(texts: DataFrame, held_out: Column, max_sent_words: int = MAX_SENT_WORDS) -> DataFrame:
    """Word and byte model scores of every whole text, learned from the rows outside ``held_out``.

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score and score, both log10 probabilities, and bits_per_byte. A null text counts as
    empty: it has its end alone. Repeated rows are scored one by one. Ids may be null.
    """
    training = texts.where(~F.coalesce(held_out, F.lit(False)))
    counts = stored(count_words(training), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_tokens, n_distinct = int(totals[0]), int(totals[1])

    # The least count so that no more than the allowed number of words are as frequent. Counts
    # within 9 percent of each other go together, which makes a few hundred levels at most.
    levels = counts.where("n > 1").groupBy(F.floor(F.log2("n") * 8).alias("level"))
    least, sent = 2**63 - 1, 0
    for row in levels.agg(F.min("n").alias("least"), F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        if (sent := sent + row.words) > max_sent_words:
            break
        least = row.least
    frequent = counts.where(F.col("n") >= least).orderBy("key").toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    spark = texts.sparkSession
    words = spark.sparkContext.broadcast((keys[order], np.log10(frequent["n"].to_numpy()[order] + 1.0)))
    model = spark.sparkContext.broadcast(learn_byte_model(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = words.value
        book = CostBook(model.value)
        for part, data, offsets in text_parts(batches):
            tokens, firsts = hash_words(data, offsets)
            n_words = np.diff(firsts)
            owner = np.concatenate((np.repeat(np.arange(part.num_rows), n_words), np.arange(part.num_rows)))
            tokens = np.concatenate((tokens, np.full(part.num_rows, TEXT_END)))
            at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
            hit = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            rest = np.argsort(owner[~hit], kind="stable")
            ends = np.cumsum(np.bincount(owner[~hit], minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    part.column("doc_id"),
                    n_words + 1,
                    np.bincount(owner[hit], minlength=part.num_rows),
                    np.bincount(owner[hit], logs[at[hit]], minlength=part.num_rows),
                    pa.ListArray.from_arrays(
                        np.concatenate(([0], ends)).astype(np.int32), tokens[~hit][rest].view(np.int64)
                    ),
                    book.text_bits(data, offsets),
                    np.diff(offsets),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "logs", "rest", "bits", "n_bytes"],
            )

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(
        rows.mapInArrow(
            score,
            f"row long, doc_id {kind}, n_tokens long, n_known long, logs double, rest array<long>, bits double, n_bytes long",
        ),
        "scored-texts",
    )
    rare = scored.select("row", F.explode("rest").alias("key")).join(counts.where(F.col("n") < least), "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    found = scored.join(rare, "row", "left")
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    return found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * float(np.log10(n_tokens + n_distinct + 1))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document; a seventh of them teaches the models nothing."""
    held_out = held_out_rows("doc_id", 7, 2)
    found = score_texts(read_documents(spark, folder), held_out)
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
