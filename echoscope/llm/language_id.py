"""Language identification by rank-order profiles.

A profile is the list of the most frequent character n-grams (one to three letters, with word
edges) in order of frequency. A text is compared with each language's profile by the out-of-place
distance: for each n-gram of the text's own profile, how far its rank is from its rank in the
language, or the full profile length where the language lacks it. The nearest language wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoscope.llm.tallies import Tally
from echoscope.llm.texts import count_sorted, held_out_rows, kept_for_stage, scramble, text_parts

PROFILE_SIZE = 300
UNKNOWN = "und"
PART_BYTES = 250_000  # a letter becomes four n-grams, of 8 bytes each in several arrays
_GRAM_BITS = np.uint64(40)
_GRAM_MASK = np.uint64(2**40 - 1)

Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    kept = kept_for_stage()
    if "letters" in kept:
        return kept["letters"]
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    kept["letters"] = table
    return table


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of every text as (number of the text << 40 | hash), and letters per text."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    bounds = before[offsets]
    letters = _letters()[points]
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    # A zero on each side stands for the edges of the first and last word of the part.
    padded = np.concatenate(([0], letters, [0])).astype(np.uint64)
    edge = np.zeros(len(points) + 1, bool)
    edge[bounds] = True
    left = np.where(edge[:-1], np.uint64(0), padded[:-2])
    right = np.where(edge[1:], np.uint64(0), padded[2:])
    kept = letters != 0
    letters, left, right, owner = letters[kept], left[kept], right[kept], owner[kept]
    two = letters | right << np.uint64(21) | np.uint64(1 << 62)
    first = left == 0
    start = letters[first] << np.uint64(21) | np.uint64(1 << 62)
    three = left | letters << np.uint64(21) | right << np.uint64(42) | np.uint64(1 << 63)
    grams = scramble(np.concatenate((letters, two, start, three))) & _GRAM_MASK
    owners = np.concatenate((owner, owner, owner[first], owner))
    return owners << _GRAM_BITS | grams, np.bincount(owner.astype(np.int64), minlength=len(sizes))


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """The profile of each language of ``texts`` (text, lang), from all rows with a language.

    Tasks count n-grams by language and Spark adds them up; ``size`` n-grams of each language
    reach the driver. Ties in frequency go by the n-gram's hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, Tally] = defaultdict(Tally)

        def rows(lang: str) -> pa.RecordBatch:
            keys, counts = tallies[lang].drain()
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), keys.view(np.int64), counts],
                ["lang", "gram", "n"],
            )

        for part, data, offsets in text_parts(batches, part_bytes=PART_BYTES):
            langs = part.column("lang").dictionary_encode()
            grams, _ = _grams(data, offsets)
            of = langs.indices.to_numpy(zero_copy_only=False)[grams >> _GRAM_BITS]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                tallies[lang].add(grams[of == k] & _GRAM_MASK)
                if tallies[lang].full:
                    yield rows(lang)
        for lang in tallies:
            yield rows(lang)

    counts = (
        texts.where("lang is not null").select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    ranks: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for row in top.select("lang", "gram", "rank").collect():
        ranks[row.lang].append((row.gram, row["rank"]))
    return {
        lang: tuple(np.array(x, np.int64) for x in zip(*sorted(found), strict=True))
        for lang, found in sorted(ranks.items())
    }


def text_distances(data: np.ndarray, offsets: np.ndarray, profiles: Profiles, size: int):
    """Distance of each text to each language, 0 (same profile) to 1, and its letters."""
    grams, n_letters = _grams(data, offsets)
    grams.sort()
    grams, counts = count_sorted(grams)
    owner = (grams >> _GRAM_BITS).astype(np.int64)
    # By text, then falling count; grams are in order already, so a stable order keeps ties.
    falling = np.int64(2**32 - 1) - np.minimum(counts, 2**32 - 1)
    order = np.argsort(owner << 32 | falling, kind="stable")
    firsts = np.searchsorted(owner, np.arange(len(n_letters)))
    rank = np.arange(len(order)) - firsts[owner]
    top = rank < size
    rank, owner, grams = rank[top], owner[top], (grams[order][top] & _GRAM_MASK).astype(np.int64)
    n_top = np.bincount(owner, minlength=len(n_letters))
    distances = np.ones((len(n_letters), len(profiles)))
    for k, (known, ranks) in enumerate(profiles.values()):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        apart = np.where(known[at] == grams, np.abs(ranks[at] - rank), size)
        total = np.bincount(owner, apart, minlength=len(n_letters))
        distances[:, k] = total / np.maximum(n_top * size, 1)
    return distances, n_letters


def predict_languages(
    texts: DataFrame, profiles: Profiles, keep: tuple[str, ...] = ("doc_id",), size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the kept columns of every row.

    ``score`` is one minus the distance to the nearest language. A text that is null, has no
    letter, or meets no learned language gets ``und`` and score 0. Equal distances go to the
    language first in the alphabet.
    """
    names = [*profiles, UNKNOWN]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_parts(batches, part_bytes=PART_BYTES):
            best = np.full(part.num_rows, len(profiles))
            score = np.zeros(part.num_rows)
            if profiles:
                distances, n_letters = text_distances(data, offsets, profiles, size)
                best = np.where(n_letters > 0, distances.argmin(1), best)
                score = np.where(n_letters > 0, 1 - distances.min(1), score)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array([names[k] for k in best], pa.string()), score],
                [*keep, "lang_pred", "score"],
            )

    rows = texts.select(*keep, "text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double")


def identify(texts: DataFrame, held_out: Column, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Learn profiles from the rows outside ``held_out`` and predict the language of all rows."""
    profiles = learn_profiles(texts.where(~held_out))
    return predict_languages(texts, profiles, keep)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them teaches nothing."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = held_out_rows("doc_id", 4, 2)
    found = identify(documents, held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
