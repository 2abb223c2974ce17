"""Remove long strings that an earlier document has, from a whole corpus.

Every byte covered by a string of ``length`` bytes that also starts in a document with a smaller
id goes. Suffix arrays find these strings, but no machine sorts the suffixes of a corpus, so equal
strings are first brought together:

1. Copies of whole texts are found by digest; only the first of each takes part below.
2. The anchor of a string is the least hash among its 16-byte parts. Equal strings have equal
   anchors, and neighbouring strings mostly share theirs. Anchors that two different texts
   have are found by spreading them over slots by hash.
3. The text around such anchors is spread over slots again, and each slot sorts its suffixes and
   expands the intervals of its Burrows-Wheeler transform (:mod:`echoscope.llm.repeats`).
4. The strings found are joined to the documents and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.repeats import first_owners
from echoscope.llm.texts import (
    count_sorted,
    free_memory,
    join_ranges,
    read_documents,
    running_hash,
    span_hashes,
    text_parts,
)
from echoscope.operators.components import stored

ANCHOR_BYTES = 16
PART_BYTES = 250_000  # of text at once: every byte becomes several 8-byte numbers
PACK_BYTES = 8_000_000  # sent to the slots at once
# Up to these numbers slots do not depend on the size of the corpus, beyond it a slot keeps its size.
ANCHOR_SLOTS, TEXT_PER_ANCHOR_SLOT = 16, 48_000_000
REPEAT_SLOTS, REPEATS_PER_SLOT = 256, 80_000
# A slot is worked through in turns, so that its arrays stay small.
ANCHOR_TURNS = 8
REPEATS_AT_ONCE = 20_000


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring strings with one anchor: (anchor, text, first start, number)."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    starts = np.arange(len(data) - ANCHOR_BYTES + 1)
    least = span_hashes(running_hash(data, lower=False), starts, starts + ANCHOR_BYTES)
    width, span = length - ANCHOR_BYTES + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span :][:n])
    # A string must end in the text it starts in.
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    places = join_ranges(offsets[:-1], sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    least = least[places]
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))[: len(least)])
    return least[new], owner[new], places[new], np.diff(np.append(new, len(least)))


def _anchor_names(anchors: np.ndarray, n_slots: int) -> np.ndarray:
    """Slot and half of the hash. Two anchors with one name cost work and change no result."""
    slots = (anchors >> np.uint64(32)) % np.uint64(n_slots)
    return slots << np.uint64(32) | anchors & np.uint64(2**32 - 1)


def _slot_cuts(sorted_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.flatnonzero(np.concatenate(([True], sorted_slots[1:] != sorted_slots[:-1]))[: len(sorted_slots)])
    return cuts, np.append(cuts[1:], len(sorted_slots))


def _packed(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows (slot, bytes, ...) with what goes to one slot joined, for every ``PACK_BYTES``.

    Texts come in small parts and slots are many, so a row for each part and slot would be too many.
    """

    def batch() -> pa.RecordBatch:
        blobs = zip(*([b"".join(x) for x in zip(*own, strict=True)] for own in held.values()), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), *(pa.array(x, pa.binary()) for x in blobs)], ["slot", *names]
        )

    held: dict[int, list[list[bytes]]] = {}
    size = 0
    for slot, *blobs in rows:
        held.setdefault(slot, []).append(blobs)
        size += sum(map(len, blobs))
        if size >= PACK_BYTES:
            yield batch()
            held, size = {}, 0
    if held:
        yield batch()


def _joined(group: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[name].to_pylist()), kind)


def anchors_by_slot(batches: Iterator[pa.RecordBatch], n_slots: int, length: int) -> Iterator[tuple]:
    """(slot, text_keys, counts, halves): the anchors of each text, as the half of the hash that the slot leaves open."""
    for part, data, offsets in text_parts(batches, part_bytes=PART_BYTES):
        keys = part.column("text_key").to_numpy(zero_copy_only=False)
        anchors, owner, _, _ = anchor_runs(data, offsets, length)
        names = _anchor_names(anchors, n_slots)
        order = np.argsort(names >> np.uint64(32), kind="stable")
        names, owner = names[order], owner[order]
        for a, b in zip(*_slot_cuts(names >> np.uint64(32)), strict=True):
            own, counts = np.unique(owner[a:b], return_counts=True)
            halves = (names[a:b] & np.uint64(2**32 - 1)).astype(np.uint32)
            yield int(names[a] >> np.uint64(32)), keys[own].tobytes(), counts.astype(np.int32).tobytes(), halves.tobytes()


def meet_anchors(group: pa.Table) -> pa.Table:
    """(text_key, anchors): the anchors of one slot that several texts have.

    They are sorted a share at a time, as only those that texts have in common need to be kept.
    """
    keys, counts, halves = (
        _joined(group, name, kind) for name, kind in (("text_keys", np.int64), ("counts", np.int32), ("halves", np.uint32))
    )
    texts_here, number = np.unique(keys, return_inverse=True)
    number = np.repeat(number.astype(np.uint32), counts)
    found = []
    for turn in range(ANCHOR_TURNS):
        here = halves % np.uint32(ANCHOR_TURNS) == turn
        pairs = halves[here].astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= number[here]
        pairs.sort()
        pairs, _ = count_sorted(pairs)
        same = pairs[1:] >> np.uint64(32) == pairs[:-1] >> np.uint64(32)
        found.append(pairs[(np.concatenate(([False], same)) | np.concatenate((same, [False])))[: len(pairs)]])
    del halves, number
    pairs = np.concatenate(found)
    found.clear()
    number = (pairs & np.uint64(2**32 - 1)).astype(np.uint32)
    order = np.argsort(number, kind="stable")
    slot = np.uint64(group["slot"][0].as_py())
    names = (slot << np.uint64(32) | pairs >> np.uint64(32))[order].view(np.int64)
    number = number[order]
    cuts, _ = _slot_cuts(number)
    ends = np.append(cuts, len(names)).astype(np.int32)
    return pa.table({"text_key": texts_here[number[cuts]], "anchors": pa.ListArray.from_arrays(ends, names)})


def shared_anchors(texts: DataFrame, n_slots: int, length: int) -> DataFrame:
    """(text_key, anchors): the anchors of each text that a different text has, too."""
    names = ["text_keys", "counts", "halves"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(anchors_by_slot(batches, n_slots, length), names)

    def meet(group: pa.Table) -> pa.Table:
        found = meet_anchors(group)
        free_memory()
        return found

    return (
        texts.select("text_key", "text")
        .mapInArrow(spread, "slot int, text_keys binary, counts binary, halves binary")
        .groupBy("slot").applyInArrow(meet, "text_key long, anchors array<long>")
        .groupBy("text_key").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))
    )


def strings_by_slot(
    batches: Iterator[pa.RecordBatch], n_anchor_slots: int, n_slots: int, length: int
) -> Iterator[tuple]:
    """(slot, ids, places, sizes, marks, bytes): the text around the shared anchors of each document.

    Equal anchors have equal marks, by which a slot can be divided further.
    """
    for batch in batches:
        batch = batch.filter(batch.column("anchors").is_valid())
        for part, data, offsets in text_parts([batch], part_bytes=PART_BYTES):
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            anchors, owner, places, numbers = anchor_runs(data, offsets, length)
            names = _anchor_names(anchors, n_anchor_slots).view(np.int64)
            lists = part.column("anchors")
            known = lists.flatten().to_numpy()
            # Membership is by text and anchor together: fold the text's number into the name.
            fold = np.int64(0x5851F42D4C957F2D)
            of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            with np.errstate(over="ignore"):
                shared = np.isin(names + owner * fold, known + of * fold)
            anchors, owner, places, numbers = (x[shared] for x in (anchors, owner, places, numbers))
            marks, slots = np.divmod((anchors * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20), np.uint64(n_slots))
            order = np.argsort(slots, kind="stable")
            slots, marks, owner, places = slots[order], marks[order].astype(np.uint8), owner[order], places[order]
            sizes = numbers[order] + length - 1
            text = data[join_ranges(places, sizes)]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            for a, b in zip(*_slot_cuts(slots), strict=True):
                yield (
                    int(slots[a]),
                    ids[owner[a:b]].astype(np.int64).tobytes(),
                    (places[a:b] - offsets[owner[a:b]]).tobytes(),
                    sizes[a:b].tobytes(),
                    marks[a:b].tobytes(),
                    text[ends[a] : ends[b]].tobytes(),
                )


def _repeated_starts(strings: list[bytes], ids: np.ndarray, places: np.ndarray, length: int):
    """(start, document) of every ``length`` bytes that a document with a smaller id has, too."""
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(x, len(numbers)) for x in strings])
    owners = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(owners, number, ids)
    least, begins = first_owners(list(numbers), owners, length)
    # Back to every document's own string starts.
    n_starts = np.array([len(x) for x in strings]) - length + 1
    of = np.repeat(np.arange(len(ids)), n_starts)
    repeated = least[join_ranges(begins[number], n_starts)] < ids[of]
    return join_ranges(places, n_starts)[repeated], ids[of[repeated]]


def compare_strings(group: pa.Table, length: int) -> pa.Table:
    """(doc_id, starts, ends): the strings of one slot that a document with a smaller id has, too."""
    ids, places, sizes = (_joined(group, name, np.int64) for name in ("ids", "places", "sizes"))
    marks = _joined(group, "marks", np.uint8)
    text = b"".join(group["bytes"].to_pylist())
    ends = np.cumsum(sizes)
    n_turns = min(1 + len(ids) // REPEATS_AT_ONCE, 256)
    found = []
    for turn in range(n_turns):
        own = np.flatnonzero(marks % n_turns == turn)
        if len(own):
            strings = [text[a:b] for a, b in zip((ends - sizes)[own].tolist(), ends[own].tolist(), strict=True)]
            found.append(_repeated_starts(strings, ids[own], places[own], length))
    starts, owner = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    new = np.concatenate(([True], (starts[1:] > starts[:-1] + length) | (owner[1:] != owner[:-1])))[: len(starts)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    cuts, _ = _slot_cuts(owner[first])
    lists = np.append(cuts, len(first)).astype(np.int32)
    return pa.table(
        {
            "doc_id": owner[first][cuts],
            "starts": pa.ListArray.from_arrays(lists, starts[first]),
            "ends": pa.ListArray.from_arrays(lists, starts[last] + length),
        }
    )


def repeated_spans(anchored: DataFrame, n_anchor_slots: int, n_slots: int, length: int) -> DataFrame:
    """(doc_id, starts, ends): the strings of each text that a text with a smaller id has, too.

    ``anchored`` has the columns doc_id, text and anchors; rows with null anchors share nothing.
    """
    names = ["ids", "places", "sizes", "marks", "bytes"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(strings_by_slot(batches, n_anchor_slots, n_slots, length), names)

    def compare(group: pa.Table) -> pa.Table:
        return compare_strings(group, length)

    return (
        anchored.mapInArrow(spread, "slot int, ids binary, places binary, sizes binary, marks binary, bytes binary")
        .groupBy("slot").applyInArrow(compare, "doc_id long, starts array<long>, ends array<long>")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    )


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_parts(batches):
        kept, removed, spans = [], [], []
        whole = data.tobytes()
        rows = zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), part.column("is_copy").to_pylist(),
            part.column("starts"), part.column("ends"), strict=True,
        )
        for a, b, is_copy, starts, ends in rows:
            if is_copy and b - a >= length:
                pieces, n_spans = [], 1
            elif starts.is_valid:
                starts, ends = (x.values.to_numpy() for x in (starts, ends))
                order = np.argsort(starts)
                starts, reached = starts[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.concatenate(([True], starts[1:] > reached[:-1])))
                begins, stops = starts[new], reached[np.append(new[1:], len(starts)) - 1]
                gaps = zip([0, *stops.tolist()], [*begins.tolist(), b - a], strict=True)
                pieces, n_spans = [whole[a + x : a + y] for x, y in gaps], len(new)
            else:
                pieces, n_spans = [whole[a:b]], 0
            kept.append(b"".join(pieces))
            removed.append(b - a - len(kept[-1]))
            spans.append(n_spans)
        counts = [np.diff(offsets), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        columns = [part.column("doc_id"), *counts, pa.array(kept, pa.binary())]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        if "other" in part.schema.names:
            columns, names = [*columns, part.column("other")], [*names, "other"]
        yield pa.RecordBatch.from_arrays(columns, names)


def remove_repeats(texts: DataFrame, length: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """For each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the rest as bytes.

    A cut can fall inside a character, as strings are compared by byte. Ids are integers; a row
    with a null id is kept whole. Null texts count as empty. Rows that repeat an id and text are
    no copies of each other. Nothing is judged on what is left after a removal. The columns in
    ``keep`` come back unchanged in a struct named ``other``.
    """
    other = [F.struct(*(F.col(f"`{c}`") for c in keep)).alias("other")] if keep else []
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *other)
    text_key = F.xxhash64("text").alias("text_key")
    keys = stored(
        texts.select("doc_id", text_key, F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("n")),
        "text-keys",
    )
    firsts = stored(
        keys.where("doc_id is not null and digest is not null").groupBy("digest", "text_key")
        .agg(F.min("doc_id").alias("first")),
        "first-copies",
    )
    copies = keys.join(firsts, ["digest", "text_key"]).where("doc_id > first")
    copies = stored(copies.select("doc_id").distinct().withColumn("is_copy", F.lit(True)), "copies")

    n_anchor_slots = max(ANCHOR_SLOTS, (keys.agg(F.sum("n")).first()[0] or 0) // TEXT_PER_ANCHOR_SLOT)
    shared = shared_anchors(texts.select(text_key, "text"), n_anchor_slots, length)
    anchors = stored(
        firsts.join(shared, "text_key").groupBy(F.col("first").alias("doc_id"))
        .agg(F.flatten(F.collect_list("anchors")).alias("anchors")),
        "shared-anchors",
    )
    n_slots = max(REPEAT_SLOTS, (anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0) // REPEATS_PER_SLOT)

    # Both joins shuffle the same columns by the same key, so Spark moves the texts once.
    spans = repeated_spans(texts.join(anchors, "doc_id", "left"), n_anchor_slots, n_slots, length)
    rows = texts.join(spans, "doc_id", "left").join(copies, "doc_id", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    if keep:
        schema += f", other {texts.schema['other'].dataType.simpleString()}"
    return rows.mapInArrow(lambda batches: _cut_out(batches, length), schema)


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    found = remove_repeats(read_documents(spark, folder), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
