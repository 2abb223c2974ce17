"""Near duplicates and repeated strings against brute force."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from echoscope.llm.jaccard_join import near_duplicates
from echoscope.llm.repeat_removal import (
    PART_BYTES,
    _packed,
    anchor_runs,
    anchors_by_slot,
    meet_anchors,
    remove_repeats,
)
from echoscope.llm.repeats import first_owners
from echoscope.llm.texts import text_parts


def _groups(rows, width, percent):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").encode().lower().split()
        spans = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        sets[key] = set(spans) if spans else {tuple(words)} - {()}
    first = {key: key for key in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = {key: low if own == high else own for key, own in first.items()}
    return {key: (len(own), first[key]) for key, own in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(texts, rows, width, percent):
    found = near_duplicates(texts, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, width, percent)
    assert len(found) == len(rows)


def test_near_duplicates_keep_every_repeated_row_and_accept_no_rows(spark, texts, no_texts, rows):
    assert near_duplicates(texts.union(texts)).count() == 2 * len(rows)
    assert near_duplicates(no_texts).count() == 0


def _rests(rows, length):
    first: dict[bytes, int] = {}
    encoded = [(key, (text or "").encode()) for key, text, *_ in rows]
    for key, text in sorted(encoded):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k : k + length], key)
    found = {}
    for key, text in encoded:
        gone = bytearray(len(text) + 1)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < key:
                gone[k : k + length] = b"\1" * length
        runs = sum(1 for k in range(len(text)) if gone[k] and not (k and gone[k - 1]))
        found[key] = (len(text), sum(gone), runs, bytes(c for c, x in zip(text, gone, strict=False) if not x))
    return found


@pytest.mark.parametrize("length", [50, 24])
def test_repeated_strings_match_a_scan_of_all_strings(texts, rows, length):
    found = remove_repeats(texts, length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    assert got == _rests(rows, length)


def test_repeat_removal_accepts_no_rows_and_carries_columns(texts, no_texts, rows):
    assert remove_repeats(no_texts).count() == 0
    found = remove_repeats(texts, keep=tuple(texts.columns)).collect()
    assert {r.doc_id: r.other.text for r in found} == {row[0]: row[1] for row in rows}


def test_anchors_of_many_texts_take_little_memory():
    rng = np.random.default_rng(3)
    made_up = [bytes(rng.integers(97, 123, 4000, np.uint8)).decode() for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(made_up)], ["text"])
    tracemalloc.start()
    for _, data, offsets in text_parts([batch], part_bytes=PART_BYTES):
        anchor_runs(data, offsets, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6


def _packed_anchors(n_texts, n_slots):
    rng = np.random.default_rng(5)
    made_up = [bytes(rng.integers(97, 123, 4000, np.uint8)).decode() for _ in range(n_texts)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n_texts), pa.int64()), pa.array(made_up)], ["text_key", "text"])
    return pa.Table.from_batches(_packed(anchors_by_slot([batch], n_slots, 50), ["text_keys", "counts", "halves"]))


def test_small_parts_of_text_share_the_rows_sent_to_a_slot():
    assert 4000 * 500 > 7 * PART_BYTES
    assert _packed_anchors(500, n_slots=40).num_rows == 40


def test_meeting_anchors_takes_little_memory():
    group = _packed_anchors(2000, n_slots=1)
    n_anchors = sum(len(x) for x in group["halves"].to_pylist()) // 4
    tracemalloc.start()
    meet_anchors(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * n_anchors


def test_cutting_repeated_strings_carries_each_text_once(spark, texts, rows, scratch, monkeypatch):
    carried = []

    def note_and_remove(docs, length, keep):
        carried.extend(keep)
        return remove_repeats(docs, length, keep)

    monkeypatch.setattr(corpus_pipeline, "remove_repeats", note_and_remove)
    found = corpus_pipeline.cut_repeated_strings(spark, texts, scratch)
    assert found.columns == texts.columns and "text" not in carried
    expected = {
        key: None if text is None else rest.decode(errors="ignore")
        for (key, text, *_), (*_, rest) in zip(rows, _rests(rows, 50).values(), strict=True)
    }
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_intervals_find_the_least_owner_of_every_string():
    rng = random.Random(8)
    for length in (8, 13, 40):
        strings = ["".join(rng.choices("ab", k=rng.randint(1, 90))).encode() for _ in range(40)]
        owners = np.array(rng.sample(range(100), len(strings)))
        least: dict[bytes, int] = {}
        spans = [(s, k, o) for s, o in zip(strings, owners, strict=True) for k in range(len(s) - length + 1)]
        for string, k, owner in spans:
            span = string[k : k + length]
            least[span] = min(least.get(span, 100), owner)
        found, begins = first_owners(strings, owners, length)
        for string, begin in zip(strings, begins, strict=True):
            for k in range(len(string) - length + 1):
                assert found[begin + k] == least[string[k : k + length]]
