"""Token codes against a reference tokenizer, piece counts against greedy search, and the pipeline."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from echoscope.llm.bpe import BytePairCodec, encode_texts, tokenizer_file
from echoscope.llm.piece_counts import PieceCounter, count_text_pieces


def test_codes_match_the_reference_and_decode_to_the_text(texts, no_texts, rows):
    file = tokenizer_file()
    reference = Tokenizer.from_str(file)
    found = {r.doc_id: r for r in encode_texts(texts, file).collect()}
    for key, text, *_ in rows:
        assert found[key].codes == reference.encode(text or "", add_special_tokens=False).ids
        assert found[key].decoded == (text or "")
    assert encode_texts(no_texts, file).count() == 0


def test_codes_of_odd_characters():
    file = tokenizer_file()
    reference, codec = Tokenizer.from_str(file), BytePairCodec(file)
    rng = random.Random(2)
    letters = [*"abé  \n\t\r\x1c\x85　'12½Ⅷ,.!日🙂́\x00", "'ll", "'s", "<|endoftext|>", " the", "   "]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        assert codec.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_piece_counts_match_greedy_search(texts, no_texts, rows):
    rng = random.Random(6)
    strings = {bytes([k]) for k in b" abcd"} | {"".join(rng.choices(" abcd", k=rng.randint(2, 6))).encode() for _ in range(80)}
    counter = PieceCounter(strings)
    for _ in range(2000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 15))).encode()
        left, n = b" " + word, 0
        while left:
            left = left[max(k for k in range(1, len(left) + 1) if left[:k] in strings) :]
            n += 1
        assert counter[word] == n
    assert counter[b"az"] == 1
    found = {r.doc_id: r.n_words for r in count_text_pieces(texts, tokenizer_file()).collect()}
    assert found == {key: len((text or "").encode().split()) for key, text, *_ in rows}
    assert count_text_pieces(no_texts, tokenizer_file()).count() == 0


def test_texts_in_unknown_scripts_are_dropped(spark, scratch):
    rows = [(1, "plain words in a known language", "en"), (2, "Привет мир", None), (3, "12 34", None), (4, "known words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert {r.doc_id for r in kept.collect()} == {1, 4}
    unnamed = docs.where("lang is null")
    assert corpus_pipeline.keep_known_languages(spark, unnamed, scratch).count() == 3


def test_texts_in_an_unknown_language_with_known_letters_are_dropped(spark, data_root, scratch):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 0")
    unnamed = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unnamed, scratch)
    known, unknown = docs.where("lang != 'de'").count(), docs.where("lang = 'de'").count()
    assert kept.where("lang is not null").count() == known
    assert kept.where("lang is null").count() <= 0.1 * unknown


def test_pipeline_stages_keep_columns_and_handle_odd_rows(spark, texts, no_texts, scratch):
    item = "an item that no document has with enough words to count as one"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (texts, no_texts):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, scratch)
            assert found.columns == docs.columns
            assert found.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).count() == docs.count()
