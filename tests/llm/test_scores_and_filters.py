"""Filters, classifiers and scores: exact parts against plain Python, learned parts on held-out rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from echoscope.llm import decontamination
from echoscope.llm.decontamination import common_subsequence, find_leaks, latent_space
from echoscope.llm.language_id import identify, identify_languages
from echoscope.llm.quality_rules import judge_texts, text_statistics
from echoscope.llm.text_scores import score_texts
from echoscope.llm.toxicity import learn, score_toxicity
from echoscope.llm.toxicity import score_texts as score_toxic
from echoscope.llm.url_filter import judge_urls


def test_urls_follow_the_longest_rule_and_then_the_vocabulary(spark):
    cases = {  # made-up addresses
        "http://shop.Example.COM/en/1?x=casino": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "https://casino-win.org/": ("casino-win.org", "/", None, "block"),
        "https://casinos.org/": ("casinos.org", "/", None, "allow"),
        "https://cheap.org/a": ("cheap.org", "/a", None, "allow"),
        "https://cheap-pills.org/a": ("cheap-pills.org", "/a", None, "block"),
        "http://site.org/search?q=porn": ("site.org", "/search", None, "block"),
        "http://site.org/search?q=free%20porn": ("site.org", "/search", None, "block"),
        "http://site.org/#casino": ("site.org", "/", None, "block"),
        "http://free.org/a?page=2&ref=x": ("free.org", "/a", None, "allow"),
        "x.com#frag": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, url, "h") for k, url in enumerate(cases)], "page_id long, url string, host string")
    found = judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_urls_agree_with_a_plain_search(spark):
    rng = random.Random(8)
    rules = {"com/": "block", "b.com/": "allow", "a.b.com/x/": "block", "b.com/x/y/": "block", "org/y/": "allow"}
    strict, soft = ("xx", "a-b"), ("x", "yy", "b")
    urls = [
        "http://" + ".".join(rng.choices(["a", "b", "com", "org"], k=3)) + "".join(rng.choices(["/", "x", "y", "x/", "y/", "-", "?", "yy"], k=7))
        for _ in range(500)
    ]

    def judged(url):
        host, _, rest = url[7:].partition("/") if "/" in re.split("[?#]", url[7:])[0] else (re.split("[?#]", url[7:])[0], "", None)
        path = "" if rest is None else "/" + re.split("[?#]", rest)[0]
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        hits = [
            sum(bool(re.search(f"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])", url)) for t in terms)
            for terms in (strict, soft)
        ]
        by_words = "block" if hits[0] or hits[1] >= 2 else "allow"
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule, by_words), *hits

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, rules=rules, strict=strict, soft=soft).orderBy("page_id").drop("page_id").collect()
    assert [tuple(r) for r in found] == [judged(url) for url in urls]


def test_urls_without_a_vocabulary_and_of_great_length(spark):
    pages = spark.createDataFrame([(1, "http://porn.org/"), (2, "http://a.net/es" + "/" * 100_000)], "page_id long, url string")
    found = judge_urls(pages, strict=(), soft=()).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [(None, "allow"), ("net/es/", "block")]


def test_text_statistics_match_plain_counts(texts, rows, no_texts):
    found = {r.doc_id: r for r in text_statistics(texts).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for own in places.values() if len(own) > 1 for k in own for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[key]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
    assert judge_texts(text_statistics(texts)).count() == len(rows)
    assert judge_texts(text_statistics(no_texts)).count() == 0


def test_outliers_are_rejected_within_their_group(spark):
    # Made-up counts: 200 usual texts of one source, and 30 that are full of symbols.
    usual = [(k, "en", "s", 100 + k, 500 + 5 * k + k % 40, 0, 0, k % 4) for k in range(200)]
    odd = [(1000 + k, "en", "s", 100, 500, 300, 0, 0) for k in range(30)]
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge_texts(spark.createDataFrame(usual + odd, columns)).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in found)


def test_outliers_that_make_up_two_fifths_of_a_group_are_rejected(spark):
    # Made-up counts: 180 usual texts of one source, and 120 that are full of symbols.
    usual = [(k, "en", "s", 100 + k, 500 + 5 * k + k % 40, 0, 0, k % 4) for k in range(180)]
    odd = [(1000 + k, "en", "s", 100 + k, 500 + 5 * k, 300 + k, 0, 0) for k in range(120)]
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge_texts(spark.createDataFrame(usual + odd, columns)).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in found)


def test_texts_of_small_groups_are_judged_among_wider_ones(spark):
    # Made-up counts: 100 sources of two usual texts each, and three texts full of symbols: one in a
    # small source, one in a language of its own, one without either.
    usual = [(k, "en", f"s{k // 2}", 100 + k, 500 + 5 * k + k % 40, 0, 0, k % 4) for k in range(200)]
    odd = [(1000 + k, lang, source, 100, 500, 300, 0, 0) for k, (lang, source) in enumerate([("en", "s1"), ("fr", "s1"), (None, None)])]
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge_texts(spark.createDataFrame(usual + odd, columns)).collect()
    assert len(found) == 203
    assert all(r.distance is not None and r.kept == (r.doc_id < 1000) for r in found)


def test_languages_of_held_out_documents(spark, data_root, texts, no_texts, rows):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = identify_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    by_id = {r.doc_id: r for r in identify(texts, F.lit(False)).collect()}
    for key, text, *_ in rows:
        assert (by_id[key].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= by_id[key].score <= 1
    assert identify(no_texts, F.lit(False)).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root, texts, no_texts, rows):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = score_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in found.collect())
    assert counts[1, 1] >= 0.8 * (counts[1, 0] + counts[1, 1])
    assert counts[0, 1] <= 0.01 * (counts[0, 0] + counts[0, 1])
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn(texts, no_labels, F.lit(False))
    assert all(0 <= r.score < 0.5 for r in score_toxic(texts, model).collect())
    assert score_toxic(no_texts, model).count() == 0


def test_text_scores(texts, no_texts, rows):
    found = score_texts(texts, F.col("doc_id") % 5 == 0, max_sent_words=50).collect()
    tokens = {key: [*(text or "").encode().lower().split(), None] for key, text, *_ in rows}
    counts = Counter(t for key, own in tokens.items() if key % 5 for t in own)
    total = sum(counts.values()) + len(counts) + 1
    for row in found:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in counts for t in own))
        assert row.train_tokens == sum(counts.values())
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in own))
        assert row.score < 0
    assert len(found) == len(rows)
    assert score_texts(no_texts, F.lit(False)).count() == 0


def test_benchmark_items_are_found_word_for_word_and_reworded(spark, texts, no_texts):
    item = "which of the seven quiet rivers in northern valdoria runs dry each summer answer it is the lesser morn"
    reworded = item.replace("quiet", "calm").replace("runs", "goes").replace("summer", "year")
    filler = "ordinary words about nothing much at all that go on for quite a while without any point " * 3
    docs = [(1001, filler + item + filler), (1002, filler + reworded + filler), (1003, filler), (1004, "the lesser morn")]
    every = texts.select("doc_id", "text").union(spark.createDataFrame(docs, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(every, benchmark).collect()} == {(1001, 7), (1002, 7)}
    assert find_leaks(no_texts, benchmark).count() == 0
    assert find_leaks(texts, benchmark.limit(0)).count() == 0


def test_every_copied_item_of_a_large_benchmark_is_found(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(20000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=40))) for k in range(3000)]
    around = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(100)]
    docs = [(k, f"{text} {items[30 * k][1]} {text}") for k, text in enumerate(around)]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, 30 * k) for k in range(100)}


@pytest.mark.parametrize("every", [1, 3])
def test_an_item_in_many_documents_is_found_in_all_of_them(spark, every):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=24))) for k in range(100)]
    docs = [
        (k, " ".join([*rng.choices(vocabulary, k=60), items[7][1] if k % every == 0 else "", *rng.choices(vocabulary, k=60)]))
        for k in range(300)
    ]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, 7) for k in range(0, 300, every)}


def test_items_longer_than_any_window_are_found(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    items = [(n, " ".join(rng.choices(vocabulary, k=n))) for n in (128, 129, 800, 3000)]
    docs = [(n, " ".join([*rng.choices(vocabulary, k=200), text, *rng.choices(vocabulary, k=200)])) for n, text in items]
    docs += [(k, " ".join(rng.choices(vocabulary, k=500))) for k in range(20)]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n, _ in items}


def test_the_space_for_benchmark_items_is_learned_from_every_text(spark, monkeypatch):
    given = []

    def count_and_learn(texts, items):
        given.append(texts.count())
        return latent_space(texts, items)

    monkeypatch.setattr(decontamination, "latent_space", count_and_learn)
    texts = spark.range(25_000).selectExpr("id doc_id", "concat('which of these rivers runs dry ', id) text")
    benchmark = spark.createDataFrame([(1, "which of these rivers runs dry 17")], "item_id long, text string")
    find_leaks(texts, benchmark)
    assert given == [25_000]


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 2, 4], [2, 9, 3, 4, 2]) == 3
    assert common_subsequence([1, 1, 1], [1, 1]) == 2
    assert common_subsequence([1, 2], []) == 0


def test_the_pipeline_drops_leaks_with_a_space_learned_from_all_documents(spark, scratch, monkeypatch):
    given = []

    def count_and_learn(texts, items):
        given.append(texts.count())
        return latent_space(texts, items)

    monkeypatch.setattr(decontamination, "latent_space", count_and_learn)
    item = "which of these rivers runs dry each summer"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = F.when(F.col("id") == 5, item).otherwise(F.concat(F.lit("plain words "), "id"))
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), texts.alias("text"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.count() == 24_999 and kept.where("doc_id = 5").isEmpty()
    assert given == [25_000]
