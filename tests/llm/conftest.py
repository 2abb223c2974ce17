"""Made-up texts for the tests: near copies, repeated strings, and rows that are hard to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, other int, row long, starts long"


def made_up_text(rng: random.Random, n_words: int, letters: str = "etaoinshr") -> str:
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n_words)]
    return "".join(w + rng.choice("    \n") for w in words)


def make_rows() -> list[tuple]:
    rng = random.Random(4)
    texts: list[str | None] = [made_up_text(rng, rng.randint(5, 120)) for _ in range(60)]
    for k in range(25):  # near copies, one word changed
        words = texts[k % 5 + 10].split(" ")
        words[rng.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(words))
    shared = made_up_text(rng, 30)
    texts += [made_up_text(rng, 20) + shared + made_up_text(rng, 20) for _ in range(10)]
    texts += [texts[3]] * 4 + [None, None, "", "", " \n\t ", "word", "word", "two words", "é" * 60, "日本語 のテキスト", "123 456"]
    texts += [made_up_text(rng, 20000), "same " * 3000, "<|endoftext|> a  b \n \n c" * 3]
    return [
        (k, text, None if k % 9 == 0 else "xx" if k % 2 else "yy", None if k % 7 == 0 else "s", "x", 1, 2, 3)
        for k, text in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return make_rows()


@pytest.fixture(scope="session")
def texts(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_texts(spark):
    return spark.createDataFrame([], SCHEMA)
