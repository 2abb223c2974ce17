"""From raw documents to training tokens, in stages that can be run and inspected one by one.

Each stage takes (spark, docs, folder), with what the stage before kept, and returns a DataFrame;
``folder`` holds the other tables. :func:`run` writes each stage's result to a new folder under
the shared checkpoint folder before the next one reads it. All stages but the last return the
columns of ``docs``.

``doc_id`` names a document: a stage that rejects a document drops all rows with its id, and rows
with a null id are kept, as nothing can be said about them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.bpe import encode_texts, tokenizer_file
from echoscope.llm.decontamination import find_leaks
from echoscope.llm.jaccard_join import near_duplicates
from echoscope.llm.language_id import learn_profiles, predict_languages
from echoscope.llm.repeat_removal import remove_repeats
from echoscope.operators.components import stored


#: Texts closer than this to a language are kept. Of 10,000 texts in known languages none scored below
#: 0.37, short ones included; nine tenths of those in a language left out when learning scored below 0.3.
MIN_LANGUAGE_SCORE = 0.33


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected ones."""
    ids = stored(rejected.select("doc_id").distinct(), "rejected-documents")
    return docs.join(ids, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are far from every language that the documents teach, or have no letter.

    If they teach none, all documents are kept.
    """
    profiles = learn_profiles(docs.select("text", "lang"))
    if not profiles:
        return docs
    return _without(docs, predict_languages(docs, profiles).where(F.col("score") < MIN_LANGUAGE_SCORE))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies (80 percent of 5-word shingles)."""
    found = near_duplicates(docs.select("doc_id", "text"), width=5, percent=80)
    return _without(docs, found.where("component_id < doc_id"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out strings of 50 bytes that an earlier document has; ``n_chars`` follows.

    A document can end up with an empty text. Where a cut splits a character, the rest of it goes.
    """
    others = tuple(c for c in docs.columns if c != "text")
    marked = docs.withColumn("_has_text", F.col("text").isNotNull())
    found = remove_repeats(marked, length=50, keep=(*others, "_has_text"))
    kept = F.col("kept").cast("string")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.replace(F.make_valid_utf8(kept), F.lit("�"), F.lit(""))).otherwise(kept)
    new = {"text": F.when(F.col("other._has_text"), text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("other.n_chars"))
    return found.select(
        *(
            new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"other.`{c}`")
            for c in docs.columns
        )
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token codes of every document, and the text that they stand for."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
