"""Report sinks: the detail table, the nine-column summary, the score hand-off and the feed.

* The detail report is Parquet: types, nulls, empty strings and doubles survive unchanged.
* The summary is delimited text with a header, for spreadsheet users. Null is written as
  ``\\N`` and the empty class ``''`` as a quoted empty field, so the two stay distinct; leading
  and trailing spaces are kept and fields with line breaks are quoted (read with multiLine).
* The hand-off between the detection and publishing jobs is the summary in Parquet.
* The feed is JSON Lines, one object per record, with null fields written out explicitly.

Every writer replaces its folder; every reader declares the schema instead of inferring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoscope.session import replace_table

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("likes_given", T.LongType()),
        T.StructField("listed_count", T.LongType()),
        T.StructField("retweets_received", T.LongType()),
        T.StructField("retweets_made", T.LongType()),
        T.StructField("likes_received", T.LongType()),
        T.StructField("reach", T.DoubleType()),
        T.StructField("age_days", T.IntegerType()),
        T.StructField("activity", T.DoubleType()),
        T.StructField("mean_activity", T.DoubleType()),
        T.StructField("interactivity", T.DoubleType()),
        T.StructField("effectivity", T.DoubleType()),
        T.StructField("scaled_interactivity", T.DoubleType()),
        T.StructField("scaled_effectivity", T.DoubleType()),
        T.StructField("active_type", T.StringType()),
        T.StructField("date_filter", T.IntegerType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("Image", T.StringType()),
        T.StructField("accountId", T.LongType()),
        T.StructField("activeType", T.StringType()),
        T.StructField("dateFilter", T.IntegerType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("rangeInteractive", T.DoubleType()),
        T.StructField("rangeEffective", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("Image", T.StringType()),
        T.StructField("accountId", T.LongType()),
        T.StructField("activeType", T.StringType()),
        T.StructField("dateFilter", T.IntegerType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("rangeEffective", T.DoubleType()),
        T.StructField("rangeInteractive", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# Delimited-text settings shared by the summary writer and reader.
NULL_TEXT = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_detail_report(detail: DataFrame, path: str) -> None:
    replace_table(_conform(detail, DETAIL_SCHEMA).write, path)


def read_detail_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DETAIL_SCHEMA).parquet(path)


def _map_text(df: DataFrame, change) -> DataFrame:
    """Apply a column function to every text column."""
    return df.withColumns({name: change(F.col(name)) for name, kind in df.dtypes if kind == "string"})


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Write delimited text. Text that starts with a backslash gets another, so that it can't be
    taken for the mark of a null."""
    rows = _map_text(
        _conform(summary, SUMMARY_SCHEMA),
        lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c),
    )
    replace_table(rows.write.options(**CSV_OPTIONS, quoteAll="false"), path, "csv")


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    options = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}
    rows = spark.read.schema(SUMMARY_SCHEMA).options(**options).csv(path)
    return _map_text(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def write_handoff(summary: DataFrame, path: str) -> None:
    replace_table(_conform(summary, SUMMARY_SCHEMA).write, path)


def read_handoff(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def write_feed_json(feed: DataFrame, path: str) -> None:
    replace_table(_conform(feed, FEED_SCHEMA).write.option("ignoreNullFields", "false"), path, "json")


def read_feed_json(spark: SparkSession, path: str, array_files: bool = False) -> DataFrame:
    """Read feed records: JSON Lines, or with ``array_files`` files each holding one JSON array
    of records (the payload format sent to the receiving service)."""
    reader = spark.read.schema(FEED_SCHEMA).option("mode", "FAILFAST")
    if array_files:
        reader = reader.option("multiLine", "true")
    return reader.json(path)
