"""The store of posts that a stream has received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoscope.operators.selection import load_posts
from echoscope.sources.graph import POSTS_SCHEMA


def store_received(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a micro-batch of posts, typed and partitioned by post day; a replay replaces its own rows."""
    (
        load_posts(batch)
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_day", "batch_id")
        .parquet(path)
    )


def read_received(spark: SparkSession, path: str) -> DataFrame:
    """All posts received, with the ``batch_id`` that brought them."""
    typed = load_posts(spark.createDataFrame([], POSTS_SCHEMA)).schema
    return spark.read.schema(T.StructType([*typed.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
