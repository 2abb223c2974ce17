"""A table of per-key updates written by micro-batches, and its latest-value view.

Stateful streams (latest counters, profile merges, hourly counts) emit, per micro-batch, the
keys whose aggregate changed together with the key's full new aggregate. Each batch is written
into its own ``batch_id=<n>`` partition with dynamic partition overwrite, so replaying a batch
after a failure rewrites the same partition. The current table is, per key, the row of the
highest batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending one idempotent partition per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(path)
        )

    return write


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key in a changelog folder."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    log = spark.read.schema(full).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL)).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
