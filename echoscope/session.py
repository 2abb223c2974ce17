"""Session settings and shared folders.

The settings below are the ones the jobs rely on: adaptive execution (runtime join strategy,
partition coalescing and skew splitting), runtime Bloom filters for selective joins, a UTC
session time zone for the timestamp values the jobs print, and ANSI mode left on so that
overflow and bad casts fail loudly.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let a selective side of a join (a day's retweet links, say) build a Bloom filter that
    # prunes the large side's scan (all posts) before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "echoscope",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh private folder, because on one machine a
    local folder is shared by every task. A cluster session without one is an error: a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="echoscope-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a Parquet folder with a declared schema, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return False
        raise
    return True


def replace_guard(spark: SparkSession, path: str) -> None:
    """Refuse to replace a path that is not a table written by a finished Spark job.

    Output writers replace their earlier output, which deletes what is at the path. An empty
    folder may be replaced; a path holding files but no Spark ``_SUCCESS`` marker is something
    else (a user's folder, a typo), and is left alone.
    """
    if not path_exists(spark, path) or path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        return
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
        .limit(1)
        .count()
    )
    if files:
        raise FileExistsError(f"{path} exists and is not a table written by Spark; not replacing it")


def replace_table(writer, path: str, fmt: str = "parquet") -> None:
    """``writer.mode("overwrite").format(fmt).save(path)`` behind :func:`replace_guard`.

    The whole table is replaced, also one partitioned into folders.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        replace_guard(spark, path)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).save(path)
