"""The publishing job: rank the saved summary into the feed, write it, send it in batches.

The feed is cut into batches of consecutive positions; each batch goes out as one JSON array
through a caller-supplied ``send(body) -> reply`` function, called on the executors. Every
sent batch leaves a receipt (batch id, record count, reply and the ticket found in the reply)
in a receipts table. Before sending, batches whose receipt exists are removed with an
anti-join, so a stopped job can be started again and only finishes the rest.

Feed, batches and receipts are kept apart for each hand-off, which is known by its content. A
restarted job takes the batches that the first attempt cut, whatever batch size it asks for.

A receipt is written when the job that sent its batch commits. Before that, each sent batch's
reply is recorded in an outbox folder by the task that sent it, so a retried task or a
restarted job does not send it again; only a crash between a send and the recording of its
reply can repeat a batch, which a receiver can detect from the records' positions.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoscope.operators.feed import feed_batches, rank_feed
from echoscope.session import path_exists, read_parquet_if_exists, replace_table
from echoscope.sources import reports

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("reply", T.StringType()),
        T.StructField("ticket", T.StringType()),
    ]
)

_SENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("reply", T.StringType()),
    ]
)

TICKET_PATH = "$.response.serviceTicket"
# Hidden folder (ignored by table readers) inside the receipts table with one reply per sent batch.
OUTBOX = "_sent"


def shared_uri(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark gives it, so that executors open the same storage."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def arrow_uri(uri: str) -> str:
    """The same place in Arrow's spelling, which has one scheme for S3 and slashes for files."""
    return re.sub("^file:/+", "file:///", re.sub("^s3[an]://", "s3://", uri))


def _outbox(folder: str):
    """The file system and base path of the folder holding one reply per sent batch."""
    filesystem, base = pafs.FileSystem.from_uri(arrow_uri(folder))
    filesystem.create_dir(base, recursive=True)
    return filesystem, base


def _recorded_reply(filesystem, path: str) -> tuple[bool, str | None]:
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return False, None
    with filesystem.open_input_stream(path) as stream:
        return True, json.loads(stream.read().decode("utf-8"))["reply"]


def _record_reply(filesystem, path: str, reply: str | None) -> None:
    staged = f"{path}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(staged) as stream:
        stream.write(json.dumps({"reply": reply}).encode("utf-8"))
    filesystem.move(staged, path)


def _sender(send: Callable[[str], str], outbox: str):
    """Send each batch unless the outbox already holds its reply, then record the reply.

    The outbox makes a retried task, or a job restarted after a failure, reuse the replies of
    batches it already sent instead of sending them again; only a batch whose send finished
    but whose reply was not yet recorded can go out twice.
    """

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _outbox(outbox)
        for frame in batches:
            replies = []
            for batch_id, body in zip(frame["batch_id"], frame["body"]):
                path = f"{base}/{int(batch_id)}.json"
                sent, reply = _recorded_reply(filesystem, path)
                if not sent:
                    reply = send(body)
                    _record_reply(filesystem, path, reply)
                replies.append(reply)
            yield pd.DataFrame(
                {
                    "batch_id": frame["batch_id"].astype("int64"),
                    "n_records": frame["n_records"].astype("int64"),
                    "reply": pd.Series(replies, dtype="object"),
                }
            )

    return deliver


def deliver_batches(
    spark: SparkSession,
    batches: DataFrame,
    send: Callable[[str], str],
    receipts_path: str,
) -> DataFrame:
    """Send every batch without a receipt, append the new receipts, return all receipts."""
    existing = read_parquet_if_exists(spark, receipts_path, RECEIPT_SCHEMA)
    pending = batches
    if existing is not None:
        pending = batches.join(existing.select("batch_id"), "batch_id", "left_anti")
    outbox = shared_uri(spark, f"{receipts_path.rstrip('/')}/{OUTBOX}")
    sent = (
        pending.select("batch_id", "n_records", "body")
        .repartition("batch_id")
        .mapInPandas(_sender(send, outbox), _SENT_SCHEMA)
        .withColumn("ticket", F.get_json_object(F.col("reply"), TICKET_PATH))
    )
    sent.write.mode("append").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)


def handoff_key(summary: DataFrame) -> str:
    """A name for a hand-off that depends on its rows alone, in any order."""
    row_hash = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in summary.columns))
    found = summary.agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(20,0)")).alias("total")
    ).first()
    return f"rows{found.n}-{int(found.total or 0) % 2**64:016x}"


def publish_feed(
    spark: SparkSession,
    handoff_path: str,
    out_folder: str,
    send: Callable[[str], str],
    batch_size: int = 500,
) -> DataFrame:
    """Read the hand-off, rank it, write the JSON feed, deliver it, return rows with batch ids.

    ``feed``, ``batches`` and ``receipts`` in the output folder have one ``handoff=<key>`` folder
    for each hand-off. What a first attempt wrote there is reused by later ones, so each record
    stays in its batch across restarts; ``batch_size`` counts for the first attempt only.
    Publishing a hand-off with the same rows again sends nothing.
    """
    summary = reports.read_handoff(spark, handoff_path)
    own = f"handoff={handoff_key(summary)}"
    feed_path, batches_path, receipts_path = (
        f"{out_folder.rstrip('/')}/{table}/{own}" for table in ("feed", "batches", "receipts")
    )
    if not path_exists(spark, f"{feed_path}/_SUCCESS"):
        reports.write_feed_json(rank_feed(summary), feed_path)
    feed = reports.read_feed_json(spark, feed_path)
    if not path_exists(spark, f"{batches_path}/_SUCCESS"):
        replace_table(feed_batches(feed, batch_size).write, batches_path)
    batches = spark.read.parquet(batches_path)
    deliver_batches(spark, batches, send, receipts_path)
    # All batches but the last are full.
    size = batches.agg(F.max("n_records")).first()[0] or batch_size
    return feed.withColumn("batch_id", (F.floor((F.col("position") - 1) / size) + 1).cast("long"))
