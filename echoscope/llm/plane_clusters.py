"""Exact k-means over small embeddings, with vectors held as bit planes.

A vector of 64 integers becomes one 64-bit word for each binary digit: bit ``i`` of word ``k`` is digit
``k`` of component ``i``, in two's complement. The dot product of two vectors is then a weighted sum of
the ones in the ANDs of their words, so distances are whole numbers and ties are real ties.

Only sums for each centroid leave the tasks. The packed vectors are stored once and read in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.operators.components import stored

COMPONENTS = 64
SCALE = 64
LARGEST = 1 << 27  # of a component: squared distances stay below 2**63
COUNT = -1  # stands for a component in the sums: how many vectors there are


def _weights(width: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(width, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack_planes(values: np.ndarray) -> np.ndarray:
    """One row of plane words for each row of 64 integers, with as many planes as the largest needs."""
    most = int(np.maximum(values, ~values).max(initial=0))
    planes = [np.packbits((values >> k) & 1, axis=1, bitorder="little") for k in range(most.bit_length() + 1)]
    return np.concatenate(planes, axis=1).view(np.uint64)


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros((len(planes), COMPONENTS), np.int64)
    for k, weight in enumerate(_weights(planes.shape[1])):
        bits = np.ascontiguousarray(planes[:, k]).view(np.uint8).reshape(-1, 8)
        values += weight * np.unpackbits(bits, axis=1, bitorder="little")
    return values


def plane_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``planes`` with every row of ``others``."""
    found = np.zeros((len(planes), len(others)), np.int64)
    for k, weight in enumerate(_weights(planes.shape[1])):
        for j, other_weight in enumerate(_weights(others.shape[1])):
            found += weight * other_weight * np.bitwise_count(planes[:, k, None] & others[None, :, j])
    return found


def nearest(planes: np.ndarray, norms: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equal ones) and the squared distance to it."""
    lengths = (centroids * centroids).sum(axis=1)
    distances = norms[:, None] + lengths - 2 * plane_products(planes, pack_planes(centroids))
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), COMPONENTS), False))
        values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        values = values.reshape(-1, COMPONENTS)  # nulls are not-a-number here
        whole = np.isfinite(values).all(axis=1)
        values = np.floor(SCALE * values[whole])
        if (np.abs(values) >= LARGEST).any():
            raise ValueError(f"embeddings must have components below {LARGEST // SCALE}")
        values = values.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("vec_id").filter(pa.array(whole)).cast(pa.int64()),
                pa.array([row.tobytes() for row in pack_planes(values)], pa.binary()),
                (values * values).sum(axis=1),
            ],
            ["vec_id", "planes", "norm"],
        )


def _packed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with equally many planes, their plane words and squared lengths."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("planes"))
        for size in pc.unique(sizes).to_pylist():
            part = batch.filter(pc.equal(sizes, size))
            words = np.frombuffer(b"".join(part.column("planes").to_pylist()), np.uint64)
            yield part, words.reshape(len(part), -1), part.column("norm").to_numpy()


def _sums(packed: DataFrame, centroids: np.ndarray) -> dict[tuple[int, int], int]:
    """For each centroid with vectors, the sum of each component and their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for part, planes, norms in _packed_parts(batches):
            cluster, _ = nearest(planes, norms, centroids)
            values = np.column_stack([unpack_planes(planes), np.ones(len(part), np.int64)])
            for k in np.unique(cluster):
                totals[k] += values[cluster == k].sum(axis=0)
        clusters, places = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [clusters.astype(np.int32), np.where(places == COMPONENTS, COUNT, places).astype(np.int32), totals[clusters, places]],
            ["cluster", "component", "total"],
        )

    found = packed.mapInArrow(add, "cluster int, component int, total long")
    found = found.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    return {(row.cluster, row.component): int(row.total) for row in found.collect()}


def first_centroids(packed: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; copies of an id are ordered by their values."""
    order = [F.asc_nulls_last("at"), F.asc("planes")]
    rows = packed.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("at"), "planes")
    found = [np.frombuffer(row.planes, np.uint64)[None] for row in rows.orderBy(*order).limit(n_clusters).collect()]
    return np.concatenate([np.zeros((0, COMPONENTS), np.int64), *(unpack_planes(planes) for planes in found)])


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """For each vector its cluster, the squared distance to the centroid, and what describes the cluster.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding``. Embeddings that don't have exactly 64
    components, or that hold nulls, infinities or not-a-number, are left out; the others are taken as
    whole numbers, ``floor(64 * x)``. Repeated rows count as often as they occur. Of two centroids
    equally near, the first wins; one without vectors stays where it is. With fewer vectors than
    clusters, each vector is a centroid. A component of 2**21 or more is an error.
    """
    spark = vectors.sparkSession
    packed = vectors.select("vec_id", "embedding").mapInArrow(_pack, "vec_id long, planes binary, norm long")
    packed = stored(packed, "packed-vectors")
    centroids = first_centroids(packed, n_clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        sums = _sums(packed, centroids)
        for k in range(len(centroids)):
            if (k, COUNT) in sums:
                centroids[k] = [sums.get((k, i), 0) // sums[k, COUNT] for i in range(COMPONENTS)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes, norms in _packed_parts(batches):
            cluster, distance = nearest(planes, norms, centroids)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), cluster.astype(np.int32), distance], ["vec_id", "cluster", "distance"]
            )

    assigned = stored(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: int(r.n) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    described = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k in sorted(inertia)
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    found = assigned.join(F.broadcast(spark.createDataFrame(described, schema)), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the ``embeddings`` table after three rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
