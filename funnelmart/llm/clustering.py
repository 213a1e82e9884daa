"""Exact k-means over whole-number vectors that looks again only at vectors which may move.

Vectors lie in blocks. In each block every cluster keeps a heap of its vectors, ordered by
how much closer their own centroid is than the next one. Centroids that move use this gap
up, so a cluster adds up how far it and the others have drifted, and only vectors whose gap
is used up are taken off the heap and compared with all centroids again. All distances and
sums are whole numbers, so results do not depend on how the vectors are dealt."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmart.llm.common import read_table, written

CLUSTERS = 8
ROUNDS = 10
DIMS = 64
SCALE = 1024      # steps of a component's unit
LARGEST = 1 << 27  # steps; squared distances between larger components leave 64 bits
BLOCK = 4096      # vectors
SEED = 3
ROUNDING = 1e-9   # part of a distance, and least distance, by which gaps are taken smaller

Heap = list[tuple[float, int]]  # drift at which the gap is used up, row


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * (points @ centers.T) + (centers ** 2).sum(1)


def reassign(points: np.ndarray, heaps: list[Heap] | None, centers: np.ndarray, drift: np.ndarray) -> tuple[list[Heap], np.ndarray]:
    """Moves vectors to their nearest centroid, the first of equally near ones. ``drift``
    is what each cluster's gaps have lost so far. Returns the heaps and, for each cluster,
    the change of its sum and, last, of its size."""
    old: list[int] = []
    rows: list[int] = []
    if heaps is None:
        heaps, rows, old = [[] for _ in centers], list(range(len(points))), [-1] * len(points)
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster]:
            rows.append(heappop(heap)[1])
            old.append(cluster)
    chosen = points[rows]
    distances = squared_distances(chosen, centers)
    new = distances.argmin(1)
    nearest = np.sort(np.sqrt(np.column_stack([distances, np.full(len(rows), np.inf)])), axis=1)[:, :2]
    gaps = nearest[:, 1] - nearest[:, 0] - ROUNDING * (1 + nearest[:, 0])
    for row, cluster, until in zip(rows, new.tolist(), (gaps * (1 - ROUNDING) + drift[new]).tolist(), strict=True):
        heappush(heaps[cluster], (until, row))
    moved = new != np.array(old, int)
    change = np.zeros((len(centers), points.shape[1] + 1), np.int64)
    counted = np.column_stack([chosen, np.ones(len(rows), np.int64)])
    for cluster in range(len(centers)):
        change[cluster] = counted[moved & (new == cluster)].sum(0) - counted[moved & (np.array(old, int) == cluster)].sum(0)
    return heaps, change


def _packed(heaps: list[Heap]) -> bytes:
    entries = np.array([(until, row, cluster) for cluster, heap in enumerate(heaps) for until, row in heap], "f8,i4,i4")
    return entries.tobytes()


def _unpacked(data: bytes, clusters: int) -> list[Heap]:
    heaps: list[Heap] = [[] for _ in range(clusters)]
    for until, row, cluster in np.frombuffer(data, "f8,i4,i4").tolist():
        heaps[cluster].append((until, row))
    return heaps


def _blocks(kept: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors: block, ids and points."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                ids, vectors = batch.column(0).slice(at, BLOCK), batch.column(1).slice(at, BLOCK)
                points = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([points.tobytes()], pa.binary())], ["ids", "points"])

    id_type = kept.schema[0].dataType.simpleString()
    return kept.mapInArrow(cut, f"ids array<{id_type}>, points binary").withColumn("block", F.monotonically_increasing_id())


def _points(data: pa.Scalar, dims: int) -> np.ndarray:
    return np.frombuffer(data.as_py(), np.int32).reshape(-1, dims).astype(np.int64)


def cluster_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dims: int = DIMS, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) for each vector, and the centroids.

    Takes vectors of exactly ``dims`` components, none null, infinite or NaN, in steps of
    1 / ``SCALE``; components of 131,072 or more are too large for exact distances, and
    their vectors are left out like infinite ones. The vectors whose ids hash lowest are the
    first centroids, fewer if there are fewer vectors. Repeated rows each count. An
    empty cluster keeps its centroid. Vectors without an id are clustered, but start no
    cluster while others can."""
    spark = table.sparkSession
    sound = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * SCALE < LARGEST))
    kept = table.where(F.coalesce(sound, F.lit(False))).select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()  # as many rows as clusters
    centers = np.array([[math.floor(x * SCALE) for x in r.vector] for r in first], np.int64).reshape(-1, dims)
    # Blocks stay where they are: each round brings only their heaps to them.
    blocks = (written(_blocks(kept), "vector-blocks")
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").persist())
    heaps = None
    totals = [[0] * (dims + 1) for _ in centers]
    drift = np.zeros(len(centers))
    for turn in range(rounds + 1 if len(centers) else 0):
        heaps = written(_reassigned(blocks, heaps, centers, drift), "cluster-heaps")
        for r in heaps.select(F.posexplode("change")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("n")).collect():
            totals[r.pos // (dims + 1)][r.pos % (dims + 1)] += int(r.n)
        after = np.array([[x // total[-1] for x in total[:-1]] if total[-1] else c for total, c in zip(totals, centers.tolist(), strict=True)], np.int64)
        if turn == rounds or (after == centers).all():
            break
        steps = np.sqrt(((after - centers) ** 2).sum(1))
        drift += (steps + [max(np.delete(steps, c), default=0.0) for c in range(len(steps))]) * (1 + ROUNDING)
        centers = after
    found = written(_members(blocks, heaps, centers), "clusters") if heaps else kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false")
    blocks.unpersist()
    return found, centers.tolist()


def _reassigned(blocks: DataFrame, heaps: DataFrame | None, centers: np.ndarray, drift: np.ndarray) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, heap in zip(*batch.columns, strict=True):
                known = None if not heap.is_valid else _unpacked(heap.as_py(), len(centers))
                now, change = reassign(_points(data, centers.shape[1]), known, centers, drift)
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()], pa.int64()), pa.array([_packed(now)], pa.binary()), pa.array([change.ravel()])], ["block", "heaps", "change"])

    return _with_heaps(blocks.select("block", "points"), heaps).mapInArrow(step, "block long, heaps binary, change array<long>")


def _with_heaps(blocks: DataFrame, heaps: DataFrame | None) -> DataFrame:
    if heaps is None:
        return blocks.withColumn("heaps", F.lit(None).cast("binary"))
    return blocks.join(heaps.select("block", "heaps").hint("shuffle_hash"), "block")


def _members(blocks: DataFrame, heaps: DataFrame, centers: np.ndarray) -> DataFrame:
    """The cluster of each vector, read from the heaps, and its squared distance."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, heap in zip(batch.column("ids"), batch.column("points"), batch.column("heaps"), strict=True):
                entries = np.frombuffer(heap.as_py(), "f8,i4,i4")
                cluster = np.zeros(len(entries), np.int32)
                cluster[entries["f1"]] = entries["f2"]
                distance = ((_points(data, centers.shape[1]) - centers[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return _with_heaps(blocks, heaps).mapInArrow(members, f"vec_id {id_type}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, with how tight the cluster and the whole result are."""
    found, centers = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    names = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centers)], "cluster int, centroid_sha256 string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each cluster
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    return (found.join(F.broadcast(spread.crossJoin(total).join(names, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
