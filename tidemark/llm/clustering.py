"""Clusters of vectors around moving centroids, most distances avoided by bounds over the centroids' history.

Each vector remembers its distance from every centroid and the round in which
that distance was computed.  By the triangle inequality it has changed by no
more than the centroid's displacement since that round.  The history of all
centroids is kept, so this is the length of the whole displacement, which is
often far below the sum of its steps.  Only centroids that these bounds cannot
rule out are measured again, exactly.

The vectors are written once, in blocks, bucketed by block.  A round then
shuffles and rewrites only the remembered distances.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package, stored, work_dir
from tidemark.sources.tables import read_table

DIMENSIONS = 64
SCALE = 1024  # whole numbers to which a component of 1 is turned
CLUSTERS = 8
ROUNDS = 10
SEED = "3"
BLOCK = 4096  # vectors
LARGEST = 1 << 27  # of a scaled component: a squared distance then fits 64 bits
SLACK = 1e-6  # relative error allowed for remembered distances, which have 24 bits


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            own = batch.slice(at, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part + number]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own.column("id")),
                 pa.array([own.column("vector").flatten().to_numpy().astype("<i4").tobytes()], pa.binary())],
                names=["block", "ids", "vectors"],
            )
            number += 1


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of pairs of whole-number vectors."""
    apart = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, history: np.ndarray, state: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """Nearest centroid of each vector in the last round of ``history`` (ties: the smaller number).

    ``state`` and the result are ``(cluster, distances, rounds)``: distances
    from every centroid as of the round in which each was computed.
    """
    now, count = len(history) - 1, len(history[-1])
    if state is None:
        squares = np.stack([_squares(vectors, c) for c in history[now]], axis=1)
        return squares.argmin(axis=1).astype(np.uint8), np.sqrt(squares).astype(np.float32), np.full(squares.shape, now, np.uint8)
    cluster, distances, rounds = (x.copy() for x in state)
    every = np.arange(len(vectors))
    moved = np.sqrt(((history - history[now]).astype(np.float64) ** 2).sum(axis=2))  # of each centroid since each round
    drift = moved[rounds, np.arange(count)]
    low = distances * (1 - SLACK) - drift * (1 + SLACK)
    high = distances[every, cluster] * (1 + SLACK) + drift[every, cluster] * (1 + SLACK)
    low[every, cluster] = np.inf
    open_rows = np.flatnonzero((low <= high[:, None]).any(axis=1))

    # The own centroid's distance, once exact, settles most of the rest.
    own = cluster[open_rows]
    best = _squares(vectors[open_rows], history[now][own])
    distances[open_rows, own], rounds[open_rows, own] = np.sqrt(best), now
    rivals = low[open_rows] <= np.sqrt(best)[:, None] * (1 + SLACK)
    for number in range(count):
        at = np.flatnonzero(rivals[:, number])
        found = _squares(vectors[open_rows[at]], history[now][number])
        distances[open_rows[at], number], rounds[open_rows[at], number] = np.sqrt(found), now
        closer = (found < best[at]) | ((found == best[at]) & (number < own[at]))
        best[at[closer]], own[at[closer]] = found[closer], number
    cluster[open_rows] = own
    return cluster, distances, rounds


def _assigned(history: np.ndarray):
    """New state of every block, and the sums and sizes of its clusters."""
    count, width = history.shape[1:]
    kinds = (np.uint8, np.float32, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, width)
                state = None
                if len(history) > 1:
                    parts = [np.frombuffer(row[name], kind) for name, kind in zip(("cluster", "distances", "rounds"), kinds)]
                    state = parts[0], parts[1].reshape(-1, count), parts[2].reshape(-1, count)
                state = nearest(vectors, history, state)
                sums = np.zeros((count, width + 1), dtype=np.int64)
                for number in range(count):
                    own = vectors[state[0] == number]
                    sums[number] = [*own.sum(axis=0, dtype=np.int64), len(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), *[pa.array([part.tobytes()], pa.binary()) for part in state], pa.array([sums.ravel().tolist()])],
                    names=["block", "cluster", "distances", "rounds", "sums"],
                )

    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, cluster in zip(*[batch.column(c) for c in ("ids", "vectors", "cluster")]):
                own = np.frombuffer(cluster.as_buffer(), np.uint8)
                rows = np.frombuffer(vectors.as_buffer(), "<i4").reshape(-1, centroids.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(own.astype(np.int32)), pa.array(_squares(rows, centroids[own]))],
                    names=["id", "cluster", "distance"],
                )

    return run


def cluster_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: str = SEED,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    A vector is usable if it has ``dimensions`` components, none null, non-finite
    or of a size of ``LARGEST / SCALE`` or more; others are left out.  A component
    ``x`` becomes ``floor(SCALE * x)``, and everything after is exact.  The
    first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``
    (null id: nothing after the colon), so with fewer vectors there are fewer
    clusters.  Each round assigns every vector to the nearest centroid (ties:
    the smaller number) and moves each centroid to the floor of its vectors'
    mean; one without vectors stays.  ``distance`` is squared and summed up
    over the cluster and over all (null if a sum exceeds 64 bits).  Repeated
    rows each give a row; an empty table gives an empty result.  At most 255
    rounds and 255 clusters.
    """
    spark = rows.sparkSession
    ship_package(spark)
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    vectors = rows.where((F.size(vector_column) == dimensions) & fine).select(
        F.col(id_column).alias("id"), F.transform(scaled, lambda x: x.cast("int")).alias("vector"))

    # Bucketed like the shuffle, so that joining a round's state moves the state only.
    name, buckets = f"vectors_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema[id_column].dataType.simpleString()
    blocks = vectors.mapInArrow(_blocks, f"block long, ids array<{kind}>, vectors binary")
    blocks.repartition(buckets, "block").write.option("path", work_dir(spark, "vectors")).bucketBy(buckets, "block").saveAsTable(name)
    try:
        blocks = spark.table(name)
        digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
        first = vectors.orderBy(digest, "vector").limit(clusters).select("vector").collect()
        history = np.array([[r.vector for r in first]], dtype=np.int64).reshape(1, len(first), dimensions)
        state = None
        for number in range(rounds + 1 if first else 0):
            joined = blocks if state is None else blocks.join(state.drop("sums"), "block")
            state = stored(
                joined.drop("ids").mapInArrow(_assigned(history), "block long, cluster binary, distances binary, rounds binary, sums array<long>"),
                "assigned")
            if number < rounds:
                totals = state.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
                sums = np.zeros((len(first), dimensions + 1), dtype=np.int64)
                for r in totals.collect():  # one number for each component of a centroid
                    sums.ravel()[r["at"]] = r.value
                moved = sums[:, :-1] // np.maximum(sums[:, -1:], 1)
                history = np.append(history, np.where(sums[:, -1:] > 0, moved, history[-1])[None], axis=0)
        fields = f"id {kind}, cluster int, distance long"
        if state is None:
            members = spark.createDataFrame([], fields)
        else:
            members = stored(blocks.join(state.select("block", "cluster"), "block").mapInArrow(_members(history[-1]), fields), "members")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # its files stay in the work folder
    sums = dict(members.groupBy("cluster").agg(F.try_sum("distance")).collect())  # one row for each cluster
    total = None if None in sums.values() or sum(sums.values()) >= 1 << 63 else sum(sums.values())
    about = spark.createDataFrame(
        [(n, sums[n], total, hashlib.sha256(",".join(map(str, history[-1][n])).encode()).hexdigest()) for n in sorted(sums)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of ``embeddings`` in 8 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
