"""Near-duplicate embeddings: sign hashing by random hyperplanes, exact cosines, connected components.

Equal vectors form one class, so copies cost one row.  Several hash tables cut
the space by random hyperplanes; the members of a bucket are compared in blocks
of bounded size.  A pair found in several tables counts in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import pair_blocks
from tidemark.llm.components import components
from tidemark.llm.words import mix
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table

MISS = 1e-4  # chance to miss a pair at the very threshold
BUCKET = 512  # members of an average bucket


def table_sizes(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a key and number of tables: buckets keep their mean size at any number of rows."""
    agree = 1 - math.acos(cosine) / math.pi
    bits = max(1, round(math.log2(max(rows, 1) / BUCKET))) if rows > BUCKET else 1
    return bits, max(1, math.ceil(math.log(MISS) / math.log1p(-(agree**bits))))


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors (double) of the usable rows, by dimension."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for dim in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == dim)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
        v = flat.to_numpy(zero_copy_only=False).reshape(len(rows), dim)  # a null reads as NaN
        top = np.abs(v).max(axis=1)
        good = np.isfinite(top) & (top > 0)
        v = v[good] / top[good, None] + 0.0
        yield rows[good], v / np.sqrt((v * v).sum(axis=1))[:, None]


def _hashed(bits: int, tables: int):
    def run(batches):
        for batch in batches:
            n = batch.num_rows
            node, keys, units = np.zeros(n, np.int64), [None] * n, [None] * n
            for rows, v in _units(batch.column("vector")):
                dim = v.shape[1]
                planes = np.random.default_rng(dim).standard_normal((dim, bits * tables))
                signs = (v @ planes > 0).reshape(len(v), tables, bits)
                key = (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)
                places = np.arange(1, dim + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                node[rows] = mix(mix(v.view(np.uint64) ^ places).sum(axis=1, dtype=np.uint64)).view(np.int64)
                for r, k, u in zip(rows, key, v):
                    keys[r], units[r] = k.tobytes(), u.tobytes()
            empty = np.array([u is None for u in units], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(node, mask=empty), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
                names=["id", "node", "keys", "unit"],
            )

    return run


def _linked(cosine: float):
    """Per member of one pair of chunks: rows newly linked with it, and its component's smallest member here."""

    def run(table: pa.Table) -> pa.Table:
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        chunk, bucket = table.column("chunk").to_numpy(), table.column("table")[0].as_py()
        units = [np.frombuffer(x.as_buffer()) for x in table.column("unit")]
        keys = np.stack([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("keys")])
        dims = np.array([len(u) for u in units])
        near = np.zeros((len(node), len(node)), dtype=bool)
        for dim in np.unique(dims):
            own = np.flatnonzero(dims == dim)
            v = np.stack([units[i] for i in own])
            near[np.ix_(own, own)] = v @ v.T >= cosine
        np.fill_diagonal(near, False)
        if table.column("first")[0] != table.column("second")[0]:  # pairs within a chunk have a group of their own
            near &= chunk[:, None] != chunk[None, :]
        a, b = np.nonzero(near)
        fresh = np.ones(len(a), dtype=bool)
        for t in range(bucket):
            fresh &= keys[a, t] != keys[b, t]
        count = np.bincount(a[fresh], weights=copies[b[fresh]], minlength=len(node)).astype(np.int64)
        root = node.copy()
        while len(a):
            least = root.copy()
            np.minimum.at(least, a, root[b])
            if (least == root).all():
                break
            root = least
        some = near.any(axis=1)
        return pa.table({"node": node[some], "links": count[some], "root": root[some]})

    return run


def embedding_duplicates(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept``.

    Two rows are linked when the cosine of their vectors, in double precision,
    is at least ``cosine``.  A vector that is null, empty, zero or holds a null
    or non-finite component is linked with nothing, and vectors of different
    lengths are not linked.  Equal vectors under several ids are linked.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[id_column].dataType.simpleString()
    bits, tables = table_sizes(vectors.count(), cosine)
    hashed = stored(
        vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).mapInArrow(
            _hashed(bits, tables), f"id {kind}, node long, keys binary, unit binary"
        ),
        "vectors",
    )
    classes = stored(
        hashed.where("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("unit").alias("unit")),
        "vectors",
    )
    table = F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")
    places = classes.select("node", "keys", table).select(
        "node", "table", F.concat(F.col("table").cast("string"), F.lit(":"), F.hex(F.substring("keys", F.col("table") * 4 + 1, F.lit(4)))).alias("bucket")
    )
    found = stored(
        pair_blocks(places, "bucket", "node", size=2 * BUCKET)
        .join(classes.select("node", "copies", "keys", "unit"), "node")
        .groupBy("bucket", "first", "second")
        .applyInArrow(_linked(cosine), "node long, links long, root long"),
        "links",
    )
    roots = components(found, "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.select("node", "id", "copies")
        .join(counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    of_node = named.join(least, "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.coalesce("component_id", "id")
    return (
        hashed.select("id", "node")
        .join(of_node, "node", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            own.alias("component_id"),
            F.coalesce(F.col("id") == own, F.lit(False)).alias("kept"),
        )
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``, whatever their labels."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
