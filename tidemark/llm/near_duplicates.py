"""Near-duplicate texts by MinHash: one-permutation signatures, banded buckets, star-shaped candidates.

1. Each text becomes the set of its word shingles.  Texts with equal sets form
   one class, so copies cost one row however many there are.
2. A class has one signature and one bucket key for each band of it.  In every
   bucket one member, drawn by hash, is the centre, and each other member is
   compared with it only: a bucket of n members gives n - 1 candidates.
3. Candidates are confirmed on their full sets, and components are built.
4. A star can miss a link between two members that its centre resembles less.
   Only members of different components can still matter, so buckets that hold
   several components compare those members directly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import join_few, search_blocks
from tidemark.llm.components import components
from tidemark.llm.minhash import band_keys, shingle_sets, signatures
from tidemark.llm.words import SPACED, batch_words, mix, slices
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each set: the sum of its scrambled members, scrambled with its size."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)])
    size = np.diff(bounds).astype(np.uint64)
    return mix((total[bounds[1:]] - total[bounds[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + size).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    for batch in batches:
        for part in slices(batch, "text"):
            words, _, _ = batch_words(part.column("text"), SPACED)
            yield part, *shingle_sets(words.hashes, words.bounds, size)


def _profiles(size: int):
    def run(batches):
        for part, values, bounds in _sets(batches, size):
            count = np.diff(bounds)
            full = count > 0
            kept = np.concatenate([[0], np.cumsum(count[full])])
            keys = band_keys(signatures(values, kept))
            place = np.concatenate([[0], np.cumsum(full * keys.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(count, pa.int64()),
                    pa.array(_digests(values, bounds), pa.int64(), mask=~full),
                    pa.ListArray.from_arrays(pa.array(place), pa.array(keys.ravel())),
                ],
                names=["id", "n_shingles", "node", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches):
        for _, values, bounds in _sets(batches, size):
            ends = bounds * 8
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_digests(values, bounds), pa.int64()),
                    pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]
                    ).cast(pa.binary()),
                ],
                names=["node", "members"],
            )

    return run


def _similar(one: np.ndarray, values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Which of several sets have the asked similarity with ``one``."""
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    hits = np.concatenate([[0], np.cumsum(one[at] == values)])
    shared = hits[bounds[1:]] - hits[bounds[:-1]]
    return 100 * shared >= percent * (len(one) + np.diff(bounds) - shared)


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("members_a"), batch.column("members_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                keep.append(bool(_similar(a, b, np.array([0, len(b)]), percent)[0]))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _across(percent: int):
    """Links of the members that ask with members of other components, within one pair of chunks."""

    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        root = table.column("root").to_numpy()
        asks = table.column("minor").to_numpy(zero_copy_only=False)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("members")]
        asked = np.flatnonzero(~asks)
        bounds = np.concatenate([[0], np.cumsum([len(sets[i]) for i in asked])]).astype(np.int64)
        values, out = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in asked)]), []
        for i in np.flatnonzero(asks) if len(asked) else ():
            near = asked[_similar(sets[i], values, bounds, percent) & (root[asked] != root[i])]
            # One link to each component met is enough to join them.
            for j in np.unique(root[near], return_index=True)[1]:
                out.append((node[i], node[near[j]]))
        a, b = np.array(out, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest id it is linked with, over any steps) and ``kept``.

    Two texts are linked when their sets of distinct ``shingle``-word shingles
    share at least ``percent`` hundredths of their union.  Words are runs of
    characters other than ASCII white space, A-Z lower-cased.  A text with
    fewer words is one shingle; a null text or one without words is linked with
    nothing and kept.  A link at the very threshold is found with a
    probability above 0.99999.  Repeated rows each give a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    profiles = stored(
        texts.mapInArrow(_profiles(shingle), f"id {kind}, n_shingles long, node long, bands array<long>"), "profiles"
    )
    classes = profiles.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    places = classes.select("node", F.explode("bands").alias("bucket"))
    centres = (
        places.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min_by("node", F.xxhash64("node", "bucket")).alias("centre"))
        .where("size > 1")
    )
    shared = stored(places.join(centres, "bucket"), "buckets")

    wanted = classes.select("node", "id").join(shared.select("node").distinct(), "node", "left_semi").select(F.col("id").alias("rep")).distinct()
    sets = stored(
        texts.join(wanted, F.col("id").eqNullSafe(F.col("rep")), "left_semi")
        .mapInArrow(_full_sets(shingle), "node long, members binary")
        .dropDuplicates(["node"]),
        "sets",
    )
    pairs = (
        shared.where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    links = stored(
        pairs.join(sets.toDF("a", "members_a"), "a")
        .join(sets.toDF("b", "members_b"), "b")
        .mapInArrow(_confirmed(percent), "a long, b long"),
        "links",
    )
    roots = components(links, "a", "b")

    placed = (
        shared.where("size > 2")
        .select("bucket", "node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    largest = (
        placed.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("root", "count").alias("major"), F.count("*").alias("roots"))
        .where("roots > 1")
        .drop("roots")
    )
    open_places = join_few(placed, largest, "bucket").withColumn("minor", F.col("root") != F.col("major")).drop("major")
    more = stored(
        search_blocks(open_places, "bucket", "node", "minor")
        .join(sets, "node")
        .select("bucket", "first", "second", "node", "root", "minor", "members")
        .groupBy("bucket", "first", "second")
        .applyInArrow(_across(percent), "a long, b long"),
        "links",
    )
    if not more.isEmpty():
        roots = components(links.unionByName(more), "a", "b")

    named = classes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    of_node = named.join(least, "root").select("node", "component_id")
    return (
        profiles.drop("bands")
        .join(of_node, "node", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how: int) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; repeated rows count once."""
    kept = near_duplicates(docs, id_column, text_column, **how).where("kept").select(F.col(id_column).alias("kept_id")).distinct()
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates([id_column, text_column])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among ``documents`` by two-word shingles, to keep one text of each group."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=2)
