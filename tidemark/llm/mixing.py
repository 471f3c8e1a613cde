"""Copies of each document that bring every source to its share of the words, by entropy balancing.

A document's rate is the number of copies it gets on average.  Of all rates
between 0 and ``MOST`` that give a source its target number of words, those with
the largest entropy change the fewest documents.  They are exponentially tilted
by length: ``rate / (MOST - rate) = exp(multiplier * words)``.  The multiplier
minimises a convex dual, solved by Newton steps.  The dual falls apart by
source, and a source's documents enter it only through their counts by length,
so all sources are solved at once, each from a short table of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import join_few
from tidemark.llm.ranks import numbered
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table

WEIGHTS = (3, 1, 2)
PERCENT = 150  # of all words that the mix takes
MOST = 2  # copies of a document
TOGETHER = 1000  # documents of one source and length whose copies one task deals out


def word_count(text: Column) -> Column:
    """Longest runs of anything but ASCII white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^ \t\n\x0B\f\r]+", "x"), " \t\n\x0b\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def rates(words: np.ndarray, documents: np.ndarray, target: float) -> np.ndarray:
    """Rates of documents by their length, whose words add up to ``target``.

    Newton steps on the dual, kept within the bounds that earlier steps have proven.
    """
    total = float((words * documents).sum())
    if target <= 0 or total <= 0 or target >= MOST * total * (1 - 1e-12):
        return np.full(len(words), float(MOST) if target > 0 else 0.0)
    length = words * (documents.sum() / total)  # in units of the mean, to keep the multiplier near 1
    multiplier, low, high = 0.0, -np.inf, np.inf
    for _ in range(200):
        rate = MOST / (1 + np.exp(-np.clip(multiplier * length, -700, 700)))
        gap = float((documents * words * rate).sum()) - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, multiplier) if gap > 0 else (multiplier, high)
        slope = float((documents * words * length * rate * (1 - rate / MOST)).sum())
        step = multiplier - gap / slope if slope > 0 else np.inf
        if not low < step < high:  # bisect, or double where one side is still open
            step = (low + high) / 2 if np.isfinite(low) and np.isfinite(high) else 2 * multiplier + (1 if gap < 0 else -1)
        multiplier = step
    return rate


def _copies(table: pa.Table) -> pa.Table:
    """Whole copies for the documents of one source, by length and chunk, the longest first.

    What rounding adds or leaves out is made up for by shorter documents.
    """
    table = table.sort_by([("size", "descending"), ("chunk", "ascending")])
    words, documents = (table.column(c).to_numpy() for c in ("size", "documents"))
    wanted = documents * rates(words, documents, table.column("target")[0].as_py())
    # What shorter documents can still take back or add.
    below = np.append(np.cumsum((words * wanted)[::-1])[::-1][1:], 0.0)
    above = np.append(np.cumsum((words * (MOST * documents - wanted))[::-1])[::-1][1:], 0.0)
    owed, copies = 0.0, []
    for size, count, want, less, more in zip(*[x.tolist() for x in (words, documents, wanted, below, above)]):
        given = count
        if size:
            exact = want + owed / size
            given = max(round(exact), math.ceil(exact - more / size - 1e-6))
            given = min(given, math.floor(exact + less / size + 1e-6))
            given = min(MOST * count, max(0, given))
        owed += (want - given) * size
        copies.append(given)
    return table.select(["place", "size", "chunk", "documents"]).append_column("copies", pa.array(copies, pa.int64()))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, percent: int = PERCENT) -> DataFrame:
    """``sources`` (``place``, ``source_size``) with ``target``: their parts by weight of ``percent`` of all words.

    No target exceeds ``MOST`` times the source's size; what that leaves goes to
    the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight).withColumn("cap", MOST * F.col("source_size").cast("double")), "sources")
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, before = 0.0, None
    while level != before:  # words for each unit of weight; grows until no further source is full
        full = F.col("weight") * level >= F.col("cap")
        taken, left = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (wanted - (taken or 0)) / left if left else level
    return sources.withColumn("target", F.least("cap", F.col("weight") * level)).drop("weight", "cap")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, percent: int = PERCENT,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for every document.

    ``size`` counts words (null text: 0).  Sources, in the order of their code
    points with null as the last, have the ``weights`` in turn and share
    ``percent`` of all words (see :func:`source_targets`).  ``copies`` is 0, 1 or
    2, and ``taken`` the words they hold.  A source's taken words miss its target
    by little more than a short document, unless a single long one makes up much
    of the source.  Among documents of a source with
    equal length a hash of the id decides, so reruns agree.  A document without
    words gets one copy; repeated rows count as documents of their own; an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")), "sizes")
    sources = numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source", "place")
    targets = source_targets(sources, weights, percent)
    placed = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    counts = placed.groupBy("place", "size").count()
    # Many documents of one length are dealt out in chunks.
    crowded = counts.where(F.col("count") > TOGETHER).select("place", "size", F.ceil(F.col("count") / TOGETHER).alias("chunks"))
    drawn = F.xxhash64("id")
    placed = stored(
        join_few(placed, crowded, ["place", "size"], "left").withColumn("chunk", F.pmod(drawn, F.coalesce("chunks", F.lit(1)))).drop("chunks"), "placed")
    copies = (
        placed.groupBy("place", "size", "chunk").agg(F.count("*").alias("documents"), F.first("target").alias("target"))
        .groupBy("place").applyInArrow(_copies, "place long, size long, chunk long, documents long, copies long")
    )
    turn = F.row_number().over(Window.partitionBy("place", "size", "chunk").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    own = F.expr("copies div documents + if(turn <= copies % documents, 1, 0)")
    return (
        placed.withColumn("turn", turn).join(copies, ["place", "size", "chunk"])
        .withColumn("copies", own)
        .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of all ``documents`` for a mix of one and a half times their words."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
