"""Per-key processing in arrival order that stays balanced under skew.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, which breaks down when one sensor carries a third of the data.  Here a
key's rows are cut into chunks of consecutive ``seq`` ranges.  Running values
are computed inside each (key, chunk); a small table of per-chunk summaries
then gives each chunk the state left by all earlier chunks of its key (the
*carry*), and the two are combined with plain projections.  When the input
fits in one chunk the carry is empty and the plan is a single keyed window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK = "_chunk"
# Rows per (key, chunk) above which a key's rows are split across tasks.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Rows of all keys that one task is to hold at a time, to sort them and to remove copies.
ROWS_PER_TASK = 250_000


def in_parts(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of ``rows`` rows, hash partitioned by ``columns`` into parts whose size does not grow with the input.

    Without a number, Spark joins parts until there are only about as many as cores.
    """
    parts = -(-rows // ROWS_PER_TASK)
    return df.repartition(*columns) if parts <= 1 else df.repartition(parts, *columns)


def chunk_cuts(df: DataFrame, order: str, rows_per_chunk: int | None) -> list[int] | None:
    """Values of ``order`` that cut the rows into chunks of about equal size, or None for a single chunk.

    Each chunk holds near ``rows_per_chunk`` rows over all keys together, which
    also bounds any one key's share of a chunk.  The cuts are quantiles, so far-off
    values do not matter; only rows that share a value stay together.
    """
    if rows_per_chunk is None:
        return None
    count = df.agg(F.count(F.col(order))).first()[0]
    if count <= rows_per_chunk:
        return None
    parts = -(-count // rows_per_chunk)
    cuts = F.percentile_approx(order, [n / parts for n in range(1, parts)], max(1_000, 20 * parts))
    return sorted(set(df.agg(cuts).first()[0]))


def chunk_of(value: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` below ``value``, looked up by halving."""
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(cuts).bit_length()))])
    numbers = F.from_json(F.lit(json.dumps(cuts)), "array<bigint>")
    below = lambda at, step: F.when(F.get(numbers, at + step - 1) < value, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), below).cast("bigint")


class OrderedScan:
    """Rows of each key in ``order``, de-duplicated on ``order`` and chunked.

    ``rows`` holds the input with a ``_chunk`` column, hash partitioned by the
    keys and the chunk, with repeated ``order`` values (exact copies) removed
    inside those partitions, so no further shuffle is needed for windows over
    (keys, chunk).
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
        chunk_by: str | None = None,
    ):
        """``chunk_by`` names a numeric column that grows with ``order``
        (default ``order`` itself), used to cut the chunks."""
        self.keys = list(keys)
        self.order = order
        chunk_by = chunk_by or order
        self.cuts = chunk_cuts(df, chunk_by, rows_per_chunk)
        if self.cuts is None:
            # One chunk: partition by the keys alone, so the de-duplication and
            # the window below reuse that single shuffle.
            self.part = list(self.keys)
            if self.keys:
                spread = df.repartition(*[F.col(c) for c in self.keys])
            else:
                spread = df
            self.rows = spread.distinct()
        else:
            self.part = [*self.keys, CHUNK]
            rows = (len(self.cuts) + 1) * rows_per_chunk
            self.rows = in_parts(df.withColumn(CHUNK, chunk_of(F.col(chunk_by), self.cuts)), rows, *self.part).distinct()

    @property
    def chunked(self) -> bool:
        return self.cuts is not None

    def window(self) -> WindowSpec:
        if not self.part:
            return Window.orderBy(self.order)
        return Window.partitionBy(*self.part).orderBy(self.order)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carry(
        self,
        frame: DataFrame,
        summary: Sequence[Column],
        combine: Callable[[WindowSpec, WindowSpec], Sequence[Column]],
    ) -> DataFrame:
        """Join ``frame`` with the state left by the earlier chunks of each key.

        ``summary`` aggregates one chunk; ``combine(earlier, previous)`` builds
        the carry columns from the summaries, where ``earlier`` frames all
        earlier chunks of the key and ``previous`` orders them for ``lag``.
        The carry columns are null for a key's first chunk.
        """
        part = [*self.keys, CHUNK]
        source = frame if self.chunked else frame.withColumn(CHUNK, F.lit(0).cast("bigint"))
        summaries = source.groupBy(*part).agg(*summary)
        by_chunk = Window.partitionBy(*self.keys).orderBy(CHUNK) if self.keys else Window.orderBy(CHUNK)
        earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
        carry = summaries.select(*part, *combine(earlier, by_chunk))
        if not self.chunked:
            # Only the carry's schema is used: a single chunk has nothing before it.
            nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in carry.schema.fields if f.name not in part]
            return frame.select("*", *nulls)
        return frame.join(carry, on=part, how="left")
