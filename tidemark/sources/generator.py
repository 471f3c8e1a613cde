"""Synthetic sensor series: seeded random walks generated on the cluster."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan


def _uniform(seed: int, salt: int, *cols: Column) -> Column:
    """A uniform value in (0, 1) from a hash of the columns, repeatable for a seed."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def random_walk(
    spark: SparkSession,
    n_keys: int = 10,
    n_ticks: int = 100,
    seed: int = 0,
    start_epoch: int = 0,
    prefix: str = "sensor_",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Readings ``(seq, id, timestamp, temperature)`` of ``n_keys`` random walks.

    Key ``<prefix>k`` starts uniform in [0, 50) and takes one standard normal
    step (Box-Muller) before each one-second tick.  Every value comes from a
    hash of (seed, key, tick), so the table is the same however it is
    partitioned, and the walk is a running sum per key computed with the
    chunked ordered scan.
    """
    ticks = spark.range(n_keys * n_ticks).select(
        F.col("id").alias("seq"),
        (F.col("id") % n_keys + 1).alias("_k"),
        (F.col("id") / n_keys).cast("bigint").alias("_t"),
    )
    u1, u2 = _uniform(seed, 1, F.col("_k"), F.col("_t")), _uniform(seed, 2, F.col("_k"), F.col("_t"))
    step = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    start = F.when(F.col("_t") == 0, _uniform(seed, 3, F.col("_k")) * 50.0).otherwise(F.lit(0.0))
    rows = ticks.select("seq", F.concat(F.lit(prefix), F.col("_k").cast("string")).alias("id"), "_t",
                        (start + step).alias("_d"))
    scan = OrderedScan(rows, ["id"], "seq", rows_per_chunk)
    frame = scan.rows.select(*scan.part, "seq", "_t", "_d", F.sum("_d").over(scan.running()).alias("_run"))
    frame = scan.carry(frame, [F.sum("_d").alias("_s")], lambda earlier, _: [F.sum("_s").over(earlier).alias("_c")])
    return frame.select(
        "seq", "id", (F.col("_t") + F.lit(start_epoch)).alias("timestamp"),
        F.round(F.col("_run") + F.coalesce(F.col("_c"), F.lit(0.0)), 6).alias("temperature"),
    )
