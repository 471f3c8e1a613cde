"""Top distinct values per key, as a table and as a retract stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan

# The lowest double: what an empty rank slot holds.
PAD = -1.7976931348623157e308


def _ranked(value):
    """The value if it can rank: NaN compares false and never ranks."""
    return F.when(~F.isnan(value), value)


def top_distinct(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    n: int = 2,
    pad: bool = True,
    name: str = "temp",
    rank: str = "rank",
) -> DataFrame:
    """The ``n`` highest distinct values per key as ``(key, name, rank)``.

    Every key with a non-null value gets ranks 1..n; with ``pad`` a missing
    rank holds the lowest double, otherwise it is left out.  A ``dense_rank``
    limit is planned as a partial top-k before the shuffle, so a hot key
    sends at most its top rows.
    """
    v = _ranked(F.col(value))
    # Distinct (key, value) pairs first: repeats of a popular value collapse
    # map-side and the shuffle spreads a hot key by value.  A key whose values
    # are all NaN keeps one null pair, so it still gets its padded ranks.
    pairs = df.where(F.col(value).isNotNull()).select(key, v.alias("_v")).distinct()
    w = Window.partitionBy(key).orderBy(F.col("_v").desc_nulls_last())
    top = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    per_key = top.groupBy(key).agg(F.sort_array(F.collect_list("_v"), asc=False).alias("_top"))
    values = F.slice(F.col("_top"), 1, n)
    if pad:
        values = F.concat(values, F.array_repeat(F.lit(PAD), F.lit(n) - F.size(values)))
    out = per_key.select(key, F.posexplode(values).alias("_pos", name))
    return out.select(key, F.col(name), (F.col("_pos") + 1).cast("int").alias(rank))


def retract_top2(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    name: str = "temp",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """How each key's two highest distinct values change, as a retract stream.

    Output ``(order, is_add, key, rank, name)``.  The first row of a key adds
    both ranks (a missing one holds the pad); later rows retract and re-add
    only the ranks whose value changed.

    With ``p`` the maximum of the earlier rows, the second value is the
    running maximum of ``least(v, p)`` over rows where ``v != p``; the same
    rule combines chunk summaries into the carry of later chunks.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, _ranked(F.col(value)).alias("_u"))
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    w = scan.window()
    run = scan.running()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    u = F.col("_u")
    frame = scan.rows.select(*scan.part, order, "_u", F.max(u).over(before).alias("_p_local"))
    # Per-chunk summary: local first and second, built with the same rule.
    local_cand = F.when(u != F.col("_p_local"), F.least(u, F.col("_p_local")))
    frame = frame.select("*", local_cand.alias("_cand_local"))

    def combine(earlier, by_chunk):
        return [
            F.count(F.lit(1)).over(earlier).alias("_c_rows"),
            F.max("_sf").over(earlier).alias("_c_first"),
            F.max(F.greatest("_ss", F.when(F.col("_sf") != F.col("_sp"), F.least("_sf", "_sp")))).over(earlier).alias("_c_second"),
        ]

    summaries_prep = [F.max(u).alias("_sf"), F.max("_cand_local").alias("_ss")]
    frame = _carry_with_prefix(scan, frame, summaries_prep, combine)
    p = F.greatest(F.col("_c_first"), F.col("_p_local"))
    cand = F.when(u != p, F.least(u, p))
    frame = frame.select(
        *scan.part, order, "_c_rows", "_c_first", "_c_second",
        F.greatest(F.col("_c_first"), F.max(u).over(run)).alias("_first"),
        cand.alias("_cand"),
    )
    frame = frame.select(
        *scan.part, order, "_c_rows", "_c_first", "_c_second", "_first",
        F.greatest(F.col("_c_second"), F.max("_cand").over(run)).alias("_second"),
    )
    now = F.struct(F.coalesce("_first", F.lit(PAD)).alias("r1"), F.coalesce("_second", F.lit(PAD)).alias("r2"))
    carried = F.when(
        F.coalesce(F.col("_c_rows"), F.lit(0)) > 0,
        F.struct(F.coalesce("_c_first", F.lit(PAD)).alias("r1"), F.coalesce("_c_second", F.lit(PAD)).alias("r2")),
    )
    prev = F.when(F.row_number().over(w) == 1, carried).otherwise(F.lag(now).over(w))
    frame = frame.select(key, order, now.alias("_now"), prev.alias("_prev"))
    events = []
    for r, field in ((1, "r1"), (2, "r2")):
        changed = F.col("_prev").isNull() | (F.col(f"_prev.{field}") != F.col(f"_now.{field}"))
        events.append(F.struct(F.lit(False).alias("is_add"), F.lit(r).alias("rank"), F.col(f"_prev.{field}").alias(name),
                               (F.col("_prev").isNotNull() & changed).alias("_emit")))
        events.append(F.struct(F.lit(True).alias("is_add"), F.lit(r).alias("rank"), F.col(f"_now.{field}").alias(name),
                               changed.alias("_emit")))
    out = frame.select(order, key, F.inline(F.filter(F.array(*events), lambda e: e["_emit"])))
    return out.select(order, "is_add", key, "rank", name)


def _carry_with_prefix(scan: OrderedScan, frame: DataFrame, summary, combine) -> DataFrame:
    """Carry for top-2: the summaries first get ``_sp``, the maximum of earlier chunks."""
    if not scan.chunked:
        return frame.select(
            "*",
            F.lit(None).cast("long").alias("_c_rows"),
            F.lit(None).cast("double").alias("_c_first"),
            F.lit(None).cast("double").alias("_c_second"),
        )
    summaries = frame.groupBy(*scan.part).agg(*summary)
    by_chunk = Window.partitionBy(*scan.keys).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select("*", F.max("_sf").over(earlier).alias("_sp"))
    carry = summaries.select(*scan.part, *combine(earlier, by_chunk))
    return frame.join(carry, on=scan.part, how="left")
