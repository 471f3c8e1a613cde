"""Running and grouped aggregates per key, and their retract streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import AVERAGE_PARTS, average_part_aggs, average_value, exact_average
from tidemark.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan

NAN = float("nan")


def rolling_min_latest(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    time: str = "timestamp",
    order: str = "seq",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """For every reading: its own time and the lowest value of its key so far.

    Rows with a null value are left out; a NaN makes the minimum NaN from
    then on.  Output: ``order, key, time, min_<value>``.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, time, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    v = F.col(value)
    run = scan.running()
    frame = scan.rows.select(
        *scan.part, order, time, value,
        F.min(F.when(~F.isnan(v), v)).over(run).alias("_min"),
        F.max(F.isnan(v)).over(run).alias("_nan"),
    )
    frame = scan.carry(
        frame,
        [F.min(F.when(~F.isnan(v), v)).alias("_smin"), F.max(F.isnan(v)).alias("_snan")],
        lambda earlier, _: [F.min("_smin").over(earlier).alias("_cmin"), F.max("_snan").over(earlier).alias("_cnan")],
    )
    nan_seen = F.col("_nan") | F.coalesce(F.col("_cnan"), F.lit(False))
    return frame.select(
        order, key, time,
        F.when(nan_seen, F.lit(NAN)).otherwise(F.least("_min", "_cmin")).alias(f"min_{value}"),
    )


def rolling_min_by(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    time: str = "timestamp",
    order: str = "seq",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """For every reading: the whole earlier-or-current reading with the lowest value.

    NaN orders above every number; ties keep the earliest reading.  Output:
    ``order, key, min_<order>, min_<time>, min_<value>``.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, time, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    rec = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), F.col(time).alias("t"))
    frame = scan.rows.select(*scan.part, order, value, time, F.min(rec).over(scan.running()).alias("_best"))
    frame = scan.carry(
        frame,
        [F.min(rec).alias("_sbest")],
        lambda earlier, _: [F.min("_sbest").over(earlier).alias("_cbest")],
    )
    best = F.least("_best", "_cbest")
    return frame.select(
        order, key,
        best["o"].alias(f"min_{order}"), best["t"].alias(f"min_{time}"), best["v"].alias(f"min_{value}"),
    )


def group_avg(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq", name: str = "temp") -> DataFrame:
    """Average of the non-null values per key, repeated rows (same ``order``) once.

    The exact-copy removal shuffles on (key, order), which spreads a hot key;
    the average then aggregates partially before the small shuffle on key.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, order, value).distinct()
    return rows.groupBy(key).agg(exact_average(F.col(value)).alias(name))


_PARTS = AVERAGE_PARTS


def retract_aggregate(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    name: str = "temp",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The running per-key average as a retract stream ``(order, is_add, key, name)``.

    A key's first row adds its average; each later row retracts the previous
    average and adds the new one, unless the two are exactly equal.  Rows of
    one ``order`` value list the retraction first.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, F.col(value).alias("_x"))
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    x = F.col("_x")
    run = scan.running()
    running = [agg.over(run).alias(c) for agg, c in zip(average_part_aggs(x), _PARTS)]
    frame = scan.rows.select(*scan.part, order, "_x", *running)
    frame = scan.carry(
        frame,
        [agg.alias(c) for agg, c in zip(average_part_aggs(x), _PARTS)],
        lambda earlier, _: [F.sum(c).over(earlier).alias(f"_c{c}") for c in _PARTS],
    )
    totals = [F.col(c) + F.coalesce(F.col(f"_c{c}"), F.lit(0)) for c in _PARTS]
    carried = [F.col(f"_c{c}") for c in _PARTS]
    q, avg = average_value(*totals)
    cq, cavg = average_value(*carried)
    frame = frame.select(*scan.part, order, q.alias("_q"), avg.alias("_avg"), cq.alias("_cq"), cavg.alias("_cavg"),
                         F.col("_c_n").isNotNull().alias("_has_carry"))
    w = scan.window()
    prev = F.when(
        F.row_number().over(w) == 1,
        F.when(F.col("_has_carry"), F.struct(F.col("_cq").alias("q"), F.col("_cavg").alias("a"))),
    ).otherwise(F.lag(F.struct(F.col("_q").alias("q"), F.col("_avg").alias("a"))).over(w))
    frame = frame.select(key, order, "_q", "_avg", prev.alias("_prev"))
    changed = ~F.struct(F.col("_q").alias("q"), F.col("_avg").alias("a")).eqNullSafe(F.col("_prev"))
    events = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("_prev")["a"].alias(name),
                 (F.col("_prev").isNotNull() & changed).alias("_emit")),
        F.struct(F.lit(True).alias("is_add"), F.col("_avg").alias(name),
                 (F.col("_prev").isNull() | changed).alias("_emit")),
    )
    out = frame.select(order, key, F.inline(F.filter(events, lambda e: e["_emit"])))
    return out.select(order, "is_add", key, name)


def fold_retractions(stream: DataFrame, keys: list[str], order: str = "seq", flag: str = "is_add") -> DataFrame:
    """Final table of a retract stream: per key, the last row by (order, flag) if it adds."""
    payload = [c for c in stream.columns if c not in (*keys, order, flag)]
    last = F.max_by(F.struct(F.col(flag).alias("_add"), *payload), F.struct(F.col(order), F.col(flag)))
    folded = stream.groupBy(*keys).agg(last.alias("_last"))
    return folded.where(F.col("_last._add")).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])
