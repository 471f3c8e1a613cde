"""Keyed-state operators over readings in arrival order.

Each is the batch form of a per-key state machine: value state becomes
``lag``, list state a bounded frame, map state a ``max_by`` per sub-key and
reducing state a grouped fold.  Chunk carries (see ``ordered``) split hot keys.
Only the rising-temperature timers run as user logic, row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_aware_min
from tidemark.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, in_parts
from tidemark.operators.udf import RisingAlerts, keyed_process


def _previous(scan: OrderedScan, frame: DataFrame, value: str) -> DataFrame:
    """Add ``_prev``: the value of the key's preceding row, across chunks."""
    frame = scan.carry(
        frame,
        [F.max_by(F.col(value), F.col(scan.order)).alias("_slast")],
        lambda earlier, by_chunk: [F.lag("_slast").over(by_chunk).alias("_clast"),
                                   F.lag(F.lit(True)).over(by_chunk).alias("_chas")],
    )
    w = scan.window()
    first_in_chunk = F.row_number().over(w) == 1
    prev = F.when(first_in_chunk, F.col("_clast")).otherwise(F.lag(value).over(w))
    has_prev = F.when(first_in_chunk, F.coalesce(F.col("_chas"), F.lit(False))).otherwise(F.lit(True))
    return frame.select("*", prev.alias("_prev"), has_prev.alias("_has_prev"))


def value_state(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    empty: float = 0.0,
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per row: ``previous``, the value the key's state held (``empty`` at first), and ``current``."""
    rows = df.where(F.col(value).isNotNull()).select(order, key, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    frame = _previous(scan, scan.rows, value)
    previous = F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.lit(empty))
    return frame.select(order, key, previous.alias("previous"), F.col(value).alias("current"))


def jump_alerts(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    threshold: float = 10.0,
    initial: float | None = None,
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """``(order, key, previous, current)`` where consecutive values differ by more than ``threshold``.

    A key's first row is compared with ``initial``, or never alerts when it
    is None.  NaN on either side never alerts.
    """
    if initial is None:
        return jump_alerts_unseeded(df, key, value, order, threshold, rows_per_chunk)
    states = value_state(df, key, value, order, initial, rows_per_chunk)
    return alerts_from_states(states, key, order, threshold)


def alerts_from_states(states: DataFrame, key: str, order: str, threshold: float) -> DataFrame:
    """Keep the rows of a ``(previous, current)`` frame that jump by more than ``threshold``."""
    prev, cur = F.col("previous"), F.col("current")
    jump = (F.abs(cur - prev) > F.lit(threshold)) & ~F.isnan(cur - prev)  # also for equal infinities
    return states.where(jump).select(order, key, "previous", "current")


def jump_alerts_unseeded(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    threshold: float = 10.0,
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Jump alerts where a key's first reading never alerts."""
    rows = df.where(F.col(value).isNotNull()).select(order, key, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    frame = _previous(scan, scan.rows, value).where(F.col("_has_prev"))
    states = frame.select(order, key, F.col("_prev").alias("previous"), F.col(value).alias("current"))
    return alerts_from_states(states, key, order, threshold)


def bounded_history(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    n: int = 5,
    name: str = "history",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per row: the values of the key's last ``n`` rows up to it, oldest first."""
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = df.where(F.col(value).isNotNull()).select(order, key, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    w = scan.window()
    recent = F.collect_list(value).over(w.rowsBetween(-(n - 1), Window.currentRow))
    frame = scan.rows.select(*scan.part, order, value, recent.alias("_recent"))
    if scan.chunked and n > 1:
        tail_rank = F.row_number().over(Window.partitionBy(*scan.part).orderBy(F.col(order).desc()))
        frame = frame.select("*", tail_rank.alias("_from_end"))
        tail = F.transform(
            F.array_sort(F.collect_list(F.when(F.col("_from_end") <= n - 1, F.struct(order, value)))),
            lambda s: s[value],
        )
        frame = scan.carry(
            frame,
            [tail.alias("_stail")],
            lambda earlier, by_chunk: [
                F.flatten(F.collect_list("_stail").over(by_chunk.rowsBetween(-(n - 1), -1))).alias("_ctail")
            ],
        )
        full = F.concat(F.coalesce(F.col("_ctail"), F.array().cast("array<double>")), F.col("_recent"))
    else:
        full = F.col("_recent")
    start = F.greatest(F.size(full) - F.lit(n) + 1, F.lit(1))
    return frame.select(order, key, F.slice(full, start, n).alias(name))


def latest_per_subkey(
    df: DataFrame, key: str = "id", subkey: str = "channel", value: str = "temperature", order: str = "seq"
) -> DataFrame:
    """Map state after all rows: per (key, sub-key), the value and order of its latest row.

    Exact copies share ``order``, so they cannot change the result and need no removal.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(subkey).isNotNull())
    return rows.groupBy(key, subkey).agg(
        F.max_by(F.col(value), F.col(order)).alias(value), F.max(order).alias(order)
    )


def compare_with_subkey(
    df: DataFrame, wanted: str, key: str = "id", subkey: str = "channel", value: str = "temperature", order: str = "seq",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Map state read while it changes: what the key's map held under ``wanted`` just before each row was put into it.

    Adds ``found``, ``other`` (null if not found) and ``difference``.  A row with a null sub-key looks up but puts nothing.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, subkey, value)
    scan = OrderedScan(rows, [key], order, rows_per_chunk)
    put = F.when(F.col(subkey) == wanted, F.struct(F.col(value).alias("v")))
    frame = scan.carry(
        scan.rows,
        [F.max_by(put, F.when(put.isNotNull(), F.col(order))).alias("_sput")],
        lambda earlier, _: [F.last("_sput", ignorenulls=True).over(earlier).alias("_cput")],
    )
    before = scan.window().rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.last(put, ignorenulls=True).over(before), F.col("_cput"))
    frame = frame.select(order, key, subkey, value, held.alias("_held"))
    return frame.select(order, key, subkey, value, F.col("_held").isNotNull().alias("found"), F.col("_held.v").alias("other"),
                        (F.col(value) - F.col("_held.v")).alias("difference"))


def activity_history(
    df: DataFrame, key: str = "id", value: str = "temperature", clock: str = "clock", order: str = "seq",
    n: int = 5, silence: int = 10, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """List state that takes in each second's rows together and starts anew after ``silence`` seconds without any.

    Per key and whole second: ``restarted``, whether its values replaced the
    list, and ``history``, the list's last ``n`` values after it, oldest first.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = df.where(F.col(value).isNotNull()).select(key, F.unix_seconds(clock).alias("_second"), order, value)
    rows = in_parts(rows, rows.count(), key, "_second").distinct()
    # No more than the last n values of a second can matter.
    newest = Window.partitionBy(key, "_second").orderBy(F.col(order).desc())
    rows = rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= n)
    values = F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda s: s[value])
    scan = OrderedScan(rows.groupBy(key, "_second").agg(values.alias("_values")), [key], "_second", rows_per_chunk)
    frame = _previous(scan, scan.rows, "_second")
    frame = frame.withColumn("restarted", ~F.col("_has_prev") | (F.col("_second") - F.col("_prev") > silence))
    begun = F.when(F.col("restarted"), F.col("_second"))
    from_end = F.row_number().over(Window.partitionBy(*scan.part).orderBy(F.col("_second").desc()))
    upload = F.struct("_second", "_values")
    frame = scan.carry(
        frame.select(*scan.part, "_second", "_values", "restarted", from_end.alias("_from_end")),
        [F.max(begun).alias("_sbegun"), F.array_sort(F.collect_list(F.when(F.col("_from_end") < n, upload))).alias("_stail")],
        lambda earlier, by_chunk: [F.max("_sbegun").over(earlier).alias("_cbegun"),
                                   F.flatten(F.collect_list("_stail").over(by_chunk.rowsBetween(-n, -1))).alias("_ctail")],
    )
    recent = F.collect_list(upload).over(scan.window().rowsBetween(1 - n, Window.currentRow))
    frame = frame.select(
        key, "_second", "restarted", F.coalesce(F.max(begun).over(scan.running()), F.col("_cbegun")).alias("_begun"),
        F.when(F.col("_ctail").isNull(), recent).otherwise(F.concat("_ctail", recent)).alias("_uploads"))
    history = F.flatten(F.transform(F.filter("_uploads", lambda u: u["_second"] >= F.col("_begun")), lambda u: u["_values"]))
    return frame.select(key, F.timestamp_seconds("_second").alias("second"), "restarted",
                        F.slice(history, F.greatest(F.size(history) - n + 1, F.lit(1)), n).alias("history"))


def reducing_fold(
    df: DataFrame, key: str = "id", value: str = "temperature", time: str = "timestamp", order: str = "seq"
) -> DataFrame:
    """Reducing state after all rows: newest time (by order) and lowest value per key."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(key).agg(
        F.max_by(F.col(time), F.col(order)).alias(f"last_{time}"),
        nan_aware_min(F.col(value)).alias(f"min_{value}"),
    )


def rising_alerts(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    clock: str = "clock",
    order: str = "seq",
    interval_seconds: int = 10,
) -> DataFrame:
    """Timer alerts for values that rose and did not fall for ``interval_seconds``.

    Per key, state holds the last value (0.0 at first) and at most one
    timer.  For each row in order a timer due at or before its clock fires
    first; then a rise sets a timer for clock + interval unless one is set, a
    fall cancels it, and an equal value or NaN does neither.  A firing clears
    the timer, and timers pending at the end of input fire at their due
    times.  Output: ``(key, fired_at, seconds)``.

    When a timer is set depends on when the one before fired, so a key's rows go
    through one task in order; it holds no more than the key's state.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, value, F.unix_micros(clock).alias(clock)).distinct()
    logic = RisingAlerts(interval_seconds * 1_000_000, value, clock)
    fired = keyed_process(rows, key, order, logic, f"{key} {dict(df.dtypes)[key]}, fired_at bigint", clock=clock)
    return fired.select(key, F.timestamp_micros("fired_at").alias("fired_at"), F.lit(interval_seconds).cast("int").alias("seconds"))
