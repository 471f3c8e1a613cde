"""Time windows, watermarks and late data.

Windows are ``[start, start + size)`` aligned to the epoch.  "Min/last" is the
lowest value (NaN if any is NaN) and the time of the last row to arrive,
i.e. the row with the largest ``order``, not the greatest time.

Late data follows a watermark taken per row: the highest event time among
all rows with a smaller ``order``, minus the delay.  A row whose window end
is above its watermark is on time; one whose end is at most the watermark
but within ``lateness`` of it is late and re-fires its window; any later row
is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_aware_min
from tidemark.operators.ordered import DEFAULT_ROWS_PER_CHUNK, ROWS_PER_TASK, OrderedScan


def _seconds(interval: int | str) -> int:
    if isinstance(interval, int):
        return interval
    amount, unit = interval.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * factor


def min_last(value: str = "temperature", time: str = "timestamp", order: str = "seq") -> list[Column]:
    """Lowest value (NaN-aware) and the time of the last arrival."""
    return [
        nan_aware_min(F.col(value)).alias(f"min_{value}"),
        F.max_by(F.col(time), F.col(order)).alias(f"last_{time}"),
    ]


def first_time_last_value(value: str = "temperature", time: str = "timestamp", order: str = "seq") -> list[Column]:
    """Lowest time and the value of the last arrival."""
    return [
        F.min(F.col(time)).alias(f"min_{time}"),
        F.max_by(F.col(value), F.col(order)).alias(f"last_{value}"),
    ]


def _windowed(df: DataFrame, key: str, ts: Column, size: int, slide: int | None, aggs: list[Column]) -> DataFrame:
    size_s = f"{size} seconds"
    win = F.window(ts, size_s) if slide is None else F.window(ts, size_s, f"{slide} seconds")
    grouped = df.groupBy(key, win.alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (key, "_w")]
    return grouped.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest)


def tumbling_window(
    df: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    size: int | str = 15,
    aggs: list[Column] | None = None,
) -> DataFrame:
    """Event-time tumbling windows per key over epoch-second ``time``.

    Every row counts however late; aggregation is partial before the shuffle,
    and exact copies cannot change min/last, so none are removed.
    """
    rows = df.where(F.col(time).isNotNull())
    return _windowed(rows, key, F.timestamp_seconds(F.col(time)), _seconds(size), None, aggs or min_last(time=time))


def processing_time_window(
    df: DataFrame,
    key: str = "id",
    clock: str = "clock",
    size: int | str = 15,
    slide: int | str | None = None,
    aggs: list[Column] | None = None,
) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) windows on an arrival-time column."""
    rows = df.where(F.col(clock).isNotNull())
    return _windowed(rows, key, F.col(clock), _seconds(size), None if slide is None else _seconds(slide), aggs or min_last())


def session_window(
    df: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    gap: int | str = 10,
    aggs: list[Column] | None = None,
    order: str = "seq",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Event-time sessions per key closed by ``gap`` seconds without rows.

    Rows exactly one gap apart share a session; ``session_end`` is the last
    time plus the gap.  A key's rows are taken in time order (ties by
    ``order``) through the chunked ordered scan: a row opens a session when
    it is more than ``gap`` after the previous row, the session id is the
    running count of openings, and the sessions are then aggregated with a
    partial group-by, so a busy key is spread over many tasks.
    """
    g = _seconds(gap)
    rows = df.where(F.col(time).isNotNull()).withColumn("_when", F.struct(F.col(time).alias("t"), F.col(order).alias("o")))
    scan = OrderedScan(rows, [key], "_when", rows_per_chunk, chunk_by=time)
    w = scan.window()
    frame = scan.carry(
        scan.rows,
        [F.max(time).alias("_slast")],
        lambda earlier, by_chunk: [F.max("_slast").over(earlier).alias("_clast")],
    )
    first_in_chunk = F.row_number().over(w) == 1
    prev = F.when(first_in_chunk, F.col("_clast")).otherwise(F.lag(time).over(w))
    frame = frame.select("*", (prev.isNull() | (F.col(time) - prev > F.lit(g))).alias("_opens"))
    frame = scan.carry(
        frame,
        [F.count(F.when(F.col("_opens"), 1)).alias("_sopen")],
        lambda earlier, _: [F.sum("_sopen").over(earlier).alias("_copen")],
    )
    session = F.coalesce(F.col("_copen"), F.lit(0)) + F.count(F.when(F.col("_opens"), 1)).over(scan.running())
    frame = frame.withColumn("_session", session)
    grouped = frame.groupBy(key, "_session").agg(
        F.min(time).alias("_start"), F.max(time).alias("_end"), F.count(F.lit(1)).alias("rows"),
        *(aggs or min_last(time=time, order=order)),
    )
    rest = [c for c in grouped.columns if c not in (key, "_session", "_start", "_end")]
    return grouped.select(
        key,
        F.timestamp_seconds("_start").alias("session_start"),
        F.timestamp_seconds(F.col("_end") + F.lit(g)).alias("session_end"),
        *rest,
    )


def resample(
    df: DataFrame, key: str = "id", value: str = "temperature", time: str = "timestamp", order: str = "seq",
    step: int = 15, longest: int = 60,
) -> DataFrame:
    """Each key's value at every multiple of ``step`` seconds: that of its latest row, if less than ``longest`` seconds old.

    ``age`` tells how old it is.  Only the latest row before each grid time is
    carried on, to the few grid times it can reach, so everything aggregates
    before it is shuffled and no key's rows meet in one task.
    """
    t, rows = F.col(time), df.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    latest = F.max_by(F.struct(F.col(value).alias("v"), t.alias("t")), F.struct(t, F.col(order))).alias("_last")
    first = rows.groupBy(key, (t + F.pmod(-t, F.lit(step))).alias("_grid")).agg(latest)
    reached = F.sequence(F.col("_grid"), F.greatest(F.col("_last.t") + longest - 1, F.col("_grid")), F.lit(step).cast("long"))
    carried = first.where(F.col("_grid") - F.col("_last.t") < longest).select(key, "_last", F.explode(reached).alias("_grid"))
    grid = carried.groupBy(key, "_grid").agg(F.max_by("_last", "_last.t").alias("_last"))
    return grid.select(key, F.timestamp_seconds("_grid").alias("grid_time"), F.col("_last.v").alias(value),
                       (F.col("_grid") - F.col("_last.t")).alias("age"))


def watermark(
    df: DataFrame,
    time: str = "timestamp",
    order: str = "seq",
    delay: int | str = 3,
    name: str = "watermark",
    rows_per_chunk: int | None = ROWS_PER_TASK,
    prior_max: Column | None = None,
    chunk_by: str | None = None,
) -> DataFrame:
    """Add ``name``: the highest ``time`` over all rows with a smaller ``order``, minus ``delay``.

    A prefix maximum over all keys: rows are cut into ``order`` ranges, each
    range takes a running maximum, and a small table of range maxima gives
    every range the maximum of the ranges before it.  Exact copies (equal
    ``order``) are removed.  ``prior_max`` adds a known earlier maximum, such
    as the state of a stream.
    """
    scan = OrderedScan(df, [], order, rows_per_chunk, chunk_by=chunk_by)  # a whole chunk goes to one task
    before = scan.window().rowsBetween(Window.unboundedPreceding, -1)
    frame = scan.rows.select("*", F.max(time).over(before).alias("_wm_local"))
    frame = scan.carry(
        frame,
        [F.max(time).alias("_smax")],
        lambda earlier, _: [F.max("_smax").over(earlier).alias("_cmax")],
    )
    highest = F.greatest(F.col("_cmax"), F.col("_wm_local"))
    if prior_max is not None:
        highest = F.greatest(highest, prior_max)
    out = frame.withColumn(name, highest - F.lit(_seconds(delay)))
    return out.drop("_chunk", "_wm_local", "_cmax")


def classify_lateness(
    df: DataFrame,
    time: str = "timestamp",
    order: str = "seq",
    size: int | str = 15,
    delay: int | str = 3,
    lateness: int | str = 60,
    rows_per_chunk: int | None = ROWS_PER_TASK,
    prior_max: Column | None = None,
    chunk_by: str | None = None,
) -> DataFrame:
    """Add ``watermark``, ``window_start`` (epoch seconds, ``_ws``) and ``status``.

    ``status`` is ``on_time``, ``late`` or ``dropped``.
    """
    s = _seconds(size)
    marked = watermark(df, time, order, delay, "watermark", rows_per_chunk, prior_max, chunk_by)
    start = F.col(time) - F.pmod(F.col(time), F.lit(s))
    return marked.select("*", start.alias("_ws"), lateness_status(F.col(time), F.col("watermark"), s, _seconds(lateness)).alias("status"))


def lateness_status(time: Column, mark: Column, size: int, lateness: int) -> Column:
    """``on_time``, ``late`` or ``dropped`` for a row at ``time`` (epoch seconds) that meets the watermark ``mark``."""
    end = time - F.pmod(time, F.lit(size)) + F.lit(size)
    return F.when(mark.isNull() | (mark < end), "on_time").when(mark < end + F.lit(lateness), "late").otherwise("dropped")


def lateness_firings(
    classified: DataFrame,
    key: str = "id",
    value: str = "temperature",
    time: str = "timestamp",
    order: str = "seq",
    size: int | str = 15,
) -> DataFrame:
    """One row per firing of each (key, window) from classified rows.

    Firing 0 covers the window's on-time rows; the n-th accepted late row (in
    ``order``) re-fires it as firing n with all rows so far.  A window's
    on-time rows all arrive before its late ones (the watermark only grows),
    so a running aggregate in ``order`` gives every firing.  Partitions are
    (key, window), which bounds them by the window size.
    """
    s = _seconds(size)
    rows = classified.where(F.col("status") != "dropped")
    w = Window.partitionBy(key, "_ws").orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    late = F.col("status") == "late"
    frame = rows.select(
        key, "_ws", order, time, "status",
        F.when(F.max(F.isnan(v)).over(run), F.lit(float("nan"))).otherwise(F.min(v).over(run)).alias(f"min_{value}"),
        F.count(F.when(late, 1)).over(run).cast("int").alias("firing"),
        F.lead("status").over(w).alias("_next"),
    )
    fires = late | F.col("_next").isNull() | (F.col("_next") != "on_time")
    return frame.where(fires).select(
        key,
        F.timestamp_seconds(F.col("_ws")).alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(s)).alias("window_end"),
        "firing",
        f"min_{value}",
        F.col(time).alias(f"last_{time}"),
    )


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows too late even for the allowed lateness (the side output)."""
    return classified.where(F.col("status") == "dropped")
