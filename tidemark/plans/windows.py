"""Windowed jobs over readings: tumbling, sliding and session windows, watermarks and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import windows
from tidemark.session import configure
from tidemark.sources.tables import readings


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that take part in windows: timestamp and temperature present."""
    configure(spark)
    rows = readings(spark, folder)
    return rows.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())


def _event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The event-time columns of the readings that take part in windows."""
    return _timed(spark, folder).select("seq", "id", "timestamp", "temperature")


_NANMIN = "CASE WHEN bool_or((temperature::VARCHAR ILIKE '%nan')) THEN 'NaN'::DOUBLE ELSE min(temperature) END"
_TIMED = """(SELECT seq, id, "timestamp", temperature, clock FROM readings
             WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)"""


def windowed_min_last(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    """Per sensor and event-time tumbling window: lowest temperature and last-arrival timestamp."""
    return windows.tumbling_window(_timed(spark, folder), size=size)


WINDOWED_MIN_LAST_SQL = f"""
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       {_NANMIN} AS min_temperature, arg_max("timestamp", seq) AS last_timestamp
FROM (SELECT *, "timestamp" - ("timestamp" % 15) AS ws FROM {_TIMED})
GROUP BY id, ws
"""


def processing_time_window_min_last(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    """Per sensor and processing-time (``clock``) window: lowest temperature and last-arrival timestamp."""
    return windows.processing_time_window(_timed(spark, folder), size=size)


PROCESSING_TIME_WINDOW_MIN_LAST_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       {_NANMIN} AS min_temperature, arg_max("timestamp", seq) AS last_timestamp
FROM (SELECT *, epoch_us(clock) // 15000000 * 15000000 AS ws FROM {_TIMED})
GROUP BY id, ws
"""


def window_first_time_last_value(spark: SparkSession, folder: str, size: int = 15) -> DataFrame:
    """Per sensor and processing-time window: lowest event timestamp and last-arrival temperature."""
    return windows.processing_time_window(_timed(spark, folder), size=size, aggs=windows.first_time_last_value())


WINDOW_FIRST_TIME_LAST_VALUE_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       min("timestamp") AS min_timestamp, arg_max(temperature, seq) AS last_temperature
FROM (SELECT *, epoch_us(clock) // 15000000 * 15000000 AS ws FROM {_TIMED})
GROUP BY id, ws
"""


def sliding_window_min_last(spark: SparkSession, folder: str, size: int = 15, slide: int = 3) -> DataFrame:
    """Per sensor, processing-time windows of ``size`` seconds every ``slide`` seconds."""
    return windows.processing_time_window(_timed(spark, folder), size=size, slide=slide)


SLIDING_WINDOW_MIN_LAST_SQL = f"""
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       {_NANMIN} AS min_temperature, arg_max("timestamp", seq) AS last_timestamp
FROM (SELECT *, epoch_us(clock) // 3000000 * 3000000 - k * 3000000 AS ws
      FROM {_TIMED}, (VALUES (0), (1), (2), (3), (4)) s(k))
GROUP BY id, ws
"""


def session_window_min_last(spark: SparkSession, folder: str, gap: int = 10) -> DataFrame:
    """Per sensor, event-time sessions closed by ``gap`` seconds without readings."""
    return windows.session_window(_event_rows(spark, folder), gap=gap)


SESSION_WINDOW_MIN_LAST_SQL = f"""
WITH g AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) <= 10
                          THEN 0 ELSE 1 END AS brk FROM {_TIMED}),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp((min("timestamp")) * 1000000) AS session_start, make_timestamp((max("timestamp") + 10) * 1000000) AS session_end,
       count(*) AS rows, {_NANMIN} AS min_temperature, arg_max("timestamp", seq) AS last_timestamp
FROM s GROUP BY id, sid
"""


def late_row_classification(spark: SparkSession, folder: str, delay: int = 3, size: int = 15, lateness: int = 60) -> DataFrame:
    """Every reading with the watermark at its arrival and its status: on time, late or dropped."""
    classified = windows.classify_lateness(_event_rows(spark, folder), size=size, delay=delay, lateness=lateness)
    return classified.select(
        "seq", "id", "timestamp", "watermark", F.timestamp_seconds("_ws").alias("window_start"), "status"
    )


_CLASSIFIED = f"""
WITH w AS (SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark,
                  "timestamp" - ("timestamp" % 15) AS ws
           FROM {_TIMED}),
c AS (SELECT *, CASE WHEN watermark IS NULL OR watermark < ws + 15 THEN 'on_time'
                     WHEN watermark < ws + 75 THEN 'late' ELSE 'dropped' END AS status FROM w)
"""
LATE_ROW_CLASSIFICATION_SQL = _CLASSIFIED + """
SELECT seq, id, "timestamp", watermark, make_timestamp((ws) * 1000000) AS window_start, status FROM c
"""


def windowed_min_with_lateness(spark: SparkSession, folder: str, delay: int = 3, size: int = 15, lateness: int = 60) -> DataFrame:
    """Event-time windows with a watermark delay and allowed lateness: one row per firing."""
    classified = windows.classify_lateness(_event_rows(spark, folder), size=size, delay=delay, lateness=lateness)
    return windows.lateness_firings(classified, size=size)


WINDOWED_MIN_WITH_LATENESS_SQL = _CLASSIFIED + """,
f AS (SELECT *, count(*) FILTER (WHERE status = 'late') OVER run AS firing,
             CASE WHEN bool_or((temperature::VARCHAR ILIKE '%nan')) OVER run THEN 'NaN'::DOUBLE ELSE min(temperature) OVER run END AS mt,
             lead(status) OVER (PARTITION BY id, ws ORDER BY seq) AS nxt
      FROM c WHERE status <> 'dropped'
      WINDOW run AS (PARTITION BY id, ws ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, make_timestamp((ws) * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end, firing::INTEGER AS firing,
       mt AS min_temperature, "timestamp" AS last_timestamp
FROM f WHERE status = 'late' OR nxt IS NULL OR nxt <> 'on_time'
"""


def late_readings(spark: SparkSession, folder: str, delay: int = 3, size: int = 15, lateness: int = 60) -> DataFrame:
    """The readings too late even for the allowed lateness of their window (side output)."""
    classified = windows.classify_lateness(_event_rows(spark, folder), size=size, delay=delay, lateness=lateness)
    return windows.late_rows(classified).select(
        "seq", "id", "timestamp", "temperature", F.timestamp_seconds("_ws").alias("window_start")
    )


LATE_READINGS_SQL = _CLASSIFIED + """
SELECT seq, id, "timestamp", temperature, make_timestamp((ws) * 1000000) AS window_start FROM c WHERE status = 'dropped'
"""

# The final state of each window: min/last over its on-time and accepted late readings.
WINDOWED_MIN_LAST_ACCEPTED_SQL = _CLASSIFIED + f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       {_NANMIN} AS min_temperature, arg_max("timestamp", seq) AS last_timestamp
FROM c WHERE status <> 'dropped' GROUP BY id, ws
"""


def sensor_ingest_health(spark: SparkSession, folder: str, delay: int = 3, size: int = 15, lateness: int = 60) -> DataFrame:
    """Per sensor and event-time window: how many readings arrived on time, late or too late.

    Uses the same per-reading watermark as the windowed jobs, so it shows
    which sensors and periods feed the late-data paths.
    """
    classified = windows.classify_lateness(_event_rows(spark, folder), size=size, delay=delay, lateness=lateness)
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("on_time", "late", "dropped")]
    grouped = classified.groupBy("id", "_ws").agg(*counts)
    return grouped.select("id", F.timestamp_seconds("_ws").alias("window_start"), "on_time", "late", "dropped")


SENSOR_INGEST_HEALTH_SQL = _CLASSIFIED + """
SELECT id, make_timestamp(ws * 1000000) AS window_start,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM c GROUP BY id, ws
"""


def resample_readings(spark: SparkSession, folder: str, step: int = 15, longest: int = 60) -> DataFrame:
    """Every sensor's temperature on a regular time grid, short gaps filled with the last known one."""
    return windows.resample(_event_rows(spark, folder), step=step, longest=longest)


RESAMPLE_READINGS_SQL = f"""
SELECT id, make_timestamp(g * 1000000) AS grid_time, arg_max(temperature, struct_pack(t := "timestamp", s := seq)) AS temperature,
       g - max("timestamp") AS age
FROM (SELECT *, unnest(range((("timestamp" + 14) // 15) * 15, "timestamp" + 60, 15)) AS g FROM {_TIMED})
GROUP BY id, g
"""
