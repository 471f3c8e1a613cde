"""Jobs over the raw telemetry topic (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, transforms, windows
from tidemark.session import configure, work_dir
from tidemark.sinks import stores
from tidemark.sinks.files import store_apart
from tidemark.sources.files import read_lines
from tidemark.sources.messages import check_messages, parse_messages, quarantine_messages
from tidemark.sources.tables import distinct_readings, read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "sensor_messages")


def _accepted(messages: DataFrame, path: str, keep: tuple[str, ...] = ("partition", "offset"),
              invalid: Column | None = None) -> DataFrame:
    """Readings of the messages that parse; the others are stored below ``path`` in the same pass, with their reason.

    ``invalid`` (optional) is a further reason, null for good readings, over the parsed fields.
    """
    checked = check_messages(messages).select(
        *keep, "value", F.col("_id").alias("id"), F.col("_timestamp").alias("timestamp"),
        F.col("_temperature").alias("temperature"), F.col("_reason").alias("reason"))
    if invalid is not None:
        checked = checked.withColumn("reason", F.coalesce("reason", invalid))
    checked = checked.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    readings, _ = store_apart(checked, "reason", path)
    return readings.drop("value", "reason")


def parse_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed CSV message as a typed reading ``(partition, offset, id, timestamp, temperature)``.

    The rest is kept in a quarantine in the work folder, with the first rule each message breaks.
    """
    return _accepted(_messages(spark, folder), work_dir(spark, "parsed_messages"))


def rolling_min_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Each sensor's lowest temperature so far, for every reading in a folder of text files, in line order.

    Lines that are no readings are kept in a quarantine in the work folder.
    """
    configure(spark)
    parsed = _accepted(read_lines(spark, path), work_dir(spark, "parsed_lines"), keep=("seq",))
    return aggregates.rolling_min_latest(parsed).select("id", "timestamp", "min_temperature")


_FIELDS = """
WITH m AS (SELECT "partition", "offset", ts AS append_ts, value, string_split(rtrim(value, ','), ',') AS f FROM sensor_messages),
c AS (SELECT *,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ev,
        CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR trim(f[3]) IN ('NaN', 'Infinity', '-Infinity')
             THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS temp
      FROM m),
r AS (SELECT *, CASE WHEN value IS NULL OR value = '' THEN 'empty'
                     WHEN len(f) < 3 THEN 'fields'
                     WHEN ev IS NULL THEN 'timestamp'
                     WHEN temp IS NULL THEN 'temperature' END AS reason
      FROM c)
"""
PARSE_SENSOR_MESSAGES_SQL = _FIELDS + """
SELECT "partition", "offset", f[1] AS id, ev AS "timestamp", temp AS temperature FROM r WHERE reason IS NULL
"""


def quarantine_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the parser rejects, with the first rule it breaks."""
    return quarantine_messages(_messages(spark, folder))


QUARANTINE_SENSOR_MESSAGES_SQL = _FIELDS + """
SELECT "partition", "offset", value, reason FROM r WHERE reason IS NOT NULL
"""


def union_readings_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings and readings parsed from the topic as one stream, duplicates kept."""
    cols = ["id", "timestamp", "temperature"]
    typed = distinct_readings(spark, folder, *cols).select(F.lit("readings").alias("source"), *cols)
    parsed = parse_messages(_messages(spark, folder)).select(F.lit("messages").alias("source"), *cols)
    return transforms.union_all(typed, parsed)


UNION_READINGS_MESSAGES_SQL = """
SELECT 'readings' AS source, id, "timestamp", temperature
FROM (SELECT seq, id, "timestamp", temperature FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
UNION ALL
SELECT 'messages' AS source, id, "timestamp", temperature FROM (""" + PARSE_SENSOR_MESSAGES_SQL + ")"


def topic_average_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Parse topic messages, average per sensor and upsert the valid averages into the table."""
    path = work_dir(spark, "topic_average")
    parsed = _accepted(_messages(spark, folder), f"{path}/_messages").select(
        F.struct("partition", "offset").alias("seq"), "id", "temperature")
    averages = aggregates.group_avg(parsed, order="seq").persist()
    try:
        accepted, rejected = stores.validate_for_table(averages)
        rejected.write.mode("errorifexists").parquet(f"{path}/_rejected")
        initial = read_table(spark, folder, "temp_store")
        return stores.upsert_table(spark, accepted, f"{path}/table", initial=initial, version=1)
    finally:
        averages.unpersist()


TOPIC_AVERAGE_UPSERT_SQL = """
WITH p AS (""" + PARSE_SENSOR_MESSAGES_SQL + """),
a AS (SELECT id, CASE WHEN bool_or(temperature::VARCHAR ILIKE '%nan') THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS temp
      FROM p GROUP BY id),
ok AS (SELECT id, temp FROM a
       WHERE length(id) <= 20 AND NOT (temp::VARCHAR ILIKE '%nan') AND NOT (temp::VARCHAR ILIKE '%inf%'))
SELECT id, temp FROM ok
UNION ALL
SELECT id, temp FROM temp_store WHERE id NOT IN (SELECT id FROM ok)
"""


def topic_window_min_lateness(
    spark: SparkSession,
    folder: str,
    delay: int = 3,
    size: int = 15,
    lateness: int = 60,
    earliest: str = "2000-01-01 00:00:00",
    max_ahead_seconds: int = 86400,
) -> DataFrame:
    """The windowing job from raw text: parse, set aside implausible times, fire windows with lateness.

    Arrival order is (append time, partition, offset).  Messages with an
    event time before ``earliest`` or more than ``max_ahead_seconds`` after
    their append time are set aside; dropped readings are a side output.
    """
    path = work_dir(spark, "topic_windows")
    lo = F.unix_timestamp(F.to_timestamp(F.lit(earliest)))
    plausible = (F.col("timestamp") >= lo) & (F.col("timestamp") <= F.unix_seconds("ts") + F.lit(max_ahead_seconds))
    rows = _accepted(_messages(spark, folder), f"{path}/messages", keep=("partition", "offset", "ts"),
                     invalid=F.when(~plausible, "event_time"))
    # A sortable arrival position: append time in microseconds, then partition and offset.
    rows = rows.withColumn("seq", F.struct(F.unix_micros("ts").alias("t"), "partition", "offset"))
    rows = rows.withColumn("_t", F.unix_micros("ts"))
    classified = windows.classify_lateness(rows, order="seq", size=size, delay=delay, lateness=lateness,
                                           chunk_by="_t")
    late = F.when(F.col("status") == "dropped", "late")
    classified, _ = store_apart(classified.withColumn("reason", late), "reason", f"{path}/readings")
    return windows.lateness_firings(classified, size=size)


TOPIC_WINDOW_MIN_LATENESS_SQL = _FIELDS + """,
p AS (SELECT "partition", "offset", append_ts AS ts, f[1] AS id, ev AS "timestamp", temp AS temperature FROM r WHERE reason IS NULL),
v AS (SELECT * FROM p WHERE "timestamp" >= 946684800 AND "timestamp" <= epoch(ts) + 86400),
w AS (SELECT *, max("timestamp") OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark,
             "timestamp" - ("timestamp" % 15) AS ws FROM v),
cls AS (SELECT *, CASE WHEN watermark IS NULL OR watermark < ws + 15 THEN 'on_time'
                     WHEN watermark < ws + 75 THEN 'late' ELSE 'dropped' END AS status FROM w),
f2 AS (SELECT *, count(*) FILTER (WHERE status = 'late') OVER run AS firing,
              CASE WHEN bool_or(temperature::VARCHAR ILIKE '%nan') OVER run THEN 'NaN'::DOUBLE ELSE min(temperature) OVER run END AS mt,
              lead(status) OVER (PARTITION BY id, ws ORDER BY ts, "partition", "offset") AS nxt
       FROM cls WHERE status <> 'dropped'
       WINDOW run AS (PARTITION BY id, ws ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       firing::INTEGER AS firing, mt AS min_temperature, "timestamp" AS last_timestamp
FROM f2 WHERE status = 'late' OR nxt IS NULL OR nxt <> 'on_time'
"""
