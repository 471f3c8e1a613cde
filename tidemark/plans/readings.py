"""Jobs over the ``readings`` table: filters, routing, aggregates, state and UDFs.

Conventions shared by every job here: rows repeated with the same ``seq``
are exact copies and count once; a redelivery under a new ``seq`` is a
reading of its own; ids are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import scaled_hash
from tidemark.functions.time import with_event_time, with_processing_time
from tidemark.operators import aggregates, ranking, state, transforms, udf
from tidemark.session import configure, work_dir
from tidemark.sinks import files, stores, topics
from tidemark.sources.tables import distinct_readings, read_table, readings


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return readings(spark, folder)


# ------------------------------------------------------------ rolling and grouped


def rolling_min_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its timestamp and the sensor's lowest temperature so far."""
    return aggregates.rolling_min_latest(_readings(spark, folder))


ROLLING_MIN_PER_SENSOR_SQL = """
WITH r AS (SELECT seq, id, "timestamp", temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, id, "timestamp",
       CASE WHEN bool_or((temperature::VARCHAR ILIKE '%nan')) OVER w THEN 'NaN'::DOUBLE ELSE min(temperature) OVER w END AS min_temperature
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_min_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the earlier-or-current reading of the sensor with the lowest temperature."""
    return aggregates.rolling_min_by(_readings(spark, folder))


ROLLING_MIN_RECORD_SQL = """
WITH r AS (SELECT seq, id, "timestamp", temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT seq, id,
             min(struct_pack(n := (temperature::VARCHAR ILIKE '%nan'), t := temperature, s := seq, ts := "timestamp")) OVER (
               PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
      FROM r)
SELECT seq, id, best.s AS min_seq, best.ts AS min_timestamp, best.t AS min_temperature FROM m
"""


def average_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Average temperature per sensor over all its readings."""
    return aggregates.group_avg(_readings(spark, folder))


AVERAGE_PER_SENSOR_SQL = """
SELECT id, CASE WHEN bool_or((temperature::VARCHAR ILIKE '%nan')) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS temp
FROM (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
GROUP BY id
"""


def average_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor average as a retract stream of ``(seq, is_add, id, temp)``."""
    return aggregates.retract_aggregate(_readings(spark, folder))


AVERAGE_RETRACT_STREAM_SQL = """
WITH r AS (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
s AS (
  SELECT seq, id,
         bool_or((temperature::VARCHAR ILIKE '%nan')) OVER w AS has_nan,
         sum(coalesce(TRY_CAST(temperature AS DECIMAL(38,6)), 0)) OVER w AS s,
         count(*) OVER w AS n
  FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
a AS (
  SELECT seq, id, has_nan, s, n,
         CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE s::DOUBLE / n END AS temp,
         lag(has_nan) OVER p AS p_nan, lag(s) OVER p AS p_s, lag(n) OVER p AS p_n,
         lag(CASE WHEN has_nan THEN 'NaN'::DOUBLE ELSE s::DOUBLE / n END) OVER p AS p_temp
  FROM s WINDOW p AS (PARTITION BY id ORDER BY seq)),
c AS (
  SELECT *, p_n IS NULL AS first_row,
         CASE WHEN p_n IS NULL THEN true
              WHEN has_nan AND p_nan THEN false
              WHEN has_nan <> p_nan THEN true
              ELSE s * p_n <> p_s * n END AS changed
  FROM a)
SELECT seq, false AS is_add, id, p_temp AS temp FROM c WHERE NOT first_row AND changed
UNION ALL
SELECT seq, true AS is_add, id, temp FROM c WHERE changed
"""


def average_aggregate_function(spark: SparkSession, folder: str, name: str = "avg_temp") -> DataFrame:
    """A user aggregate (sum and count) registered as ``name`` and called from SQL.

    Partial accumulators are built per sensor and chunk of arrival order,
    then merged per sensor, so a hot sensor is accumulated in parallel.
    """
    rows = distinct_readings(spark, folder, "id", "temperature", where=F.col("temperature").isNotNull())
    configure(spark)
    udf.average_function().register(spark, name)
    udf.chunked(rows, "seq").createOrReplaceTempView("readings_for_average")
    return spark.sql(
        f"""SELECT id, {name}(acc) AS avg_temp
            FROM (SELECT id, {name}_partial(temperature) AS acc FROM readings_for_average GROUP BY id, _chunk)
            GROUP BY id"""
    )


AVERAGE_AGGREGATE_FUNCTION_SQL = AVERAGE_PER_SENSOR_SQL.replace("AS temp", "AS avg_temp")


def average_document_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one document per sensor (its average) into an index keyed by sensor id.

    The index commits a version per run id, so replaying a run changes nothing.
    """
    docs = stores.documents(aggregates.group_avg(_readings(spark, folder), name="temperature"))
    return stores.upsert_documents(spark, docs, work_dir(spark, "document_index"), version=1)


AVERAGE_DOCUMENT_UPSERT_SQL = """
SELECT id AS doc_id, id, temp AS temperature FROM (""" + AVERAGE_PER_SENSOR_SQL + ")"


def average_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert validated per-sensor averages into the ``(id varchar(20), temp double)`` table.

    Rows the table cannot hold (long id, non-finite average) go to a
    quarantine folder with their reason.  The table starts as ``temp_store``.
    """
    # One row per sensor: kept in memory while the quarantine and the upsert read it.
    averages = aggregates.group_avg(_readings(spark, folder)).persist()
    accepted, rejected = stores.validate_for_table(averages)
    path = work_dir(spark, "average_table")
    rejected.write.mode("errorifexists").parquet(f"{path}/_quarantine")
    initial = read_table(spark, folder, "temp_store")
    table = stores.upsert_table(spark, accepted, f"{path}/table", initial=initial, version=1)
    averages.unpersist()
    return table


AVERAGE_TABLE_UPSERT_SQL = """
WITH a AS (""" + AVERAGE_PER_SENSOR_SQL + """),
ok AS (SELECT id, temp FROM a
       WHERE length(id) <= 20 AND NOT (temp::VARCHAR ILIKE '%nan') AND NOT (temp::VARCHAR ILIKE '%inf%'))
SELECT id, temp FROM ok
UNION ALL
SELECT id, temp FROM temp_store WHERE id NOT IN (SELECT id FROM ok)
"""


def latest_temperature_hash(spark: SparkSession, folder: str, name: str = "sensor_temp") -> DataFrame:
    """Hash ``name``: per sensor id, the temperature text of its last reading."""
    contents = stores.last_write_per_field(_readings(spark, folder), name)
    return stores.write_hash(spark, contents, work_dir(spark, "hash"))


LATEST_TEMPERATURE_HASH_SQL = """
SELECT 'sensor_temp' AS name, id AS field,
       arg_max(CASE WHEN (temperature::VARCHAR ILIKE '%nan') THEN 'NaN' ELSE temperature::VARCHAR END, seq) AS value
FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


# ------------------------------------------------------------ top two


def top2_distinct_temps(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest distinct temperatures per sensor, padded with the lowest double."""
    return ranking.top_distinct(_readings(spark, folder))


TOP2_DISTINCT_TEMPS_SQL = """
WITH r AS (SELECT DISTINCT id, temperature FROM readings WHERE temperature IS NOT NULL AND NOT (temperature::VARCHAR ILIKE '%nan')),
ids AS (SELECT DISTINCT id FROM readings WHERE temperature IS NOT NULL),
v AS (SELECT id, temperature AS t, dense_rank() OVER (PARTITION BY id ORDER BY temperature DESC) AS rk FROM r),
ranks AS (SELECT id, rk FROM ids, (VALUES (1), (2)) x(rk))
SELECT ranks.id, coalesce(v.t, -1.7976931348623157e308) AS temp, ranks.rk::INTEGER AS rank
FROM ranks LEFT JOIN v ON ranks.id = v.id AND ranks.rk = v.rk
"""


def top2_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """How each sensor's top two distinct temperatures change, as retractions and additions."""
    return ranking.retract_top2(_readings(spark, folder))


def table_aggregate_top2(spark: SparkSession, folder: str) -> DataFrame:
    """A user table aggregate with two slots per sensor, emitting two ranked rows."""
    rows = distinct_readings(spark, folder, "id", "temperature")
    configure(spark)
    return udf.table_aggregate(rows, "id", "temperature", udf.top2_table_aggregate())


TABLE_AGGREGATE_TOP2_SQL = TOP2_DISTINCT_TEMPS_SQL


# ------------------------------------------------------------ filters and routing


def select_sensor_readings(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Readings of one sensor as ``(seq, id, temperature)``, by SQL over a registered table.

    :func:`select_sensor_readings_expr` is the same query in expression form.
    """
    configure(spark)
    distinct_readings(spark, folder, "id", "temperature").createOrReplaceTempView("sensor_readings")
    # The copies are removed by a distinct over every column, so Catalyst pushes
    # the id filter below it, down to the Parquet scan.
    return spark.sql("SELECT seq, id, temperature FROM sensor_readings WHERE id = :sensor", args={"sensor": sensor})


def select_sensor_readings_expr(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The same selection in expression form; the id filter reaches the Parquet scan."""
    rows = distinct_readings(spark, folder, "id", "temperature", where=F.col("id") == F.lit(sensor))
    return rows.select("seq", "id", "temperature")


SELECT_SENSOR_READINGS_SQL = "SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1' QUALIFY row_number() OVER (PARTITION BY seq) = 1"


def filter_to_csv_files(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Write one sensor's ``(id, temperature)`` rows as headerless CSV files; read them back."""
    rows = select_sensor_readings_expr(spark, folder, sensor).select("id", "temperature")
    path = work_dir(spark, "csv_sink") + "/out"
    files.csv_sink(rows, path)
    return files.read_csv_folder(spark, path, "id STRING, temperature DOUBLE")


FILTER_TO_CSV_FILES_SQL = "SELECT id, temperature FROM (" + SELECT_SENSOR_READINGS_SQL + ")"


def _published(spark: SparkSession, messages: DataFrame, job: str, topic: str) -> DataFrame:
    path = work_dir(spark, job)
    topics.publish_to_folder(messages, path, topic)
    return spark.read.parquet(path).where(F.col("topic") == topic).drop("topic")


def readings_to_topic_text(spark: SparkSession, folder: str, topic: str = "sensor") -> DataFrame:
    """Publish every reading as ``SensorReading(id,timestamp,temperature)`` without a key."""
    rows = distinct_readings(spark, folder, "id", "timestamp", "temperature",
                             where=F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    return _published(spark, topics.reading_messages(rows), "topic_text", topic).select("seq", "msg_key", "value")


READINGS_TO_TOPIC_TEXT_SQL = """
SELECT seq, NULL::VARCHAR AS msg_key,
       'SensorReading(' || id || ',' || "timestamp"::VARCHAR || ',' ||
       CASE WHEN (temperature::VARCHAR ILIKE '%nan') THEN 'NaN' ELSE temperature::VARCHAR END || ')' AS value
FROM (SELECT seq, id, "timestamp", temperature FROM readings
      WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def readings_to_topic_csv(spark: SparkSession, folder: str, sensor: str = "sensor_1", topic: str = "sensor_csv") -> DataFrame:
    """Publish one sensor's ``(id, temperature)`` rows as CSV messages."""
    rows = select_sensor_readings_expr(spark, folder, sensor)
    return _published(spark, topics.csv_messages(rows), "topic_csv", topic).select("seq", "value")


READINGS_TO_TOPIC_CSV_SQL = """
SELECT seq, id || ',' || CASE WHEN temperature IS NULL THEN '' WHEN (temperature::VARCHAR ILIKE '%nan') THEN 'NaN'
                              ELSE temperature::VARCHAR END AS value
FROM (SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1' QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def prefix_filter_readings(spark: SparkSession, folder: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (so ``sensor_10`` passes for ``sensor_1``)."""
    configure(spark)
    return distinct_readings(spark, folder, "id", "timestamp", "temperature", where=F.startswith(F.col("id"), F.lit(prefix)))


PREFIX_FILTER_READINGS_SQL = """
SELECT seq, id, "timestamp", temperature FROM readings WHERE starts_with(id, 'sensor_1') QUALIFY row_number() OVER (PARTITION BY seq) = 1
"""


def label_readings(spark: SparkSession, folder: str, suffix: str = " temperature") -> DataFrame:
    """Each reading mapped to its id followed by ``suffix``."""
    rows = distinct_readings(spark, folder, "id")
    configure(spark)
    return transforms.label_readings(rows, "id", suffix).select("seq", "label")


LABEL_READINGS_SQL = "SELECT seq, id || ' temperature' AS label FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1"


def _with_temperature(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    configure(spark)
    return distinct_readings(spark, folder, "id", *cols, "temperature", where=F.col("temperature").isNotNull())


def high_low_split_select(spark: SparkSession, folder: str, tags: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Tag readings high (above 30) or low, and keep the requested tags."""
    rows = _with_temperature(spark, folder)
    return transforms.split_select(rows, tags).select("seq", "id", "temperature", "tag")


_TAG = "CASE WHEN temperature > 30.0 AND NOT (temperature::VARCHAR ILIKE '%nan') THEN 'high' ELSE 'low' END"
HIGH_LOW_SPLIT_SELECT_SQL = f"""
SELECT seq, id, temperature, {_TAG} AS tag
FROM (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def route_high_low_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Route readings to a main (high) and a side (low) sink, reading the input once."""
    rows = _with_temperature(spark, folder, "timestamp")
    path = work_dir(spark, "side_output")
    routed = transforms.route(rows)
    routed.write.partitionBy("output").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select("output", "seq", "id", "timestamp", "temperature")


ROUTE_HIGH_LOW_SIDE_OUTPUT_SQL = f"""
SELECT {_TAG} AS output, seq, id, "timestamp", temperature
FROM (SELECT seq, id, "timestamp", temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def connect_warning_status(spark: SparkSession, folder: str) -> DataFrame:
    """High readings become warnings with their temperature; low ones become healthy."""
    rows = _with_temperature(spark, folder)
    return transforms.connect_map(rows).select("seq", "id", "temperature", "status")


CONNECT_WARNING_STATUS_SQL = """
SELECT seq, id,
       CASE WHEN temperature > 30.0 AND NOT (temperature::VARCHAR ILIKE '%nan') THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 AND NOT (temperature::VARCHAR ILIKE '%nan') THEN 'warning' ELSE 'healthy' END AS status
FROM (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


# ------------------------------------------------------------ strings and time


def lateral_split_ids(spark: SparkSession, folder: str, separator: str = "_") -> DataFrame:
    """Each reading joined with the pieces of its id split on ``separator``."""
    rows = distinct_readings(spark, folder, "id")
    configure(spark)
    return transforms.lateral_split(rows, "id", separator)


LATERAL_SPLIT_IDS_SQL = """
WITH r AS (SELECT seq, id FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT seq, id,
             CASE WHEN id = '' THEN [''] WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(id, '_'), '_') END AS pieces FROM r),
u AS (SELECT seq, id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS pos FROM p)
SELECT seq, id, pos::INTEGER AS pos, word,
       (length(word) + length(regexp_replace(word, '[\\x{0000}-\\x{FFFF}]', '', 'g')))::INTEGER AS length
FROM u
"""


def table_function_split(spark: SparkSession, folder: str, name: str = "split_words") -> DataFrame:
    """The id split by a registered user table function, called laterally from SQL."""
    configure(spark)
    udf.table_function(spark, name, udf.SplitWords, "pos int, word string, length int")
    distinct_readings(spark, folder, "id").createOrReplaceTempView("readings_for_split")
    return spark.sql(
        f"SELECT r.seq, r.id, w.pos, w.word, w.length FROM readings_for_split r, LATERAL {name}(r.id, '_') w"
    )


TABLE_FUNCTION_SPLIT_SQL = LATERAL_SPLIT_IDS_SQL


def scaled_hash_ids(spark: SparkSession, folder: str, factor: int = 23) -> DataFrame:
    """Every reading with the scaled 32-bit string hash of its id."""
    rows = distinct_readings(spark, folder, "id", "timestamp")
    configure(spark)
    return rows.select("seq", "id", "timestamp", scaled_hash(F.col("id"), factor).alias("hash"))


SCALED_HASH_IDS_SQL = """
WITH r AS (SELECT seq, id, "timestamp" FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1),
u AS (SELECT seq, id, "timestamp",
             flatten(list_transform(string_split(id, ''), lambda c:
               CASE WHEN unicode(c) > 65535
                    THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                    ELSE [unicode(c)] END)) AS units
      FROM r),
h AS (SELECT seq, id, "timestamp",
             CASE WHEN id = '' THEN 0::BIGINT
                  ELSE list_reduce(list_prepend(0::BIGINT, units::BIGINT[]), lambda h, x: (h * 31 + x) % 4294967296) END AS h
      FROM u)
SELECT seq, id, "timestamp",
       ((((h * 23 - 10000 + 2147483648) % 4294967296) + 4294967296) % 4294967296 - 2147483648)::INTEGER AS hash
FROM h
"""


def scalar_function_hash(spark: SparkSession, folder: str, name: str = "hash_code", factor: int = 23) -> DataFrame:
    """The scaled hash as a registered user scalar function, called from SQL."""
    configure(spark)
    udf.scalar_function(spark, name, udf.ScaledHash(factor), "int")
    distinct_readings(spark, folder, "id", "timestamp").createOrReplaceTempView("readings_for_hash")
    return spark.sql(f"SELECT seq, id, timestamp, {name}(id) AS hash FROM readings_for_hash")


SCALAR_FUNCTION_HASH_SQL = SCALED_HASH_IDS_SQL


def event_time_column(spark: SparkSession, folder: str, unit: str = "s") -> DataFrame:
    """Readings with ``ts``, the event-time instant of their epoch timestamp."""
    rows = distinct_readings(spark, folder, "id", "timestamp", "temperature")
    configure(spark)
    return with_event_time(rows, "timestamp", unit, "ts")


EVENT_TIME_COLUMN_SQL = """
SELECT seq, id, "timestamp", temperature, make_timestamp(("timestamp") * 1000000) AS ts
FROM (SELECT seq, id, "timestamp", temperature FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def processing_time_column(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``pt``, the wall-clock time at which the query runs."""
    rows = distinct_readings(spark, folder, "id", "temperature", "timestamp")
    configure(spark)
    return with_processing_time(rows, "pt")


# ------------------------------------------------------------ keyed state


def jump_alerts(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a sensor differing by more than ``threshold``."""
    return state.jump_alerts(_readings(spark, folder), threshold=threshold)


JUMP_ALERTS_SQL = """
WITH r AS (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous, temperature AS current FROM r)
SELECT seq, id, previous, current FROM p
WHERE previous IS NOT NULL AND NOT (previous::VARCHAR ILIKE '%nan') AND NOT (current::VARCHAR ILIKE '%nan') AND abs(current - previous) > 10.0
"""


def jump_alerts_seeded(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts where a sensor's first reading is compared with 0.0."""
    return state.jump_alerts(_readings(spark, folder), threshold=threshold, initial=0.0)


JUMP_ALERTS_SEEDED_SQL = """
WITH r AS (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT seq, id, lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq) AS previous, temperature AS current FROM r)
SELECT seq, id, previous, current FROM p
WHERE NOT (previous::VARCHAR ILIKE '%nan') AND NOT (current::VARCHAR ILIKE '%nan') AND abs(current - previous) > 10.0
"""


def rising_temperature_alerts(spark: SparkSession, folder: str, interval_seconds: int = 10) -> DataFrame:
    """Timer alerts for temperatures that rose and did not fall for ``interval_seconds`` of clock time."""
    return state.rising_alerts(_readings(spark, folder), interval_seconds=interval_seconds)


def previous_value_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the value the sensor's state held before it (0.0 when empty) and the one it stores."""
    return state.value_state(_readings(spark, folder))


PREVIOUS_VALUE_STATE_SQL = """
SELECT seq, id, lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq) AS previous, temperature AS current
FROM (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def bounded_history_list(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per reading: the sensor's last ``n`` temperatures up to it, oldest first."""
    return state.bounded_history(_readings(spark, folder), n=n)


BOUNDED_HISTORY_LIST_SQL = """
SELECT seq, id, list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
FROM (SELECT seq, id, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1)
"""


def latest_per_channel_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and channel: the temperature and seq of the latest reading on it."""
    rows = _readings(spark, folder)
    return state.latest_per_subkey(rows).select("id", "channel", "temperature", "seq")


LATEST_PER_CHANNEL_MAP_SQL = """
SELECT id, channel, arg_max(temperature, seq) AS temperature, max(seq) AS seq
FROM readings WHERE temperature IS NOT NULL AND channel IS NOT NULL GROUP BY id, channel
"""


def reducing_state_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: timestamp of its last reading and its lowest temperature."""
    return state.reducing_fold(_readings(spark, folder))


REDUCING_STATE_FOLD_SQL = """
SELECT id, arg_max_null("timestamp", seq) AS last_timestamp,
       CASE WHEN bool_or((temperature::VARCHAR ILIKE '%nan')) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS min_temperature
FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


def user_reducer_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: its current record, field by field the latest known value, folded by a user reducer."""
    rows = _readings(spark, folder).select("id", "seq", "timestamp", "temperature", "channel", "clock")
    return udf.reduce_records(rows, "id", "seq", udf.latest_known)


USER_REDUCER_LATEST_RECORD_SQL = """
SELECT id, max(seq) AS seq, arg_max("timestamp", seq) AS "timestamp", arg_max(temperature, seq) AS temperature,
       arg_max(channel, seq) AS channel, timezone('UTC', arg_max(clock, seq)) AS clock
FROM readings GROUP BY id
"""


def compare_with_channel(spark: SparkSession, folder: str, channel: str = "ambient") -> DataFrame:
    """Per reading: the difference from its sensor's latest temperature on ``channel``."""
    return state.compare_with_subkey(_readings(spark, folder), channel)


COMPARE_WITH_CHANNEL_SQL = """
WITH r AS (SELECT seq, id, channel, temperature FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
h AS (SELECT *, last_value(CASE WHEN channel = 'ambient' THEN seq END IGNORE NULLS) OVER (
        PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held FROM r)
SELECT h.seq, h.id, h.channel, h.temperature, held IS NOT NULL AS found, o.temperature AS other, h.temperature - o.temperature AS difference
FROM h LEFT JOIN r o ON o.seq = held
"""


def activity_history_list(spark: SparkSession, folder: str, n: int = 5, silence: int = 10) -> DataFrame:
    """Per sensor and second: its last ``n`` temperatures since it was last silent for more than ``silence`` seconds."""
    return state.activity_history(_readings(spark, folder), n=n, silence=silence)


ACTIVITY_HISTORY_LIST_SQL = """
WITH r AS (SELECT seq, id, temperature, epoch_us(date_trunc('second', clock)) // 1000000 AS s
           FROM readings WHERE temperature IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1),
u AS (SELECT id, s, list(temperature ORDER BY seq) AS v FROM r GROUP BY id, s),
b AS (SELECT *, coalesce(s - lag(s) OVER (PARTITION BY id ORDER BY s) > 10, true) AS restarted FROM u),
g AS (SELECT *, sum(restarted::INT) OVER (PARTITION BY id ORDER BY s) AS spell FROM b)
SELECT id, make_timestamp(s * 1000000) AS second, restarted,
       flatten(list(v) OVER (PARTITION BY id, spell ORDER BY s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))[-5:] AS history
FROM g
"""


def keyed_process_user_logic(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """User logic run over each sensor's readings in order: seeded jump alerts as an example."""
    rows = distinct_readings(spark, folder, "id", "temperature", where=F.col("temperature").isNotNull())
    configure(spark)
    return udf.keyed_process(
        rows, "id", "seq", udf.SeededJumps(threshold), "seq bigint, id string, previous double, current double"
    )


KEYED_PROCESS_USER_LOGIC_SQL = JUMP_ALERTS_SEEDED_SQL
