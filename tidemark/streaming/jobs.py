"""Continuous jobs over tables arriving as files.

Every job reads its input folder as a stream, ``max_files_per_trigger`` files
a batch, keeps its checkpoint (with Spark's state store) and its output under
``work``, runs until the available input is consumed, and returns its output
read back.  Running it again with the same ``work`` resumes where it stopped.
Files may come in any order.  Jobs whose result depends on the order of rows
first sort what has arrived; a row that belongs before those of an earlier run
stops them with an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import AVERAGE_PARTS, average_part_aggs, average_value
from tidemark.operators import cdc, ranking, transforms, udf, windows
from tidemark.plans import changes as change_jobs
from tidemark.plans import messages as message_jobs
from tidemark.plans import readings as reading_jobs
from tidemark.plans import windows as window_jobs
from tidemark.session import configure, work_dir
from tidemark.sinks import stores
from tidemark.sinks.files import resumable_sink
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.messages import check_messages
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.batches import run_available
from tidemark.streaming.keyed import (
    BEFORE, ROWS_PER_BATCH, SAVED, SO_FAR, HighestTwo, StreamedAggregates, StreamedProcess, each_once, exists, in_lists, in_order, merge_in_order, outstanding,
)

READING_ALERT_SCHEMA = "seq BIGINT, id STRING, previous DOUBLE, current DOUBLE"
FILES_PER_BATCH = 100

# Reference SQL: a continuous job ends with the result of its batch definition.
RESUMABLE_READINGS_COPY_SQL = """
SELECT seq, id, "timestamp", temperature, channel, timezone('UTC', clock) AS clock FROM readings
"""
STREAM_ROUTE_HIGH_LOW_SQL = reading_jobs.ROUTE_HIGH_LOW_SIDE_OUTPUT_SQL
STREAM_SENSOR_MESSAGES_SQL = message_jobs.PARSE_SENSOR_MESSAGES_SQL
STREAM_JUMP_ALERTS_SQL = reading_jobs.JUMP_ALERTS_SEEDED_SQL
STREAM_AVERAGE_UPSERT_SQL = reading_jobs.AVERAGE_TABLE_UPSERT_SQL
STREAM_TOP2_SQL = reading_jobs.TOP2_DISTINCT_TEMPS_SQL
STREAM_WINDOWED_MIN_LAST_SQL = window_jobs.WINDOWED_MIN_LAST_ACCEPTED_SQL
STREAM_CDC_KEYED_TABLE_SQL = change_jobs.CDC_KEYED_TABLE_SQL
CDC_JSON_FEED_SQL = "SELECT seq, json FROM (" + change_jobs.CDC_CHANGE_JSON_SQL + ") WHERE json->>'db' = 'app_db'"
STREAM_CDC_ORDERS_WITH_USERS_SQL = f"""
SELECT o.*, u.id IS NOT NULL AS user_found, u.name AS user_name, u.sex AS user_sex
FROM ({change_jobs.CDC_ORDERS_TABLE_SQL}) o LEFT JOIN ({change_jobs.CDC_KEYED_TABLE_SQL}) u ON u.id = o.user_id
"""



def _prepare(spark: SparkSession, job: str, work: str | None) -> str:
    configure(spark)
    return work or work_dir(spark, job)


def _append(rows: DataFrame, work: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the stream ``rows`` to ``<work>/out`` until its input is used up; the folder's rows."""
    run_available(resumable_sink(rows, f"{work}/out", f"{work}/_checkpoint", partition_by=partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work}/out")


def _update(rows: DataFrame, work: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand each batch's new and changed rows to ``handle`` until the input is used up."""
    run_available(rows.writeStream.foreachBatch(handle).outputMode("update")
                  .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())


# ------------------------------------------------------------ copies and routing


def resumable_readings_copy(spark: SparkSession, folder: str, work: str | None = None,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Copy the readings stream into a folder; stops and restarts neither lose nor repeat rows."""
    work = _prepare(spark, "readings_copy", work)
    return _append(stream_table(spark, folder, "readings", max_files_per_trigger), work)


def stream_route_high_low(spark: SparkSession, folder: str, work: str | None = None,
                          max_files_per_trigger: int = FILES_PER_BATCH, threshold: float = 30.0) -> DataFrame:
    """Route each batch of readings to a high and a low folder in one pass."""
    work = _prepare(spark, "route_stream", work)
    cols = ["seq", "id", "timestamp", "temperature"]
    rows = stream_table(spark, folder, "readings", max_files_per_trigger).where("temperature IS NOT NULL").select(*cols)
    return _append(transforms.route(each_once(rows), threshold=threshold), work, ("output",)).select("output", *cols)


def stream_sensor_messages(spark: SparkSession, folder: str, work: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest the telemetry topic into the folder ``outcome=accepted``; rejected messages go to ``outcome=rejected``."""
    work = _prepare(spark, "message_ingest", work)
    checked = check_messages(stream_table(spark, folder, "sensor_messages", max_files_per_trigger))
    rows = checked.select(
        "partition", "offset", F.col("_id").alias("id"), F.col("_timestamp").alias("timestamp"),
        F.col("_temperature").alias("temperature"), F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value"),
        F.col("_reason").alias("reason"), F.when(F.col("_reason").isNull(), "accepted").otherwise("rejected").alias("outcome"))
    stored = _append(rows, work, ("outcome",))
    return stored.where("outcome = 'accepted'").select("partition", "offset", "id", "timestamp", "temperature")


# ------------------------------------------------------------ keyed state


def _process(
    rows: DataFrame, process: udf.KeyedProcess, out_schema: str, work: str, rows_per_batch: int, key: str = "id", order: str = "seq",
    clock: str | None = None, highest: str | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda delivered: delivered,
    ends_now: bool = False, sort: bool = False,
) -> DataFrame:
    """Run user logic over each key's rows in order; with ``ends_now``, add what it would give if the stream ended here.

    ``prepare`` makes the logic's rows from those delivered, which with ``sort``
    have the running maximum of ``highest`` (see :func:`in_order`).
    """
    spark, names = rows.sparkSession, [f.strip().split()[0] for f in out_schema.split(",")]
    logic = StreamedProcess(process, order, names, clock)
    reached = in_order(rows, work, lambda delivered: _append(
        logic.run_on(prepare(delivered), key, out_schema), work), order, highest, rows_per_batch, sort)
    if reached.last is None:
        return spark.createDataFrame([], out_schema)
    out = spark.read.schema(out_schema).parquet(f"{work}/out")
    if not ends_now:
        return out
    states = spark.read.format("statestore").option("stateVarName", SAVED).load(f"{work}/_checkpoint")
    return out.unionByName(outstanding(states, process, out_schema, reached.highest))


def keyed_process_stream(
    spark: SparkSession,
    folder: str,
    process: udf.KeyedProcess,
    out_schema: str,
    table: str = "readings",
    key: str = "id",
    order: str = "seq",
    work: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
    where: str | None = None,
    clock: str | None = None,
) -> DataFrame:
    """Run user logic over each key's rows in order on a stream of ``table``.

    ``where`` (SQL text, optional) keeps only matching rows, e.g. to leave
    out null values, which pandas would not tell apart from NaN.

    A restart resumes every key where it stopped.  Repeats of a row are skipped;
    a new row below the last one handled stops the job.  Timers fire before the
    key's next row whose ``clock`` (a timestamp column) has reached them, in
    whichever batch that comes.
    """
    work = _prepare(spark, "keyed_process", work)
    rows = stream_table(spark, folder, table)
    return _process(rows.where(where) if where else rows, process, out_schema, work, rows_per_batch, key, order, clock)


def stream_jump_alerts(spark: SparkSession, folder: str, work: str | None = None,
                       rows_per_batch: int = ROWS_PER_BATCH, threshold: float = 10.0) -> DataFrame:
    """Seeded jump alerts over the readings stream; each key's last reading is kept as state."""
    work = _prepare(spark, "jump_stream", work)
    rows = stream_table(spark, folder, "readings").where("temperature IS NOT NULL")
    return _process(rows.select("seq", "id", "temperature"), udf.SeededJumps(threshold), READING_ALERT_SCHEMA, work, rows_per_batch)


def stream_rising_alerts(spark: SparkSession, folder: str, work: str | None = None,
                         rows_per_batch: int = ROWS_PER_BATCH, interval_seconds: int = 10) -> DataFrame:
    """Rising-temperature timer alerts over the readings stream, timers kept across restarts.

    A timer fires for good at its sensor's next reading, which may still cancel
    it.  The result adds the timers still set that are due by the largest
    ``clock`` of all readings so far, those without a temperature included.
    """
    work = _prepare(spark, "rising_stream", work)
    rows = stream_table(spark, folder, "readings").select("seq", "id", "temperature", F.unix_micros("clock").alias("clock"))
    fired = _process(rows, udf.RisingAlerts(interval_seconds * 1_000_000), "id STRING, fired_at BIGINT", work, rows_per_batch,
                     clock="clock", highest="clock", prepare=lambda delivered: delivered.where("temperature IS NOT NULL"), ends_now=True)
    return fired.select("id", F.timestamp_micros("fired_at").alias("fired_at"), F.lit(interval_seconds).alias("seconds"))


def user_timers_silent_sensors(spark: SparkSession, folder: str, work: str | None = None,
                               rows_per_batch: int = ROWS_PER_BATCH, silence_seconds: int = 10) -> DataFrame:
    """Watchdog timers over the readings stream: one row for each time a sensor fell silent.

    Processing time is the largest ``clock`` of all sensors' readings so far.
    Every reading puts its sensor's timer off; those due by the end of the
    input fire as well, though a later reading may still come.
    """
    work = _prepare(spark, "silence_stream", work)
    rows = stream_table(spark, folder, "readings").select("seq", "id", F.unix_micros("clock").alias("clock"))
    now = F.greatest(BEFORE, "clock").alias("now")
    fired = _process(rows, udf.SilenceAlerts(silence_seconds * 1_000_000), "seq BIGINT, id STRING, last_seen BIGINT, fired_at BIGINT", work,
                     rows_per_batch, clock="now", highest="clock", prepare=lambda delivered: delivered.select("seq", "id", now), ends_now=True, sort=True)
    return fired.select("seq", "id", *[F.timestamp_micros(c).alias(c) for c in ("last_seen", "fired_at")])


def stream_session_window_min_last(spark: SparkSession, folder: str, work: str | None = None,
                                   rows_per_batch: int = ROWS_PER_BATCH, gap: int = 10, delay: int = 3) -> DataFrame:
    """Event-time sessions of each sensor, kept as merging intervals and closed for good by the watermark.

    The watermark is taken per reading over all earlier readings, so the result
    does not depend on how the input is cut.  Sessions still open at the end of
    the input are part of the result; later readings may still extend them.
    """
    work = _prepare(spark, "session_stream", work)
    rows = stream_table(spark, folder, "readings").where(
        "timestamp IS NOT NULL AND temperature IS NOT NULL").select("seq", "id", "timestamp", "temperature")
    sessions = _process(
        rows, udf.OpenSessions(gap), "id STRING, first BIGINT, last BIGINT, rows BIGINT, min_temperature DOUBLE, last_timestamp BIGINT", work,
        rows_per_batch, highest="timestamp", ends_now=True, sort=True,
        prepare=lambda delivered: delivered.select(*rows.columns, (F.col(BEFORE) - delay).alias("watermark")))
    return sessions.select("id", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds(F.col("last") + gap).alias("session_end"),
                           "rows", F.coalesce("min_temperature", F.lit(float("nan"))).alias("min_temperature"),  # pandas gives NaN back as null
                           "last_timestamp")


def stream_connected_check(spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH,
                           rows_per_batch: int = ROWS_PER_BATCH, threshold: float = 10.0) -> DataFrame:
    """Compare every reading with its sensor's latest topic temperature: two connected streams sharing one state per sensor.

    The inputs are merged by time, whichever arrives first: a reading's is the
    largest ``clock`` so far, a message's its append time.  Readings that
    messages still to come could bear on are judged by those that are there.
    """
    work = _prepare(spark, "connected_stream", work)
    rows = stream_table(spark, folder, "readings").select("seq", "id", "temperature", F.unix_micros("clock").alias("clock"))
    # The readings stay where they are put in order; only the merged rows are followed.
    reached = in_order(rows, f"{work}/clocked", lambda delivered: None, highest="clock", rows_per_batch=rows_per_batch, running=SO_FAR)
    checked = check_messages(stream_table(spark, folder, "sensor_messages", max_files_per_trigger))
    messages = _append(checked.where("_reason IS NULL").select(
        F.unix_micros("ts").alias("time"), F.lit(False).alias("second"), F.col("partition").alias("part"), F.col("offset").alias("position"),
        F.col("_id").alias("id"), F.col("_temperature").alias("temperature")), f"{work}/messages")
    schema = "seq BIGINT, id STRING, temperature DOUBLE, known BOOLEAN, expected DOUBLE, far BOOLEAN"
    readings = spark.createDataFrame([], messages.schema)
    if reached.last is not None:
        clocked = spark.read.schema(f"seq BIGINT, id STRING, temperature DOUBLE, {SO_FAR} BIGINT").parquet(f"{work}/clocked/_sorted/*")
        readings = clocked.where("temperature IS NOT NULL").select(
            F.col(SO_FAR).alias("time"), F.lit(True).alias("second"), F.lit(0).alias("part"), F.col("seq").alias("position"), "id", "temperature")

    process, order = udf.FarFromExpected(threshold), ["time", "second", "part", "position"]
    logic = StreamedProcess(process, order, [f.split()[0] for f in schema.split(", ")])
    rest = merge_in_order(messages, readings, work, lambda delivered: _append(
        logic.run_on(delivered, "id", schema), work), "time", rows_per_batch)
    judged, states = spark.createDataFrame([], schema), None
    if exists(spark, f"{work}/out"):
        judged = spark.read.schema(schema).parquet(f"{work}/out")
        saved = spark.read.format("statestore").option("stateVarName", SAVED).load(f"{work}/_checkpoint")
        states = saved.select(F.col("key.id").alias("id"), F.col("value.logic").alias("logic"))
    judged = judged.unionByName(udf.keyed_process(rest, "id", order, process, schema, states=states))
    nan = F.lit(float("nan"))  # pandas gives NaN back as null
    return judged.select("seq", "id", F.coalesce("temperature", nan).alias("temperature"), F.when(F.col("known"), F.coalesce("expected", nan)).alias("expected"),
                         F.when(F.col("far"), "warning").otherwise("healthy").alias("status"))


def user_aggregate_stream(
    spark: SparkSession, folder: str, table: udf.TableAggregate, functions: dict[str, udf.AggregateFunction], work: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """User aggregates of each sensor's temperatures over the readings stream, their accumulators kept across restarts.

    ``table`` gives a sensor's rows, and each of ``functions`` a column of its
    name.  The result table is updated after each batch.
    """
    work = _prepare(spark, "aggregate_stream", work)
    schema = ", ".join(["id STRING", table.schema, *[f"{name} DOUBLE" for name in functions]])
    logic = StreamedAggregates("id", "temperature", "seq", table, list(functions.values()), [f.split()[0] for f in schema.split(", ")])
    result = KeyedTable(spark, f"{work}/table", ["id"])
    in_order(stream_table(spark, folder, "readings").where("temperature IS NOT NULL").select("seq", "id", "temperature"), work, lambda delivered: _update(
        in_lists(delivered, "id").groupBy("id").transformWithStateInPandas(logic, schema, "Update", "None"), work, lambda changed, batch_id: result.merge(changed, batch_id)),
        rows_per_batch=rows_per_batch, sort=False)
    final = result.read()
    if final is None:
        return spark.createDataFrame([], schema)
    # Null values are never accumulated, so a null result stands for NaN, which pandas gives back as null.
    return final.select(*[F.coalesce(c, F.lit(float("nan"))).alias(c) if c in functions else c for c in final.columns])


def stream_user_aggregates(spark: SparkSession, folder: str, work: str | None = None, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Each sensor's two highest temperatures and its average over the readings stream, by the user aggregates that also run on tables."""
    result = user_aggregate_stream(spark, folder, udf.top2_table_aggregate(), {"avg_temp": udf.average_function()}, work, rows_per_batch)
    return result.select("id", "rank", "temp", "avg_temp")


def stream_average_upsert(spark: SparkSession, folder: str, work: str | None = None,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Per-sensor averages over the readings stream, upserted into the average table after each batch.

    The table starts as ``temp_store``.  Averages the table cannot hold go to
    a quarantine; since a NaN average never recovers, a key whose average
    becomes NaN gets back its value from before the job (or is removed).
    """
    work = _prepare(spark, "average_stream", work)
    table = KeyedTable(spark, f"{work}/table", ["id"])
    quarantine = KeyedTable(spark, f"{work}/quarantine", ["id"])
    initial = read_table(spark, folder, "temp_store").select("id", "temp")
    table.commit(initial, 0)
    rows = stream_table(spark, folder, "readings", max_files_per_trigger).where("temperature IS NOT NULL")
    parts = each_once(rows.select("seq", "id", "temperature")).groupBy("id").agg(
        *[part.alias(name) for part, name in zip(average_part_aggs(F.col("temperature")), AVERAGE_PARTS)])
    _, average = average_value(*[F.col(name) for name in AVERAGE_PARTS])

    def upsert(changed: DataFrame, version: int) -> None:
        accepted, rejected = stores.validate_for_table(changed)
        restored = rejected.select("id").join(initial, "id")
        gone = rejected.select("id").join(initial, "id", "left_anti")
        table.merge(accepted.unionByName(restored), version, deletes=gone)

    def handle(changed: DataFrame, batch_id: int) -> None:
        stores.fan_out(changed, {
            "quarantine": lambda rows: quarantine.merge(stores.validate_for_table(rows)[1], batch_id),
            "table": lambda rows: upsert(rows, batch_id + 1),
        })

    _update(parts.select("id", average.alias("temp")), work, handle)
    return table.read()


def stream_top2(spark: SparkSession, folder: str, work: str | None = None,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Each sensor's two highest distinct temperatures, maintained over the readings stream."""
    work = _prepare(spark, "top2_stream", work)
    ranked = KeyedTable(spark, f"{work}/table", ["id"])
    rows = stream_table(spark, folder, "readings", max_files_per_trigger).where("temperature IS NOT NULL")
    schema = "id STRING, first DOUBLE, second DOUBLE"
    top = rows.select("id", "temperature").groupBy("id").transformWithStateInPandas(
        HighestTwo("id", "temperature", ranking.PAD), schema, "Update", "None")
    _update(top, work, lambda changed, batch_id: ranked.merge(changed, batch_id))
    final = ranked.read()
    if final is None:
        final = spark.createDataFrame([], schema)
    return final.select("id", F.posexplode(F.array("first", "second")).alias("_p", "temp")).select(
        "id", "temp", (F.col("_p") + 1).cast("int").alias("rank"))


def stream_windowed_min_last(spark: SparkSession, folder: str, work: str | None = None,
                             rows_per_batch: int = ROWS_PER_BATCH, delay: int = 3, size: int = 15, lateness: int = 60) -> DataFrame:
    """Event-time windows with watermark and lateness, kept as an updating result table.

    The watermark is taken per reading over all earlier readings (not per
    batch), so the result does not depend on how the input is cut.  Spark's own
    watermark, which moves per batch, lags behind by the allowed lateness as well:
    it never drops an accepted reading, and lets the state of finished windows go.
    """
    work = _prepare(spark, "window_stream", work)
    # Windows are bucketed by 15-minute slice of their start, so a batch rewrites
    # only the slices its readings fall in, not every window seen so far.
    result = KeyedTable(spark, f"{work}/windows", ["id", "window_start"], buckets=64,
                        bucket_by=F.pmod(F.floor(F.unix_seconds("window_start") / 900), F.lit(64)))
    rows = stream_table(spark, folder, "readings").where(
        "timestamp IS NOT NULL AND temperature IS NOT NULL").select("seq", "id", "timestamp", "temperature")

    def follow(delivered: DataFrame) -> None:
        status = windows.lateness_status(F.col("timestamp"), F.col(BEFORE) - delay, size, lateness)
        kept = delivered.where(status != "dropped").withColumn("ts", F.timestamp_seconds("timestamp"))
        grouped = kept.withWatermark("ts", f"{delay + lateness} seconds").groupBy("id", F.window("ts", f"{size} seconds").alias("w")).agg(*windows.min_last())
        named = grouped.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "min_temperature", "last_timestamp")
        _update(named, work, lambda changed, batch_id: result.merge(changed, batch_id))

    in_order(rows, work, follow, highest="timestamp", rows_per_batch=rows_per_batch)
    final = result.read()
    if final is None:
        return spark.createDataFrame([], "id STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                                         "min_temperature DOUBLE, last_timestamp BIGINT")
    return final


# ------------------------------------------------------------ change capture


def cdc_json_feed(spark: SparkSession, folder: str, work: str | None = None,
                  max_files_per_trigger: int = FILES_PER_BATCH, database: str = "app_db") -> DataFrame:
    """Follow the change log from the start and deliver one database's changes as JSON text.

    They go to the folder ``outcome=accepted``; malformed records of the log go to ``outcome=rejected``.
    """
    work = _prepare(spark, "cdc_feed", work)
    log = stream_table(spark, folder, "change_log", max_files_per_trigger).select("seq", "topic", "value")
    kept = ("topic", "value", "_ok")
    changes = cdc.changes_of(cdc.cdc_split(each_once(log)), keep=kept).where(~F.col("_ok") | (F.col("db") == database))
    good = F.col("_ok")
    rows = cdc.cdc_to_json(changes, kept).select(
        "seq", F.when(good, F.col("json")).alias("json"), F.when(~good, F.col("topic")).alias("topic"),
        F.when(~good, F.col("value")).alias("value"), F.when(good, "accepted").otherwise("rejected").alias("outcome"))
    return _append(rows, work, ("outcome",)).where("outcome = 'accepted'").select("seq", "json")


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's last image of ``rows`` (``seq, is_add, <columns>``), with its position and a mark if it was taken away."""
    cols = [c for c in rows.columns if c not in ("seq", "is_add", *keys)]
    place = F.struct("seq", "is_add")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols, "is_add"), place).alias("_l"), F.max(place).alias("_pos"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols], "_pos", (~F.col("_l.is_add")).alias("_deleted"))


def _copy(spark: SparkSession, path: str, keys: list[str]) -> KeyedTable:
    """A keyed copy of captured rows.

    Deletions stay as tombstones with their position, so replaying an older
    record cannot bring a deleted row back.
    """
    return KeyedTable(spark, path, keys, order="_pos", deleted="_deleted")


def stream_cdc_keyed_table(spark: SparkSession, folder: str, work: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH,
                           table: cdc.CapturedTable = cdc.USER_INFO) -> DataFrame:
    """Keep a keyed copy of a captured table up to date by merging its change stream."""
    work = _prepare(spark, "cdc_table", work)
    keys = list(table.primary_key)
    copy = _copy(spark, f"{work}/table", keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        copy.merge(_latest(cdc.cdc_retract_stream(cdc.cdc_decode(batch), table), keys), batch_id)

    _update(stream_table(spark, folder, "change_log", max_files_per_trigger), work, handle)
    live = copy.read()
    if live is None:
        return spark.createDataFrame([], table.schema)
    return live.drop("_pos")


def stream_cdc_database_mirror(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Mirror every captured table, whatever its columns: one row per present row, as JSON text under its primary key.

    Malformed records are kept in a quarantine.
    """
    work = _prepare(spark, "cdc_mirror", work)
    keys = ["db", "table_name", "pk"]
    copy, quarantine = _copy(spark, f"{work}/rows", keys), KeyedTable(spark, f"{work}/quarantine", ["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        images = cdc.keyed_images(cdc.cdc_decode(batch, keep=("key",)))
        stores.fan_out(batch, {
            "rows": lambda _: copy.merge(
                _latest(images.select(*keys, "seq", "is_add", F.col("image").alias("row")), keys), batch_id),
            "quarantine": lambda log: quarantine.merge(cdc.cdc_malformed(log), batch_id),
        })

    _update(stream_table(spark, folder, "change_log", max_files_per_trigger), work, handle)
    live = copy.read()
    if live is None:
        return spark.createDataFrame([], "db STRING, table_name STRING, pk STRING, row STRING")
    return live.drop("_pos")


def stream_cdc_orders_with_users(spark: SparkSession, folder: str, work: str | None = None,
                                 max_files_per_trigger: int = FILES_PER_BATCH, zone: str = "Asia/Shanghai") -> DataFrame:
    """Keep captured orders joined with their user's current data, up to date as either table changes.

    Each batch joins again only the orders that changed or whose user did.
    """
    work = _prepare(spark, "cdc_orders_users", work)
    orders, users = _copy(spark, f"{work}/orders", ["order_id"]), _copy(spark, f"{work}/users", ["id"])
    joined = KeyedTable(spark, f"{work}/joined", ["order_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.cdc_decode(batch).persist()
        new_orders = _latest(cdc.cdc_retract_stream(changes, cdc.ORDERS), ["order_id"]).persist()
        new_users = _latest(cdc.cdc_retract_stream(changes, cdc.USER_INFO), ["id"]).persist()
        try:
            orders.merge(new_orders, batch_id)
            users.merge(new_users, batch_id)
            current = orders.read().drop("_pos")
            changed = new_orders.select("order_id", F.lit(True).alias("_order_changed"))
            touched = (
                current.join(changed, "order_id", "left")
                .join(new_users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user_changed")), "user_id", "left")
                .where("_order_changed OR _user_changed")
            )
            found = users.read().select(
                F.col("id").alias("user_id"), F.lit(True).alias("user_found"), F.col("name").alias("user_name"),
                F.col("sex").alias("user_sex"))
            rows = touched.join(found, "user_id", "left").select(
                "order_id", "user_id", "amount", "status", cdc.local_to_utc(F.col("created_at"), zone).alias("created_at"),
                F.coalesce("user_found", F.lit(False)).alias("user_found"), "user_name", "user_sex")
            joined.merge(rows, batch_id, deletes=changed.join(current, "order_id", "left_anti"))
        finally:
            for cached in (new_orders, new_users, changes):
                cached.unpersist()

    _update(stream_table(spark, folder, "change_log", max_files_per_trigger), work, handle)
    final = joined.read()
    if final is None:
        return spark.createDataFrame([], "order_id BIGINT, user_id STRING, amount DOUBLE, status STRING, created_at TIMESTAMP, "
                                         "user_found BOOLEAN, user_name STRING, user_sex STRING")
    return final
