"""Streaming jobs fed file by file, stopped and restarted, equal their batch definitions."""

import inspect
import json
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import collect
from pyspark.sql import functions as F

from tidemark.plans import readings
from tidemark.session import configure
from tidemark.streaming import jobs
from tidemark.streaming.keyed import each_once

PARTS = 4


def split_table(src_folder, dst_folder, name, order):
    """Write ``name`` as PARTS files cut by ``order``, oldest first, with rising modification times."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order]))
    n = table.num_rows
    paths = []
    for i in range(PARTS):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        path = f"{dst_folder}/{name}-{i:03d}.parquet"
        pq.write_table(part, path)
        paths.append(path)
    return paths


def stage(paths, folder, count):
    """Make the first ``count`` files visible in ``folder``."""
    now = time.time()
    for i, path in enumerate(paths[:count]):
        target = f"{folder}/{os.path.basename(path)}"
        if not os.path.exists(target):
            shutil.copy(path, target)
            os.utime(target, (now + i, now + i))


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def staged(small, tmp_path_factory):
    """Source files per table, and a folder for the stream with ``<table>.parquet`` holding the schema."""
    src = str(tmp_path_factory.mktemp("parts"))
    out = {}
    for name, order in [("readings", ["seq"]), ("change_log", ["seq"]), ("sensor_messages", ["ts", "partition", "offset"])]:
        out[name] = split_table(small, src, name, order)
    return out


def many_batches(job):
    """Arguments that cut the job's input into many batches."""
    return {"rows_per_batch": 2000} if "rows_per_batch" in inspect.signature(job).parameters else {"max_files_per_trigger": 1}


def run_in_two_sessions(job, spark, staged, table, tmp_path, extra=(), **kw):
    live = tmp_path / "in"
    live.mkdir()
    for path in extra:
        shutil.copy(path, f"{live}/{os.path.basename(path)}")
    # Schema holder: an empty file named like the table, so the batch reader sees the columns.
    empty = pq.read_table(staged[table][0]).slice(0, 0)
    pq.write_table(empty, f"{live}/{table}.parquet")
    work = str(tmp_path / "work")
    kw |= many_batches(job)
    stage(staged[table], str(live), 2)
    job(spark, str(live), work=work, **kw)
    stage(staged[table], str(live), PARTS)
    return job(spark, str(live), work=work, **kw), str(live), work


def last_firings(df):
    last = df.groupBy("id", "window_start").agg(F.max("firing").alias("firing"))
    return df.join(last, ["id", "window_start", "firing"]).drop("firing")


def user_aggregates(spark, folder):
    return readings.table_aggregate_top2(spark, folder).join(readings.average_aggregate_function(spark, folder), "id")


def test_rising_alerts_stream(spark, staged, small, tmp_path):
    got, _, _ = run_in_two_sessions(jobs.stream_rising_alerts, spark, staged, "readings", tmp_path)
    top = spark.read.parquet(f"{small}/readings.parquet").agg(F.max("clock")).first()[0]
    expected = readings.rising_temperature_alerts(spark, small).where(F.col("fired_at") <= F.lit(top))
    assert collect(got) == collect(expected)


@pytest.mark.parametrize("name", ["stream_jump_alerts", "stream_windowed_min_last"])
def test_rows_too_late_for_their_place_stop_the_job(spark, staged, tmp_path, name):
    live = tmp_path / "in"
    live.mkdir()
    shutil.copy(staged["readings"][1], f"{live}/readings.parquet")
    getattr(jobs, name)(spark, str(live), work=str(tmp_path / "work"))
    shutil.copy(staged["readings"][0], f"{live}/readings-0.parquet")
    with pytest.raises(Exception, match="belong before it"):
        getattr(jobs, name)(spark, str(live), work=str(tmp_path / "work"))


def test_resumable_copy_keeps_every_row_once(spark, staged, small, tmp_path):
    got, _, _ = run_in_two_sessions(jobs.resumable_readings_copy, spark, staged, "readings", tmp_path)
    expected = spark.read.parquet(f"{small}/readings.parquet")
    assert collect(got) == collect(expected.select(*got.columns))


def test_replayed_batch_is_not_repeated(spark, staged, small, tmp_path):
    got, live, work = run_in_two_sessions(jobs.stream_jump_alerts, spark, staged, "readings", tmp_path)
    before = collect(got)
    # Forget that the last batch finished, as after a crash between writing and committing it.
    commits = sorted(int(n) for n in os.listdir(f"{work}/_checkpoint/commits") if n.isdigit())
    for name in (f"{commits[-1]}", f".{commits[-1]}.crc"):
        if os.path.exists(f"{work}/_checkpoint/commits/{name}"):
            os.remove(f"{work}/_checkpoint/commits/{name}")
    again = jobs.stream_jump_alerts(spark, live, work=work)
    assert collect(again) == before


def test_keyed_process_stream_equals_batch(spark, staged, small, tmp_path):
    from tidemark.operators import udf

    schema = "seq bigint, id string, previous double, current double"

    def job(spark, folder, work, rows_per_batch):
        return jobs.keyed_process_stream(spark, folder, udf.SeededJumps(10.0), schema, work=work, rows_per_batch=rows_per_batch,
                                         where="temperature IS NOT NULL")

    got, _, _ = run_in_two_sessions(job, spark, staged, "readings", tmp_path)
    expected = readings.keyed_process_user_logic(spark, small)
    assert collect(got) == collect(expected)


def test_orders_follow_their_user(spark, tmp_path):
    def record(seq, table, op, before, after):
        # Made-up change records.
        return seq, f"srv.app_db.{table}", None, json.dumps({"before": before, "after": after, "op": op, "ts_ms": seq}), None

    user = {"id": "7", "name": "Ann", "sex": "f"}
    order = {"order_id": 1, "user_id": "7", "amount": 2.5, "status": "new", "created_at": "2024-01-01 08:00:00"}
    steps = [
        ([record(1, "orders", "c", None, order)], (False, None)),
        ([record(2, "user_info", "c", None, user)], (True, "Ann")),
        ([record(3, "user_info", "u", user, {**user, "name": "Bea"})], (True, "Bea")),
        ([record(4, "user_info", "d", {**user, "name": "Bea"}, None), record(2, "user_info", "c", None, user)], (False, None)),
        ([record(5, "orders", "d", order, None)], None),
    ]
    for i, (log, expected) in enumerate(steps):
        name = "change_log.parquet" if i == 0 else f"change_log-{i}.parquet"
        spark.createDataFrame(log, "seq long, topic string, key string, value string, ts timestamp").write.parquet(f"{tmp_path}/in/{name}")
        got = jobs.stream_cdc_orders_with_users(spark, f"{tmp_path}/in", work=f"{tmp_path}/work").collect()
        assert [(r.user_found, r.user_name) for r in got] == ([] if expected is None else [expected])


def test_seen_positions_are_stored_without_counting_them(spark, tmp_path):
    configure(spark)
    spark.range(100).toDF("seq").write.parquet(f"{tmp_path}/in")
    once = each_once(spark.readStream.schema("seq long").parquet(f"{tmp_path}/in"))
    query = once.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/work").trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert (state["numRowsUpdated"], state["numRowsTotal"]) == (100, 0)  # a total would take a lookup for every stored row
