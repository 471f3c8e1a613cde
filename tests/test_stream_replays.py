"""Streaming jobs with timers and sessions equal plain sequential replays of the same readings, whatever the batches."""

import datetime
import math
import os
import shutil

import pyarrow.parquet as pq
import pytest
from helpers import collect, rows
from test_streaming import split_table

from tidemark.plans.messages import parse_sensor_messages
from tidemark.streaming import jobs, keyed

EPOCH = datetime.datetime(1970, 1, 1)


def at(seconds):
    return EPOCH + datetime.timedelta(seconds=seconds)


def in_order(readings):
    """Readings by ``seq``, copies once; missing numbers are None, as far as Arrow tells them from NaN."""
    return sorted({r["seq"]: r for r in readings}.values(), key=lambda r: r["seq"])


def silences(readings, wait=datetime.timedelta(seconds=10)):
    now, last, out = None, {}, []
    for r in in_order(readings):
        clock = r["clock"].replace(tzinfo=None)
        now = clock if now is None else max(now, clock)
        if r["id"] in last and last[r["id"]][1] + wait <= now:
            seq, seen = last[r["id"]]
            out.append((seq, r["id"], seen, seen + wait))
        last[r["id"]] = r["seq"], now
    return out + [(seq, i, seen, seen + wait) for i, (seq, seen) in last.items() if seen + wait <= now]


def sessions(readings, gap=10, delay=3):
    highest, still, out = -math.inf, {}, []
    for r in in_order(readings):
        t, v = r["timestamp"], r["temperature"]
        if t is None or v is None:
            continue
        mark, highest = highest - delay, max(highest, t)
        own = still.setdefault(r["id"], [])
        out += [(r["id"], s) for s in own if max(s["times"]) + gap <= mark]
        own[:] = [s for s in own if max(s["times"]) + gap > mark]
        near = [s for s in own if min(s["times"]) <= t + gap and t <= max(s["times"]) + gap]
        if not near and t + gap <= mark:
            continue
        own[:] = [s for s in own if s not in near]
        own.append({"times": [x for s in near for x in s["times"]] + [t], "values": [x for s in near for x in s["values"]] + [v], "last": t})
    out += [(i, s) for i, own in still.items() for s in own]
    return [(i, at(min(s["times"])), at(max(s["times"]) + gap), len(s["times"]),
             math.nan if any(math.isnan(x) for x in s["values"]) else min(s["values"]), s["last"]) for i, s in out]


REPLAYS = {"user_timers_silent_sensors": silences, "stream_session_window_min_last": sessions}


@pytest.mark.parametrize("name", sorted(REPLAYS))
@pytest.mark.parametrize("tables,restarts,rows_per_batch", [("sf0.001", 2, 1500), ("odd", 1, 10**6)])
def test_stream_equals_sequential_replay(spark, data_dir, tmp_path, name, tables, restarts, rows_per_batch):
    source = f"{data_dir}/{tables}"
    if not os.path.exists(f"{source}/readings.parquet"):
        pytest.skip(f"no tables in {source}")
    (tmp_path / "parts").mkdir()
    (tmp_path / "in").mkdir()
    parts = split_table(source, str(tmp_path / "parts"), "readings", ["seq"])
    pq.write_table(pq.read_table(parts[0]).slice(0, 0), f"{tmp_path}/in/readings.parquet")
    for n in range(restarts):
        for path in parts[n * len(parts) // restarts : (n + 1) * len(parts) // restarts]:
            shutil.copy(path, f"{tmp_path}/in")
        got = getattr(jobs, name)(spark, f"{tmp_path}/in", work=f"{tmp_path}/work", rows_per_batch=rows_per_batch)
    expected = REPLAYS[name](pq.read_table(f"{source}/readings.parquet").to_pylist())
    assert collect(got) == rows(expected) and len(expected) > 0


def judged(readings, messages):
    """Expected results of the connected check; ``messages`` are parsed ones with their append time."""
    now, events = None, []
    for r in in_order(readings):
        clock = r["clock"].replace(tzinfo=None)
        now = clock if now is None else max(now, clock)
        if r["temperature"] is not None:
            events.append((now, 1, 0, r["seq"], r["id"], r["temperature"]))
    events += [(m["ts"].replace(tzinfo=None), 0, m["partition"], m["offset"], m["id"], m["temperature"]) for m in messages]
    held, out = {}, []
    for _, second, _, seq, key, value in sorted(events, key=lambda e: e[:4]):
        if second:
            expected = held.get(key)
            far = expected is not None and abs(value - expected) > 10
            out.append((seq, key, value, expected, "warning" if far else "healthy"))
        else:
            held[key] = value
    return out


@pytest.mark.parametrize("leader", ["readings", "sensor_messages"])
def test_connected_inputs_give_the_same_whichever_comes_first(spark, data_dir, tmp_path, leader):
    source = f"{data_dir}/sf0.001"
    for folder in ("parts", "in"):
        (tmp_path / folder).mkdir()
    parts = {name: split_table(source, str(tmp_path / "parts"), name, order)
             for name, order in (("readings", ["seq"]), ("sensor_messages", ["ts", "partition", "offset"]))}
    for name, paths in parts.items():
        pq.write_table(pq.read_table(paths[0]).slice(0, 0), f"{tmp_path}/in/{name}.parquet")
    for count in (1, 3, 4):
        for name, paths in parts.items():
            for path in paths[: count if name == leader or count == 4 else count - 1]:
                if not os.path.exists(f"{tmp_path}/in/{os.path.basename(path)}"):
                    shutil.copy(path, f"{tmp_path}/in")
        got = jobs.stream_connected_check(spark, f"{tmp_path}/in", work=f"{tmp_path}/work", rows_per_batch=3000)
    stamps = spark.read.parquet(f"{source}/sensor_messages.parquet").select("partition", "offset", "ts")
    parsed = parse_sensor_messages(spark, source).join(stamps, ["partition", "offset"])
    assert collect(got) == rows(judged(pq.read_table(f"{source}/readings.parquet").to_pylist(), [r.asDict() for r in parsed.collect()]))


def test_a_reading_without_temperature_moves_the_clock(spark, tmp_path):
    second = datetime.timedelta(seconds=1)
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    readings = [(1, "a", 5.0, start), (2, "a", None, start + 60 * second)]
    spark.createDataFrame(readings, "seq long, id string, temperature double, clock timestamp").write.parquet(f"{tmp_path}/readings.parquet")
    got = jobs.stream_rising_alerts(spark, str(tmp_path), work=f"{tmp_path}/work").collect()
    assert [(r.id, r.fired_at) for r in got] == [("a", datetime.datetime(2024, 3, 4, 0, 0, 10))]


@pytest.mark.parametrize("name", ["stream_connected_check"])
def test_state_is_kept_in_few_parts(spark, data_dir, tmp_path, name):
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        getattr(jobs, name)(spark, f"{data_dir}/sf0.001", work=f"{tmp_path}/work")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    parts = [n for n in os.listdir(f"{tmp_path}/work/_checkpoint/state/0") if n.isdigit()]
    assert 0 < len(parts) <= 2 * spark.sparkContext.defaultParallelism


def test_rows_reach_the_state_put_together_by_key(spark):
    start = datetime.datetime(2024, 1, 1)
    readings = [(n, f"s{n % 3}" if n else None, None if n == 4 else n / 2, start + datetime.timedelta(seconds=n)) for n in range(3000)]
    df = spark.createDataFrame(readings, "seq long, id string, temperature double, clock timestamp").coalesce(1)
    got = {r["id"]: r for r in keyed.in_lists(df, "id").collect()}
    assert {key: len(r["seq"]) for key, r in got.items()} == {None: 1, "s0": 999, "s1": 1000, "s2": 1000}
    assert got["s1"]["seq"] == list(range(1, 3000, 3)) and got["s1"]["temperature"][:2] == [0.5, None]
    assert got["s1"]["clock"][1] - got["s1"]["clock"][0] == 3_000_000


def test_arriving_rows_are_delivered_in_slices_each_once(spark, tmp_path):
    readings = [(n, "a", (n * 7) % 1000) for n in range(1000)] * 2  # copies count for the size of a slice
    spark.createDataFrame(readings, "seq long, id string, time long").repartition(3).write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("seq long, id string, time long").parquet(f"{tmp_path}/in")
    reached = keyed.in_order(rows, f"{tmp_path}/work", lambda delivered: None, highest="time", rows_per_batch=300)
    assert tuple(reached) == (999, 999)
    slices = [sorted(map(tuple, spark.read.parquet(f"{tmp_path}/work/_sorted/{name}").collect()))
              for name in sorted(os.listdir(f"{tmp_path}/work/_sorted"))]
    assert len(slices) == 7 and [r[:3] for part in slices for r in part] == readings[:1000]
    highest = [None]
    for _, _, time in readings[:999]:
        highest.append(time if highest[-1] is None else max(highest[-1], time))
    assert [r[3] for part in slices for r in part] == highest


def test_a_query_that_sorts_by_key_gets_rows_as_they_arrived(spark, tmp_path):
    made = [(n * 7 % 1000, "a", n) for n in range(1000)] + [(5, "a", 715)] * 3  # with copies
    spark.createDataFrame(made, "seq long, id string, time long").repartition(3).write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("seq long, id string, time long").parquet(f"{tmp_path}/in")
    reached = keyed.in_order(rows, f"{tmp_path}/work", lambda delivered: None, highest="time", rows_per_batch=300, sort=False)
    assert tuple(reached) == (999, 999)
    slices = [sorted(map(tuple, spark.read.parquet(f"{tmp_path}/work/_sorted/0-{n}").collect())) for n in range(4)]
    assert [row for part in slices for row in part] == sorted(made) and max(map(len, slices)) <= 310


def test_rows_in_order_know_the_highest_so_far(spark, tmp_path):
    made = [(n, None if n < 2 else (n * 7) % 1000) for n in range(1000)]
    spark.createDataFrame(made, "seq long, time long").repartition(3).write.parquet(f"{tmp_path}/in")
    rows = spark.readStream.schema("seq long, time long").parquet(f"{tmp_path}/in")
    keyed.in_order(rows, f"{tmp_path}/work", lambda delivered: None, highest="time", rows_per_batch=300, running=keyed.SO_FAR)
    got = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/work/_sorted/*").select("seq", keyed.SO_FAR).collect()))
    assert got == [(n, None if n < 2 else max(time for _, time in made[2 : n + 1])) for n, _ in made]


def test_connected_inputs_are_stored_once_before_and_once_after_merging(spark, tmp_path):
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    times = [start + datetime.timedelta(seconds=n) for n in range(20)]
    readings = [(n, "a", None if n == 4 else float(n), at) for n, at in enumerate(times)]
    spark.createDataFrame(readings, "seq long, id string, temperature double, clock timestamp").write.parquet(f"{tmp_path}/readings.parquet")
    messages = [(0, n, at, f"a,{n},30.0") for n, at in enumerate(times)]
    spark.createDataFrame(messages, "partition int, offset long, ts timestamp, value string").write.parquet(f"{tmp_path}/sensor_messages.parquet")
    got = jobs.stream_connected_check(spark, str(tmp_path), work=f"{tmp_path}/work").collect()
    assert sorted((r.seq, r.expected, r.status) for r in got) == [(n, 30.0, "warning" if n < 20 else "healthy") for n in range(20) if n != 4]
    stored = sum(pq.read_metadata(f"{folder}/{name}").num_rows for folder, _, names in os.walk(f"{tmp_path}/work")
                 for name in names if name.endswith(".parquet") and "_reached" not in folder)
    # 20 readings and 20 messages as they came, 18 and 19 of them merged, and 18 results; the last ones still wait
    assert stored == 20 + 20 + 18 + 19 + 18
