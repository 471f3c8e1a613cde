"""Operators on the twelve-reading sample (four sensors), checked against values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates, ranking, state, transforms, windows
from tidemark.operators.ordered import OrderedScan

BASE = 1547718000
SAMPLE = [
    ("sensor_1", 199, 37.8), ("sensor_1", 200, 35.8), ("sensor_1", 213, 46.8), ("sensor_1", 213, 48.8),
    ("sensor_1", 223, 31.8), ("sensor_1", 233, 31.8), ("sensor_6", 201, 15.4), ("sensor_6", 202, 18.4),
    ("sensor_7", 202, 6.7), ("sensor_7", 203, 8.7), ("sensor_10", 205, 38.1), ("sensor_10", 206, 39.1),
]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(i + 1, k, BASE + t, v, "core", datetime.datetime(2019, 1, 17, 9, 40) + datetime.timedelta(seconds=t))
            for i, (k, t, v) in enumerate(SAMPLE)]
    # A repeated row (same seq) must count once.
    rows.append(rows[2])
    return spark.createDataFrame(rows, "seq bigint, id string, timestamp bigint, temperature double, channel string, clock timestamp")


def per_key(df, key, col, order="seq"):
    out = {}
    for r in df.orderBy(order).collect():
        out.setdefault(r[key], []).append(r[col])
    return out


def test_prefix_and_equality_filters(sample):
    distinct = sample.dropDuplicates(["seq"])
    assert transforms.filter_equals(distinct, "id", "sensor_1").count() == 6
    assert transforms.filter_prefix(distinct, "id", "sensor_1").count() == 8


def test_rolling_min(sample):
    got = aggregates.rolling_min_latest(sample)
    assert per_key(got, "id", "min_temperature")["sensor_1"] == [37.8, 35.8, 35.8, 35.8, 31.8, 31.8]
    assert [t - BASE for t in per_key(got, "id", "timestamp")["sensor_1"]] == [199, 200, 213, 213, 223, 233]
    rec = aggregates.rolling_min_by(sample)
    assert [t - BASE for t in per_key(rec, "id", "min_timestamp")["sensor_1"]] == [199, 200, 200, 200, 223, 223]


def test_average_and_retractions(sample):
    avg = dict(aggregates.group_avg(sample).collect())
    assert avg == pytest.approx({"sensor_1": 38.8, "sensor_6": 16.9, "sensor_7": 7.7, "sensor_10": 38.6})
    stream = aggregates.retract_aggregate(sample)
    adds = per_key(stream.where("is_add"), "id", "temp")
    assert adds["sensor_1"] == pytest.approx([37.8, 36.8, 40.1333333, 42.3, 40.2, 38.8])
    folded = dict(aggregates.fold_retractions(stream, ["id"]).collect())
    assert folded == pytest.approx(avg)
    # Every retraction removes exactly the value added before it.
    for key, rows in per_key(stream, "id", "temp", order=["seq", "is_add"]).items():
        assert len(rows) == 2 * len(adds[key]) - 1


def test_equal_average_emits_nothing(spark):
    df = spark.createDataFrame([(1, "a", 0.1), (2, "a", 0.1), (3, "a", 0.1), (4, "a", 0.5)], "seq bigint, id string, temperature double")
    out = aggregates.retract_aggregate(df).orderBy("seq", "is_add").collect()
    assert [(r.seq, r.is_add) for r in out] == [(1, True), (4, False), (4, True)]
    assert out[1].temp == out[0].temp


def test_top_two(sample, spark):
    top = {(r.id, r.rank): r.temp for r in ranking.top_distinct(sample).collect()}
    assert top[("sensor_1", 1)] == 48.8 and top[("sensor_1", 2)] == 46.8
    assert top[("sensor_6", 1)] == 18.4 and top[("sensor_6", 2)] == 15.4
    edge = spark.createDataFrame([(1, "a", 5.0), (2, "a", 5.0), (3, "a", 3.0), (4, "b", 5.0), (5, "b", 5.0),
                                  (6, "c", float("nan"))], "seq bigint, id string, temperature double")
    got = {(r.id, r.rank): r.temp for r in ranking.top_distinct(edge).collect()}
    assert got == {("a", 1): 5.0, ("a", 2): 3.0, ("b", 1): 5.0, ("b", 2): ranking.PAD,
                   ("c", 1): ranking.PAD, ("c", 2): ranking.PAD}


def test_top_two_retractions_fold_to_table(sample):
    stream = ranking.retract_top2(sample)
    folded = {(r.id, r.rank): r.temp for r in aggregates.fold_retractions(stream, ["id", "rank"]).collect()}
    table = {(r.id, r.rank): r.temp for r in ranking.top_distinct(sample).collect()}
    assert folded == table


def test_jump_alerts(sample, spark):
    got = {(r.previous, r.current) for r in state.jump_alerts(sample).collect()}
    assert got == {(35.8, 46.8), (48.8, 31.8)}
    seeded = {(r.id, r.previous, r.current) for r in state.jump_alerts(sample, initial=0.0).collect()}
    assert seeded == {("sensor_1", 35.8, 46.8), ("sensor_1", 48.8, 31.8), ("sensor_1", 0.0, 37.8),
                      ("sensor_6", 0.0, 15.4), ("sensor_10", 0.0, 38.1)}
    edge = spark.createDataFrame([(1, "a", 5.0), (2, "a", 15.0), (3, "a", float("nan")), (4, "a", 40.0)],
                                 "seq bigint, id string, temperature double")
    assert state.jump_alerts(edge).count() == 0


def test_value_list_and_reducing_state(sample):
    prev = per_key(state.value_state(sample), "id", "previous")
    assert prev["sensor_6"] == [0.0, 15.4]
    hist = per_key(state.bounded_history(sample, n=2), "id", "history")
    assert hist["sensor_1"][-1] == [31.8, 31.8] and hist["sensor_1"][0] == [37.8]
    fold = {r.id: (r.last_timestamp - BASE, r.min_temperature) for r in state.reducing_fold(sample).collect()}
    assert fold == {"sensor_1": (233, 31.8), "sensor_6": (202, 15.4), "sensor_7": (203, 6.7), "sensor_10": (206, 38.1)}


TIMER_CASES = [
    ([(100, 5.0)], [110]),
    ([(100, 5.0), (104, 4.0)], []),
    ([(100, 5.0), (104, 5.0)], [110]),
    ([(100, 1.0), (106, 2.0), (112, 3.0), (118, 4.0)], [110, 122]),
    ([(100, -5.0), (104, -4.0)], [114]),
]


@pytest.mark.parametrize("readings,fires", TIMER_CASES)
def test_rising_timers(spark, readings, fires):
    epoch = datetime.datetime(1970, 1, 1)
    rows = [(i, "k", v, epoch + datetime.timedelta(seconds=t)) for i, (t, v) in enumerate(readings)]
    df = spark.createDataFrame(rows, "seq bigint, id string, temperature double, clock timestamp")
    got = sorted(int((r.fired_at - epoch).total_seconds()) for r in state.rising_alerts(df).collect())
    assert got == fires


def test_rising_timers_on_sample(sample):
    got = {r.id: int(r.fired_at.timestamp()) for r in state.rising_alerts(sample.withColumn(
        "clock", F.timestamp_seconds("timestamp"))).collect()}
    assert {k: v - BASE for k, v in got.items()} == {"sensor_1": 223, "sensor_6": 211, "sensor_7": 212, "sensor_10": 215}


def test_windows(sample):
    w = windows.tumbling_window(sample)
    got = {(r.id, int(r.window_start.timestamp()) - BASE): (r.min_temperature, r.last_timestamp - BASE) for r in w.collect()}
    assert got[("sensor_1", 195)] == (35.8, 200)
    assert got[("sensor_1", 210)] == (31.8, 223)
    assert got[("sensor_1", 225)] == (31.8, 233)
    w6 = windows.tumbling_window(sample, aggs=windows.first_time_last_value())
    got6 = {(r.id, int(r.window_start.timestamp()) - BASE): (r.min_timestamp - BASE, r.last_temperature) for r in w6.collect()}
    assert got6[("sensor_6", 195)] == (201, 18.4)
    sessions = windows.session_window(sample)
    got8 = {(r.id, int(r.session_start.timestamp()) - BASE, int(r.session_end.timestamp()) - BASE, r.rows) for r in sessions.collect()}
    assert ("sensor_1", 199, 210, 2) in got8 and ("sensor_1", 213, 243, 4) in got8


def test_late_rows_follow_the_watermark(spark):
    rows = [(1, 199, 20.0), (2, 213, 21.0), (3, 200, 10.0), (4, 273, 22.0), (5, 201, 5.0), (6, 202, 1.0)]
    df = spark.createDataFrame([(s, "k", BASE + t, v) for s, t, v in rows], "seq bigint, id string, timestamp bigint, temperature double")
    classified = windows.classify_lateness(df)
    status = {r.seq: r.status for r in classified.collect()}
    assert status == {1: "on_time", 2: "on_time", 3: "late", 4: "on_time", 5: "dropped", 6: "dropped"}
    fires = windows.lateness_firings(classified).where(F.col("window_start") == F.timestamp_seconds(F.lit(BASE + 195)))
    assert [(r.firing, r.min_temperature) for r in fires.orderBy("firing").collect()] == [(0, 20.0), (1, 10.0)]


def test_routing_outputs_partition_the_input(sample, spark):
    rows = spark.createDataFrame([(1, "a", 30.0), (2, "a", float("nan")), (3, "a", 30.5)], "seq bigint, id string, temperature double")
    outs = transforms.side_output(rows)
    assert [r.seq for r in outs["high"].collect()] == [3]
    assert sorted(r.seq for r in outs["low"].collect()) == [1, 2]
    status = {r.seq: (r.status, r.temperature) for r in transforms.connect_map(rows).collect()}
    assert status[3] == ("warning", 30.5) and status[1] == ("healthy", None)


def test_lateral_split_rows(sample):
    pieces = transforms.lateral_split(sample.dropDuplicates(["seq"]))
    counts = {r.id: r["count"] for r in pieces.groupBy("id").count().collect()}
    assert counts == {"sensor_1": 12, "sensor_6": 4, "sensor_7": 4, "sensor_10": 4}


def test_chunked_scan_equals_single_chunk(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    small = dict(rows_per_chunk=4000)
    cases = [
        (aggregates.rolling_min_latest, {}),
        (aggregates.rolling_min_by, {}),
        (aggregates.retract_aggregate, {}),
        (ranking.retract_top2, {}),
        (state.value_state, {}),
        (state.jump_alerts_unseeded, {}),
        (state.bounded_history, {"n": 5}),
        (windows.session_window, {}),
    ]
    from helpers import collect

    for op, kw in cases:
        whole = op(readings, rows_per_chunk=None, **kw)
        chunked = op(readings, **small, **kw)
        assert collect(whole) == collect(chunked), op.__name__
    assert OrderedScan(readings, ["id"], "seq", 4000).chunked
    whole = windows.classify_lateness(readings.where("timestamp is not null and temperature is not null"), rows_per_chunk=None)
    chunked = windows.classify_lateness(readings.where("timestamp is not null and temperature is not null"), rows_per_chunk=4000)
    cols = ["seq", "watermark", "status"]
    assert collect(whole.select(cols)) == collect(chunked.select(cols))


def test_upserts_replay_without_change(spark, sample, scratch):
    from tidemark.sinks import stores

    averages = aggregates.group_avg(sample)
    initial = spark.createDataFrame([("sensor_1", 1.0), ("retired", 2.0)], "id string, temp double")
    first = collect_rows(stores.upsert_table(spark, averages, f"{scratch}/t", initial=initial, version=1))
    again = collect_rows(stores.upsert_table(spark, averages, f"{scratch}/t", initial=initial, version=1))
    assert first == again
    assert dict(first)["retired"] == 2.0 and dict(first)["sensor_1"] == pytest.approx(38.8)
    docs = stores.documents(aggregates.group_avg(sample, name="temperature"))
    one = collect_rows(stores.upsert_documents(spark, docs, f"{scratch}/d", version=1))
    assert one == collect_rows(stores.upsert_documents(spark, docs, f"{scratch}/d", version=1))
    accepted, rejected = stores.validate_for_table(
        spark.createDataFrame([("x" * 21, 1.0), ("ok", float("nan")), ("fine", 3.0)], "id string, temp double"))
    assert [r.id for r in accepted.collect()] == ["fine"]
    assert sorted(r.reason for r in rejected.collect()) == ["key longer than 20", "value not finite"]


def collect_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_random_walk_is_repeatable_and_chunk_independent(spark):
    from helpers import collect

    from tidemark.sources.generator import random_walk

    whole = random_walk(spark, n_keys=3, n_ticks=400, seed=7, rows_per_chunk=None)
    chunked = random_walk(spark, n_keys=3, n_ticks=400, seed=7, rows_per_chunk=100)
    assert collect(whole) == collect(chunked)
    first = {r.id: r.temperature for r in whole.where("timestamp = 0").collect()}
    assert set(first) == {"sensor_1", "sensor_2", "sensor_3"}
    assert all(-10 < v < 60 for v in first.values())
    steps = whole.groupBy("id").count().collect()
    assert all(r["count"] == 400 for r in steps)


def test_processing_time_is_the_run_time(spark, sample):
    import datetime as dt

    from tidemark.functions.time import with_processing_time

    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = with_processing_time(sample).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert all(r.pt is not None and before <= r.pt <= after for r in rows)
    assert len({r.pt for r in rows}) == 1


def test_retract_stream_folds_to_the_grouped_average_exactly(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    folded = {r.id: r.temp for r in aggregates.fold_retractions(aggregates.retract_aggregate(readings), ["id"]).collect()}
    grouped = {r.id: r.temp for r in aggregates.group_avg(readings).collect()}
    assert folded.keys() == grouped.keys()
    for key, value in grouped.items():
        assert (value != value and folded[key] != folded[key]) or folded[key] == value, key
