"""Keyed-state operators give the same result however a key's rows are cut into chunks."""

import bisect
import datetime
import random
from collections import namedtuple

import numpy as np
import pandas as pd
import pytest
from helpers import collect, rows
from pyspark.sql import functions as F

from tidemark.operators import state, udf
from tidemark.operators.ordered import OrderedScan, chunk_of
from tidemark.streaming import keyed

START = datetime.datetime(2024, 3, 4)


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(11)
    made, clock = [], START
    for seq in range(400):
        clock += datetime.timedelta(seconds=rng.choice([0, 0, 1, 3, 11, 10]), milliseconds=rng.randint(0, 400))
        made.append((seq * 3, rng.choice(["a", "a", "a", "b", "c"]), rng.choice([None, float("nan"), *map(float, range(9))]),
                     rng.choice(["ambient", "core", None]), clock))
    made += made[5:9]  # copies
    return made, spark.createDataFrame(made, "seq long, id string, temperature double, channel string, clock timestamp").repartition(4)


@pytest.mark.parametrize("rows_per_chunk", [None, 37])
def test_any_associative_reducer_folds_in_order(readings, rows_per_chunk):
    made, df = readings

    def path(older, newer):  # associative, but not commutative
        return {**newer, "channel": f"{older['channel']}>{newer['channel']}"}

    def lowest(older, newer):  # newest time, lowest temperature
        known = [r["temperature"] for r in (older, newer) if r["temperature"] is not None]
        return {**newer, "temperature": min(known, default=None)}

    for reducer in (path, lowest, udf.latest_known):
        expected = {}
        for r in sorted(dict((m[0], m) for m in made if m[2] == m[2]).values()):
            record = dict(zip(("seq", "id", "temperature", "channel", "clock"), r))
            expected[r[1]] = reducer(expected[r[1]], record) if r[1] in expected else record
        got = udf.reduce_records(df.where("temperature IS NULL OR NOT isnan(temperature)"), "id", "seq", reducer, rows_per_chunk)
        assert collect(got) == rows(tuple(r.values()) for r in expected.values())


@pytest.mark.parametrize("rows_per_chunk", [None, 23])
def test_map_and_list_state_while_they_change(readings, rows_per_chunk):
    made, df = readings
    held, looked = {}, []
    uploads = {}
    for seq, key, value, channel, clock in sorted(dict((m[0], m) for m in made).values(), key=lambda r: r[0]):
        if value is None:
            continue
        own = held.setdefault(key, {})
        found = "ambient" in own
        looked.append((seq, key, channel, value, found, own.get("ambient"), value - own["ambient"] if found else None))
        if channel is not None:
            own[channel] = value
        uploads.setdefault((key, clock.replace(microsecond=0)), []).append(value)
    assert collect(state.compare_with_subkey(df, "ambient", rows_per_chunk=rows_per_chunk)) == rows(looked)

    for n in (1, 3):
        lists, expected = {}, []
        for (key, second), values in sorted(uploads.items(), key=lambda u: u[0]):
            before, kept = lists.get(key, (None, []))
            restarted = before is None or (second - before).total_seconds() > 10
            kept = ([] if restarted else kept) + values
            lists[key] = second, kept[-n:]
            expected.append((key, second, restarted, kept[-n:]))
        assert collect(state.activity_history(df, n=n, rows_per_chunk=rows_per_chunk)) == rows(expected)


def test_far_off_values_leave_chunks_even(spark):
    rng = random.Random(3)
    made = [(n, rng.randint(0, 3000) if n % 50 else 1709510400000 - n) for n in range(5000)]
    scan = OrderedScan(spark.createDataFrame(made, "seq long, timestamp long"), [], "timestamp", rows_per_chunk=200)
    sizes = [r["count"] for r in scan.rows.groupBy("_chunk").count().collect()]
    assert max(sizes) <= 400 and len(sizes) >= 20
    ends = scan.rows.groupBy("_chunk").agg(F.min("timestamp"), F.max("timestamp")).orderBy("_chunk").collect()
    assert all(a[2] < b[1] for a, b in zip(ends, ends[1:]))


def test_a_value_that_only_rises_alerts_each_interval(spark):
    made = [(n, "a", float(n), START + datetime.timedelta(seconds=n)) for n in range(1, 41)]
    df = spark.createDataFrame(made, "seq long, id string, temperature double, clock timestamp")
    fired = sorted((r.fired_at - START).seconds for r in state.rising_alerts(df).collect())
    assert fired == [11, 21, 31, 41]


def test_parts_of_a_scan_do_not_grow_with_the_input(spark):
    readings = spark.range(2_400_000).selectExpr("id AS seq", "concat('s', id % 997) AS id")
    scan = OrderedScan(readings, ["id"], "seq")
    sizes = [r["count"] for r in scan.rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2_400_000 and max(sizes) < 400_000


@pytest.mark.parametrize("cuts", [[5], [1, 4, 9, 16, 25], list(range(0, 2100, 3))])
def test_a_chunk_is_looked_up_by_halving(spark, cuts):
    found = spark.range(-2, 2110).select("id", chunk_of(F.col("id"), cuts).alias("chunk"))
    assert all(r.chunk == bisect.bisect_left(cuts, r.id) for r in found.collect())
    assert "filter(" not in str(chunk_of(F.col("id"), cuts))  # which would compare a value with every cut of a group


def test_rows_handled_together_meet_timers_in_order():
    made = namedtuple("Row", "id temperature clock")
    rows = [made("a", 1.0, 0), made("a", 2.0, None), made("a", 3.0, float("nan")), made("a", 4.0, 10), made("a", 3.0, 19), made("a", 5.0, 20), made("a", 5.0, 40)]
    logic = udf.RisingAlerts(10)
    once, apart = udf.KeyState(logic.open()), udf.KeyState(logic.open())
    assert udf.handle_rows(logic, once, "a", rows, 2) == [("a", 10), ("a", 30)]
    assert [out for row in rows for out in udf.handle_rows(logic, apart, "a", [row], 2)] == [("a", 10), ("a", 30)]
    assert once == apart and once.timers == apart.timers == set()


class Held:
    """A value state in memory."""

    def __init__(self):
        self.value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_user_aggregates_take_copies_in_a_batch_once():
    logic = keyed.StreamedAggregates("id", "temperature", "seq", udf.top2_table_aggregate(), [udf.average_function()], ["id", "temp", "rank", "avg"])
    logic.saved = Held()
    parts = [pd.DataFrame({"seq": [np.array([3, 1])], "temperature": [np.array([8.0, 1.0])]}),
             pd.DataFrame({"seq": [np.array([2, 3])], "temperature": [np.array([3.0, 8.0])]})]
    (out,) = logic.handleInputRows(("a",), iter(parts), None)
    assert out.values.tolist() == [["a", 8.0, 1, 4.0], ["a", 3.0, 2, 4.0]]


def test_user_logic_takes_copies_in_a_batch_once_and_in_order():
    class Seen(udf.KeyedProcess):
        def process(self, state, row):
            return [(row.seq, row.id)]

    logic = keyed.StreamedProcess(Seen(), "seq", ["seq", "id"])
    logic.key, logic.columns, logic.times, logic.row = "id", ["seq", "id"], [], namedtuple("Row", "seq id")
    logic.saved = Held()
    (out,) = logic.handleInputRows(("a",), iter([pd.DataFrame({"seq": [np.array([9, 4]), np.array([4, 5, 9])]})]), None)
    assert out.values.tolist() == [[4, "a"], [5, "a"], [9, "a"]]


@pytest.mark.parametrize("cuts", [[], [5.0], [1.0, 4.0, 9.0]])
def test_rows_fall_into_ranges_without_a_lookup_for_each_cut(spark, cuts):
    found = keyed._in_ranges(spark.range(-2, 20), "id", cuts, "part").collect()
    assert len(found) == 22 and all(r.part == bisect.bisect_right(cuts, r.id) for r in found)
