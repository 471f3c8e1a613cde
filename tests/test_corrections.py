"""Values at the edges: tiny averages, infinities, line ends, undeclared tables, repeated upserts, folder tables."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numeric import exact_average
from tidemark.operators.cdc import cdc_decode, cdc_initial, row_history
from tidemark.operators.state import jump_alerts, rising_alerts
from tidemark.operators import udf
from tidemark.plans.messages import rolling_min_of_files
from tidemark.sinks import files, stores
from tidemark.sources.files import read_lines
from tidemark.sources.messages import parse_messages
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import jobs


def test_average_keeps_small_values(spark):
    df = spark.createDataFrame([(1e-7,), (3e-7,), (None,)], "t double")
    assert df.agg(exact_average("t")).first()[0] == pytest.approx(2e-7, rel=1e-12)


def test_equal_infinities_are_no_jump(spark):
    rows = [(1, "a", float("inf")), (2, "a", float("inf")), (3, "a", 0.0)]
    got = jump_alerts(spark.createDataFrame(rows, "seq long, id string, temperature double")).collect()
    assert [r.seq for r in got] == [3]


def test_fields_with_a_line_end_are_rejected(spark):
    values = ["a,1,2.5", "a,1\n,2.5", "a,1,2.5\n"]  # made-up messages
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    assert [r.offset for r in parse_messages(df).collect()] == [0]


def test_second_upsert_changes_the_table_and_a_replay_does_not(spark, scratch):
    write = lambda temp, **v: stores.upsert_table(spark, spark.createDataFrame([("a", temp)], "id string, temp double"), f"{scratch}/t", **v)
    assert write(1.0).first().temp == 1.0
    assert write(2.0).first().temp == 2.0
    assert write(3.0, version=2).first().temp == 2.0


def test_undeclared_table_keeps_its_rows(spark):
    envelope = '{"before": null, "after": {"n": %d}, "op": "c", "ts_ms": "soon"}'  # made-up records
    records = [(i, "s.db.other", envelope % i) for i in range(5)]
    records += [(8, "s.db.other", envelope % 8 + " rest"), (9, "s.db.other", envelope % 9 + envelope % 9)]
    changes = cdc_decode(spark.createDataFrame(records, "seq long, topic string, value string"))
    assert sorted(r.seq for r in changes.collect()) == [0, 1, 2, 3, 4]
    assert cdc_initial(changes, 10).count() == 5


def test_stream_reads_a_table_of_part_files_and_no_other(spark, sf001, scratch):
    readings = read_table(spark, sf001, "readings").limit(500)
    readings.repartition(3).write.parquet(f"{scratch}/readings.parquet")
    readings.write.parquet(f"{scratch}/readings_old.parquet")
    rows = stream_table(spark, scratch, "readings")
    query = rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").agg(F.count("*")).first()[0] == 500


def test_lines_of_several_files_keep_their_order(spark, tmp_path):
    (tmp_path / "b.txt").write_text("b1\nb2\n" + "long " * 400)
    (tmp_path / "a.txt").write_text("a1\r\na2\n\na4")
    lines = read_lines(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r.value.strip()[:4] for r in lines] == ["a1", "a2", "", "a4", "b1", "b2", "long"]
    assert [r.seq for r in lines] == list(range(7))


def test_csv_files_keep_every_text(spark, scratch):
    texts = ["", None, "a\nb", "a\r\nb", 'say "x"', 'back\\', 'both\\"', " pad ", "x,y", "NaN", "null"]
    df = spark.createDataFrame([(t, float(i)) for i, t in enumerate(texts)], "id string, temperature double")
    files.csv_sink(df, f"{scratch}/out")
    back = files.read_csv_folder(spark, f"{scratch}/out", "id STRING, temperature DOUBLE").orderBy("temperature")
    assert [r.id for r in back.collect()] == texts


def test_file_job_keeps_rejected_lines_with_their_reason(spark, tmp_path):
    (tmp_path / "1.txt").write_text("a,5,2.5\nnoise\nb,6,1\n")  # made-up readings
    (tmp_path / "2.txt").write_text("a,4,3.5\na,x,9\na,7,-1\n")
    got = rolling_min_of_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("a", 4, 2.5), ("a", 5, 2.5), ("a", 7, -1.0), ("b", 6, 1.0)]


def test_rejected_rows_are_stored_with_the_accepted_ones(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "fields"), (3, None)], "n int, reason string")
    accepted, rejected = files.store_apart(df, "reason", f"{scratch}/apart")
    assert sorted(r.n for r in accepted.collect()) == [1, 3]
    assert [tuple(r) for r in rejected.collect()] == [(2, "fields")]
    empty, none = files.store_apart(df.where("n > 3"), "reason", f"{scratch}/empty")
    assert empty.columns == ["n", "reason"] and empty.count() == none.count() == 0


def test_user_aggregate_takes_a_column_or_partial_results(spark):
    rows = [("a", 1.0, 0), ("a", 2.0, 1), ("a", None, 1), ("b", float("nan"), 0), ("c", None, 0)]
    df = spark.createDataFrame(rows, "id string, temperature double, part int")
    df.createOrReplaceTempView("values_to_average")
    partial, average = udf.average_function().register(spark, "avg_of")
    by_sql = spark.sql("SELECT id, avg_of(temperature) AS t FROM values_to_average GROUP BY id")
    by_column = df.groupBy("id").agg(average("temperature").alias("t"))
    in_parts = df.groupBy("id", "part").agg(partial("temperature").alias("p")).groupBy("id").agg(average("p").alias("t"))
    for result in (by_sql, by_column, in_parts):
        assert {r.id: str(r.t) for r in result.collect()} == {"a": "1.5", "b": "nan", "c": "None"}


def test_row_history_follows_updates_key_changes_and_deletes(spark):
    def record(seq, op, before, after, key):  # made-up records
        value = json.dumps({"before": before, "after": after, "op": op, "ts_ms": seq})
        return seq, "s.db.t", json.dumps({"id": key}), value, datetime.datetime(2024, 1, 1, 0, 0, seq)

    one, two, moved = {"id": 1, "v": "x"}, {"id": 1, "v": "y"}, {"id": 2, "v": "y"}
    log = [record(1, "c", None, one, 1), record(2, "u", one, {"v": "x", "id": 1}, 1), record(3, "u", one, two, 1),
           record(4, "u", two, moved, 1), record(5, "d", moved, None, 2), record(6, "c", None, moved, 2)]
    df = spark.createDataFrame(log + log[:1], "seq long, topic string, key string, value string, ts timestamp")
    got = row_history(df).orderBy("from_seq").collect()
    assert [(r.pk, json.loads(r.row), r.from_seq, r.to_seq) for r in got] == [
        ('{"id":1}', one, 1, 3), ('{"id":1}', two, 3, 4), ('{"id":2}', moved, 4, 5), ('{"id":2}', moved, 6, None)]
    assert [(r.valid_from.second, r.valid_to and r.valid_to.second) for r in got] == [(1, 3), (3, 4), (4, 5), (6, None)]


def test_timers_of_user_logic_equal_the_built_in_alerts(spark, sf001):
    rows = read_table(spark, sf001, "readings").where("temperature IS NOT NULL").select("seq", "id", "temperature", "clock").distinct()
    got = udf.keyed_process(rows, "id", "seq", udf.RisingAlerts(), "id string, fired_at timestamp", clock="clock")
    expected = rising_alerts(read_table(spark, sf001, "readings")).select("id", "fired_at")
    assert expected.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_timers_and_state_last_from_batch_to_batch(spark, tmp_path):
    start = datetime.datetime(2024, 1, 1)
    rows = [(i, "a", float(t), start + datetime.timedelta(seconds=s)) for i, (t, s) in enumerate([(1, 0), (2, 5), (3, 20), (1, 25), (2, 26)])]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double, clock timestamp")
    run = lambda: jobs.keyed_process_stream(
        spark, f"{tmp_path}/in", udf.RisingAlerts(), "id string, fired_at timestamp", work=f"{tmp_path}/work", clock="clock")
    df.where("seq < 2").write.parquet(f"{tmp_path}/in/readings.parquet")
    assert run().count() == 0
    df.where("seq >= 1").write.parquet(f"{tmp_path}/in/readings-later.parquet")
    assert [r.fired_at for r in run().collect()] == [start + datetime.timedelta(seconds=10)]
