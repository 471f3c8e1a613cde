"""Text and CSV sources, topic encoders and the hash sink: round trips on small inputs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.sinks import files, stores, topics
from tidemark.sources import files as sources

# Lines in the format of the sensor sample file; the last two are malformed on purpose.
LINES = ["sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4,extra", " sensor_7,1547718202, 6.7", "sensor_9,1547718205", "sensor_x,12ab,1.0"]


@pytest.fixture()
def text_file(scratch):
    path = f"{scratch}/sensor.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(LINES))
    return path


def test_read_lines_keeps_line_order(spark, text_file):
    lines = sources.read_lines(spark, text_file).orderBy("seq").collect()
    assert [r.value for r in lines] == LINES


def test_parse_readings_lenient_and_strict(spark, text_file):
    lines = sources.read_lines(spark, text_file)
    parsed = sources.parse_readings(lines, strict=False).orderBy("seq").collect()
    lenient = [(r.id, r.timestamp, r.temperature) for r in parsed]
    assert lenient[1] == ("sensor_6", 1547718201, 15.4)
    assert lenient[2] == (" sensor_7", 1547718202, 6.7)
    assert lenient[3][2] is None and lenient[4][1] is None
    with pytest.raises(PySparkException):
        sources.parse_readings(lines, strict=True).collect()
    good = lines.where(F.col("value").isin(LINES[:3]))
    assert sources.parse_readings(good, strict=True).count() == 3


def test_csv_table_registers_a_view(spark, scratch):
    path = f"{scratch}/good.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(LINES[:1] + LINES[2:3]))
    sources.csv_table(spark, path, name="sensor_csv")
    rows = spark.sql("SELECT id, temperature FROM sensor_csv ORDER BY timestamp").collect()
    assert [(r.id, r.temperature) for r in rows] == [("sensor_1", 35.8), (" sensor_7", 6.7)]


READINGS = [(1, "sensor_1", 1, 35.8), (2, " odd,id", 2, float("nan")), (3, 'q"uote', 3, None), (4, "传感器", 4, 1e6)]


def test_csv_sink_round_trip(spark, scratch):
    df = spark.createDataFrame(READINGS, "seq bigint, id string, timestamp bigint, temperature double")
    files.csv_sink(df.select("id", "temperature"), f"{scratch}/out")
    back = files.read_csv_folder(spark, f"{scratch}/out", "id STRING, temperature DOUBLE").collect()
    got = sorted((r.id, "NaN" if r.temperature != r.temperature else r.temperature) for r in back if r.id)
    want = sorted((i, "NaN" if t != t else t) for _, i, _, t in READINGS)
    assert got == want


def test_topic_messages(spark):
    df = spark.createDataFrame(READINGS, "seq bigint, id string, timestamp bigint, temperature double")
    text = {r.seq: r.value for r in topics.reading_messages(df).collect()}
    assert text[1] == "SensorReading(sensor_1,1,35.8)" and text[2] == "SensorReading( odd,id,2,NaN)"
    assert text[4] == "SensorReading(传感器,4,1000000.0)"
    csv = topics.csv_messages(df)
    back = csv.select("seq", F.from_csv("value", "id STRING, temperature DOUBLE",
                                        {"ignoreLeadingWhiteSpace": "false", "escape": '"'}).alias("r")).collect()
    parsed = {r.seq: (r.r.id, r.r.temperature) for r in back}
    assert parsed[2][0] == " odd,id" and parsed[3] == ('q"uote', None) and parsed[1] == ("sensor_1", 35.8)


def test_hash_sink_keeps_last_write(spark, scratch):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", 850.0), (3, "b", float("nan")), (4, "b", None)],
                               "seq bigint, id string, temperature double")
    contents = stores.last_write_per_field(df, "sensor_temp")
    stored = {r.field: r.value for r in stores.write_hash(spark, contents, f"{scratch}/h").collect()}
    assert stored == {"a": "850.0", "b": "NaN"}


def test_project_union_and_sql_over_view(spark):
    from tidemark.operators import transforms

    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", 31.0)], "seq bigint, id string, temperature double")
    renamed = transforms.project(df, {"id": "sensor", "temperature": "temp"})
    assert renamed.columns == ["sensor", "temp"]
    assert transforms.union_all(df, df).count() == 4
    hot = transforms.sql_over_view(spark, df, "readings_view", "SELECT id FROM readings_view WHERE temperature > 30")
    assert [r.id for r in hot.collect()] == ["b"]
    tags = transforms.split_select(df, ["high"])
    assert [r.seq for r in tags.collect()] == [2]


def test_topic_csv_source_decodes_binary_messages(spark):
    from tidemark.sources.messages import topic_csv_source

    raw = spark.createDataFrame([(0, 5, bytearray(b"k"), bytearray(b"sensor_1,1547718199,35.8"))],
                                "partition int, offset bigint, key binary, value binary")
    row = topic_csv_source(raw).first()
    assert (row.partition, row.offset, row.key, row.id, row.timestamp, row.temperature) == (
        0, 5, "k", "sensor_1", 1547718199, 35.8)


def test_bulk_actions_and_merge_text(spark):
    import json

    docs = stores.documents(spark.createDataFrame([("sensor_1", 38.8)], "id string, temperature double"))
    action, body = stores.bulk_upsert_actions(docs, "sensor").first().action.split("\n")
    assert json.loads(action) == {"update": {"_index": "sensor", "_id": "sensor_1"}}
    assert json.loads(body) == {"doc": {"id": "sensor_1", "temperature": 38.8}, "doc_as_upsert": True}
    sql = stores.standard_merge("temp_store", "temp_store_staging", ["id"], ["id", "temp"])
    assert sql.startswith("MERGE INTO temp_store t USING temp_store_staging s ON t.id = s.id")
    assert "UPDATE SET temp = s.temp" in sql and "INSERT (id, temp) VALUES (s.id, s.temp)" in sql


def test_stream_lines_reads_landing_folder(spark, scratch):
    import os

    from tidemark.streaming.batches import run_available

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, chunk in enumerate([LINES[:2], LINES[2:3]]):
        with open(f"{landing}/part-{i}.txt", "w") as fh:
            fh.write("\n".join(chunk))
    lines = sources.stream_lines(spark, landing)
    parsed = sources.parse_readings(lines, strict=False)
    query = (parsed.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    run_available(query)
    got = sorted((r.id, r.temperature) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(" sensor_7", 6.7), ("sensor_1", 35.8), ("sensor_6", 15.4)]


def test_keyed_table_rewrites_only_touched_buckets(spark, scratch):
    from tidemark.sinks.keyed_table import KeyedTable

    table = KeyedTable(spark, f"{scratch}/kt", ["id"], buckets=8)
    base = spark.createDataFrame([(f"k{i}", float(i)) for i in range(40)], "id string, temp double")
    assert table.commit(base, 0)
    before = table._manifest(0)["buckets"]
    update = spark.createDataFrame([("k3", 99.0)], "id string, temp double")
    gone = spark.createDataFrame([("k5",)], "id string")
    assert table.merge(update, 1, deletes=gone)
    assert not table.merge(update, 1)  # a replayed version changes nothing
    after = table._manifest(1)["buckets"]
    changed = {b for b in after if after[b] != before.get(b)} | (set(before) - set(after))
    assert 1 <= len(changed) <= 2 < len(before)
    rows = {r.id: r.temp for r in table.read().collect()}
    assert rows["k3"] == 99.0 and "k5" not in rows and len(rows) == 39
    ordered = KeyedTable(spark, f"{scratch}/ko", ["id"], order="pos", deleted="dead", buckets=4)
    ordered.commit(spark.createDataFrame([("a", 5, True)], "id string, pos int, dead boolean"), 0)
    ordered.merge(spark.createDataFrame([("a", 3, False)], "id string, pos int, dead boolean"), 1)
    assert ordered.read().count() == 0  # an older change cannot revive a deleted row
