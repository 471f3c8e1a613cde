"""Change-capture operators on a small hand-built log."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates, cdc


def env(op, before=None, after=None):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 0})


def user(i, name, sex):
    return {"id": i, "name": name, "sex": sex}


# A small change log made up for the test: inserts, an update, a delete with its
# tombstone, a re-insert, a key change, a truncated record and a repeated record.
T0 = datetime.datetime(2024, 3, 4)
U = "srv.cdc_test.user_info"
O = "srv.shop.orders"
LOG = [
    (1, U, env("r", None, user("1001", "Ana", "f"))),
    (2, U, env("c", None, user("1002", "Bo", "m"))),
    (3, U, env("u", user("1001", "Ana", "f"), user("1001", "Anna", "f"))),
    (4, U, env("d", user("1002", "Bo", "m"), None)),
    (5, U, None),
    (6, U, env("c", None, user("1003", "Cy", None))),
    (7, U, env("c", None, user("1002", "Bo again", "m"))),
    (8, U, env("u", user("1003", "Cy", None), user("1004", " Cy ", None))),
    (9, U, '{"before":null,"after":{"id":"10'),
    (10, O, env("c", None, {"order_id": 7, "user_id": "1001", "amount": 12.5, "status": "new",
                             "created_at": "2024-01-01 08:00:00"})),
    (10, O, env("c", None, {"order_id": 7, "user_id": "1001", "amount": 12.5, "status": "new",
                             "created_at": "2024-01-01 08:00:00"})),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(s, t, "{}", v, T0) for s, t, v in LOG]
    return spark.createDataFrame(rows, "seq bigint, topic string, key string, value string, ts timestamp")


@pytest.fixture(scope="module")
def decoded(log):
    return cdc.cdc_decode(log)


def test_decode_skips_tombstones_and_quarantines_malformed(log, decoded):
    assert sorted(r.seq for r in decoded.collect()) == [1, 2, 3, 4, 6, 7, 8, 10]
    assert [r.seq for r in cdc.cdc_malformed(log).collect()] == [9]
    first = decoded.where("seq = 1").first()
    assert (first.db, first.table_name, first.op, first.before) == ("cdc_test", "user_info", "r", None)
    assert json.loads(first.after) == user("1001", "Ana", "f")


def test_select_tables(decoded):
    assert cdc.cdc_select_tables(decoded, ["shop"]).count() == 1
    assert cdc.cdc_select_tables(decoded, ["cdc_test", "shop"], ["shop.orders"]).count() == 1
    assert cdc.cdc_select_tables(decoded, ["SHOP"]).count() == 0


def test_change_json(decoded):
    out = {r.seq: json.loads(r.json) for r in cdc.cdc_to_json(decoded).collect()}
    assert out[6] == {"db": "cdc_test", "tableName": "user_info", "before": {}, "after": {"id": "1003", "name": "Cy"},
                      "op": "CREATE"}
    assert out[10]["after"]["amount"] == 12.5 and out[10]["after"]["order_id"] == 7
    assert out[4]["op"] == "DELETE" and out[4]["after"] == {}


def test_retract_stream_and_keyed_table(decoded):
    table = USER = cdc.CapturedTable("cdc_test", "user_info", "id STRING, name STRING, sex STRING", ("id",))
    stream = cdc.cdc_retract_stream(decoded, USER)
    assert [(r.seq, r.is_add) for r in stream.orderBy("seq", "is_add").collect()] == [
        (1, True), (2, True), (3, False), (3, True), (4, False), (6, True), (7, True), (8, False), (8, True)]
    final = {r.id: (r.name, r.sex) for r in cdc.cdc_table(decoded, table).collect()}
    assert final == {"1001": ("Anna", "f"), "1002": ("Bo again", "m"), "1004": (" Cy ", None)}
    folded = {r.id: (r.name, r.sex) for r in aggregates.fold_retractions(stream, ["id"]).collect()}
    assert folded == final


def test_initial_and_latest_offset(decoded):
    later = cdc.cdc_from_offset(decoded, 4)
    assert sorted(r.seq for r in later.collect()) == [6, 7, 8, 10]
    init = cdc.cdc_initial(decoded, 4, {"cdc_test.user_info": ["id"], "shop.orders": ["order_id"]})
    snap = init.where(F.col("seq").isNull()).collect()
    assert [(r.op, json.loads(r.after)["name"]) for r in snap] == [("r", "Anna")]
    assert init.where(F.col("seq").isNotNull()).count() == 4


def test_local_time_to_utc(decoded, spark):
    out = cdc.cdc_normalize_time(decoded, {"shop.orders": "created_at"}).first()
    assert out.local_time == "2024-01-01 08:00:00"
    assert out.utc_time == datetime.datetime(2024, 1, 1, 0, 0)
