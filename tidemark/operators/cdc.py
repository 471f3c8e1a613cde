"""Change data capture: decode change envelopes and build tables from them.

Input records carry a log position, a ``<server>.<database>.<table>`` topic
and a JSON envelope ``{"before", "after", "op", "ts_ms"}`` as written by
log-based capture connectors.  Images stay JSON object text until a typed
table is asked for, so one decoder serves every captured table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored

ENVELOPE = "struct<before:string,after:string,op:string,_corrupt:string>"
OPS = ("r", "c", "u", "d")
# Operation names used in the JSON change text.
OP_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
DECODED = ["seq", "db", "table_name", "op", "before", "after"]


def _envelope(value: Column) -> Column:
    return F.from_json(value, ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})


def _valid(env: Column, value: Column) -> Column:
    """A complete JSON object, and nothing after it, whose op is one of r, c, u, d."""
    # from_json stops at the object's end and takes single quotes; a list of one holds neither.
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    valid = (
        env.isNotNull()
        & env["_corrupt"].isNull()
        & env["op"].isin(*OPS)
        & F.startswith(F.ltrim(value), F.lit("{"))
        & listed.isNotNull()
        & F.try_variant_get(listed, "$[1]", "string").isNull()
        & F.regexp_like(value, F.lit(r"\}\s*\z"))
    )
    return F.coalesce(valid, F.lit(False))


def cdc_split(records: DataFrame, seq: str = "seq", topic: str = "topic", value: str = "value",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every non-tombstone record once (copies share ``seq``) and flag validity.

    A stream must bring each record once already.
    """
    rows = records.where(F.col(value).isNotNull()).select(seq, topic, value, *keep)
    if not rows.isStreaming:
        rows = rows.distinct()
    env = _envelope(F.col(value))
    return rows.select(seq, topic, value, *keep, env.alias("_env")).withColumn("_ok", _valid(F.col("_env"), F.col(value)))


def cdc_decode(records: DataFrame, seq: str = "seq", topic: str = "topic", value: str = "value",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw change feed as ``(seq, db, table_name, op, before, after)``.

    Tombstones (null value) are skipped; malformed envelopes go to
    :func:`cdc_malformed` instead.  Database and table are the second and
    third dot-separated parts of the topic.
    """
    return changes_of(cdc_split(records, seq, topic, value, keep).where(F.col("_ok")), seq, topic, keep)


def changes_of(parsed: DataFrame, seq: str = "seq", topic: str = "topic", keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid rows of :func:`cdc_split` as changes."""
    parts = F.split(F.col(topic), r"\.", -1)
    return parsed.select(
        F.col(seq).alias("seq"),
        F.get(parts, 1).alias("db"),
        F.get(parts, 2).alias("table_name"),
        F.col("_env.op").alias("op"),
        F.col("_env.before").alias("before"),
        F.col("_env.after").alias("after"),
        *keep,
    )


def cdc_malformed(records: DataFrame, seq: str = "seq", topic: str = "topic", value: str = "value") -> DataFrame:
    """Non-tombstone records that are not a complete change envelope (the quarantine)."""
    parsed = cdc_split(records, seq, topic, value).where(~F.col("_ok"))
    return parsed.select(F.col(seq).alias("seq"), F.col(topic).alias("topic"), F.col(value).alias("value"))


def cdc_select_tables(
    changes: DataFrame, databases: Sequence[str] = ("app_db",), tables: Sequence[str] | None = None
) -> DataFrame:
    """Changes of the listed databases and, when given, of the listed ``db.table`` names."""
    out = changes.where(F.col("db").isin(list(databases)))
    if tables is not None:
        out = out.where(F.concat_ws(".", "db", "table_name").isin(list(tables)))
    return out


def cdc_from_offset(changes: DataFrame, offset: int) -> DataFrame:
    """Start-up at an offset: only changes strictly after the log position."""
    return changes.where(F.col("seq") > F.lit(offset))


def offset_at(records: DataFrame, instant: str, seq: str = "seq", ts: str = "ts") -> int | None:
    """The largest log position captured at or before ``instant`` (UTC text)."""
    row = records.where(F.col(ts) <= F.to_timestamp(F.lit(instant))).agg(F.max(seq).alias("o")).first()
    return row["o"]


def _image_key(image: Column, tables: Column, primary_keys: Mapping[str, Sequence[str]]) -> Column:
    """Primary key of an image as canonical text, per ``db.table``."""
    branches = None
    for name, cols in primary_keys.items():
        key = F.to_json(F.struct(*[F.get_json_object(image, f"$.{c}").alias(c) for c in cols]))
        branches = (F.when(tables == name, key) if branches is None else branches.when(tables == name, key))
    # Rows of a table without a declared key are told apart by all their values.
    return branches.otherwise(image) if branches is not None else image


def expand_images(changes: DataFrame) -> DataFrame:
    """Retract-stream rows: r/c add ``after``; u retracts ``before`` then adds ``after``; d retracts ``before``."""
    op = F.col("op")
    items = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("before").alias("image"), op.isin("u", "d").alias("_keep")),
        F.struct(F.lit(True).alias("is_add"), F.col("after").alias("image"), op.isin("r", "c", "u").alias("_keep")),
    )
    others = [c for c in changes.columns if c not in ("before", "after")]
    return changes.select(*others, F.inline(F.filter(items, lambda i: i["_keep"] & i["image"].isNotNull()))).drop("_keep")


def latest_images(expanded: DataFrame, key: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``, key): the image of the last expanded row, when it is an addition.

    The last row is that with the largest (seq, is_add): a retraction sorts
    before the addition of the same record.
    """
    last = F.max_by(F.struct("is_add", "image", "seq"), F.struct("seq", "is_add"))
    folded = expanded.withColumn("_key", key).groupBy(*by, "_key").agg(last.alias("_last"))
    return folded.where(F.col("_last.is_add")).select(*by, F.col("_last.image").alias("image"), F.col("_last.seq").alias("seq"))


DEFAULT_PRIMARY_KEYS = {
    "app_db.user_info": ["id"],
    "app_db.orders": ["order_id"],
    "ops_db.device": ["device_id"],
}


def cdc_initial(
    changes: DataFrame, offset: int, primary_keys: Mapping[str, Sequence[str]] = DEFAULT_PRIMARY_KEYS
) -> DataFrame:
    """Start-up mode ``initial`` at ``offset``.

    Every row existing at the offset, once, as op ``r`` with a null ``before``
    and a null ``seq``; then every change after the offset unchanged.
    """
    upto = changes.where(F.col("seq") <= F.lit(offset))
    name = F.concat_ws(".", "db", "table_name")
    expanded = expand_images(upto)
    snapshot = latest_images(expanded, _image_key(F.col("image"), name, primary_keys), ["db", "table_name"])
    snap = snapshot.select(
        F.lit(None).cast("bigint").alias("seq"), "db", "table_name", F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"), F.col("image").alias("after"),
    )
    return snap.unionByName(cdc_from_offset(changes, offset).select(*DECODED))


def _quoted(text: Column) -> Column:
    """A string as a JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def image_json(image: Column) -> Column:
    """An image as JSON object text without its null columns; ``{}`` when absent.

    Value types come from parsing the image as variants; numbers keep the
    captured text (a variant would print ``30.0`` as ``30``), strings are
    re-quoted and nested values re-serialised.
    """
    texts = F.from_json(image, "map<string,string>")
    values = F.map_filter(F.from_json(image, "map<string,variant>"), lambda k, v: ~F.is_variant_null(v))

    def entry(e):
        printed = F.to_json(e["value"])
        # A JSON number is the only value whose text starts with a sign or a digit.
        number = F.regexp_like(printed, F.lit("^[-0-9]"))
        text = F.when(number, F.element_at(texts, e["key"])).otherwise(printed)
        return F.concat(_quoted(e["key"]), F.lit(":"), text)

    body = F.concat(F.lit("{"), F.array_join(F.transform(F.map_entries(values), entry), ","), F.lit("}"))
    return F.coalesce(body, F.lit("{}"))


def cdc_to_json(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON text per change: ``db``, ``tableName``, ``before``, ``after``, ``op``.

    Works for any table schema (see :func:`image_json`).  A missing image is
    ``{}``, null columns are left out and ``op`` is spelled out (READ, CREATE,
    UPDATE, DELETE).
    """
    op_name = F.create_map(*[x for k, v in OP_NAMES.items() for x in (F.lit(k), F.lit(v))])[F.col("op")]
    doc = F.concat(
        F.lit('{"db":'), _quoted(F.col("db")),
        F.lit(',"tableName":'), _quoted(F.col("table_name")),
        F.lit(',"before":'), image_json(F.col("before")),
        F.lit(',"after":'), image_json(F.col("after")),
        F.lit(',"op":'), _quoted(op_name),
        F.lit("}"),
    )
    return changes.select("seq", doc.alias("json"), *keep)


@dataclass(frozen=True)
class CapturedTable:
    """A captured table declared with a schema and a primary key."""

    db: str
    table: str
    schema: str  # DDL, e.g. "id STRING, name STRING, sex STRING"
    primary_key: tuple[str, ...]

    @property
    def qualified(self) -> str:
        return f"{self.db}.{self.table}"

    def select(self, changes: DataFrame) -> DataFrame:
        return changes.where((F.col("db") == self.db) & (F.col("table_name") == self.table))

    def typed(self, image: Column) -> Column:
        return F.from_json(image, self.schema)

    def columns(self, spark: SparkSession) -> list[str]:
        from pyspark.sql.types import _parse_datatype_string

        return [f.name for f in _parse_datatype_string(self.schema).fields]


USER_INFO = CapturedTable("app_db", "user_info", "id STRING, name STRING, sex STRING", ("id",))
ORDERS = CapturedTable(
    "app_db", "orders",
    "order_id BIGINT, user_id STRING, amount DOUBLE, status STRING, created_at STRING", ("order_id",),
)
DEVICE = CapturedTable("ops_db", "device", "device_id STRING, site STRING, model STRING, installed_at STRING", ("device_id",))


def cdc_retract_stream(changes: DataFrame, table: CapturedTable = USER_INFO) -> DataFrame:
    """The captured table's changes as ``(seq, is_add, <columns>)``, retraction first."""
    rows = expand_images(table.select(changes))
    typed = rows.select("seq", "is_add", table.typed(F.col("image")).alias("_row"))
    return typed.select("seq", "is_add", "_row.*")


def cdc_table(changes: DataFrame, table: CapturedTable = USER_INFO) -> DataFrame:
    """Materialise the captured table: per primary key, the last expanded row decides.

    An update that changes the key retracts the old key and adds the new
    one; a re-insert after a delete brings the row back.
    """
    rows = expand_images(table.select(changes)).select("seq", "is_add", table.typed(F.col("image")).alias("_row"))
    key = F.struct(*[F.col(f"_row.{k}") for k in table.primary_key])
    last = F.max_by(F.struct("is_add", "_row"), F.struct("seq", "is_add"))
    folded = rows.groupBy(key.alias("_key")).agg(last.alias("_last"))
    return folded.where(F.col("_last.is_add")).select("_last._row.*")


def _canonical(text: Column) -> Column:
    """JSON text without spaces, object keys in order, so that equal values have equal texts."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def keyed_images(changes: DataFrame) -> DataFrame:
    """Changes of any tables as images added to and taken from them, with the row's primary key ``pk`` as JSON text.

    ``changes`` carry the record's ``key``, which names the primary-key
    columns; without a key all columns serve.
    """
    rows = expand_images(changes)
    columns = F.from_json("image", "map<string,variant>")
    names = F.coalesce(F.json_object_keys("key"), F.map_keys(columns))
    pk = _canonical(F.to_json(F.map_filter(columns, lambda name, _: F.array_contains(names, name))))
    return rows.withColumn("pk", pk)


def _with_chunk(keys: DataFrame, chunks: DataFrame) -> DataFrame:
    """``keys`` (``db, table_name, pk``) with the positions ``low`` and ``high`` of the chunk that covers each.

    Keys and chunk starts are put in order together, range by range, and each
    key takes the last start before it; a range begins with the last start of
    the ranges before.  Keys of a table without chunks get nulls.
    """
    names = ["db", "table_name", "pk"]
    start = F.struct("db", "table_name", "low", "high")
    marks = chunks.select("db", "table_name", F.col("first").alias("pk"), start.alias("start"))
    order = [*names, F.col("start").isNull()]  # a key equal to a chunk's start belongs to it
    both = keys.select(*names).distinct().withColumn("start", F.lit(None).cast(marks.schema["start"].dataType)).unionByName(marks)
    dealt = stored(both.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "snapshot_keys")
    last = F.max_by("start", F.when(F.col("start").isNotNull(), F.struct(*names)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    carried = dealt.groupBy("part").agg(last.alias("last")).select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = F.last("start", ignorenulls=True).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = dealt.withColumn("within", within).where("start IS NULL").join(F.broadcast(carried), "part").withColumn("chunk", F.coalesce("within", "carried"))
    own = (F.col("chunk.db") == F.col("db")) & (F.col("chunk.table_name") == F.col("table_name"))
    return found.select(*names, F.when(own, F.col("chunk.low")).alias("low"), F.when(own, F.col("chunk.high")).alias("high"))


def live_snapshot(chunks: DataFrame, rows: DataFrame, log: DataFrame) -> DataFrame:
    """Start-up on running tables: a snapshot read in key chunks joined to the change log, without gap or repeat.

    A chunk ``(db, table_name, first, low, high)`` covers the keys from ``first``
    up to the next chunk's in the order of their texts; a table's first chunk
    starts at the empty text.  Its ``rows`` ``(db, table_name, pk, row)`` were read
    while the log went from position ``low`` to ``high``, so nobody knows which
    changes between the two they show.  The ``log`` does: its changes between
    the two replace what was read.  Log and snapshot thus meet at ``high``.

    Returns ``(seq, db, table_name, pk, is_read, is_add, row)``: each row that existed at
    its chunk's ``high`` once as a read, then every later change of the log.
    """
    names = ["db", "table_name", "pk"]
    images = keyed_images(cdc_decode(log, keep=("key",))).select(*names, "seq", "is_add", F.col("image").alias("row"))
    read = rows.select(*names, F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("is_add"), "row")
    both = stored(images.unionByName(read), "snapshot_changes")
    placed = both.join(_with_chunk(both, chunks), names)
    met = placed.where(F.col("seq").isNull() | ((F.col("seq") > F.col("low")) & (F.col("seq") <= F.col("high"))))
    latest = F.max_by(F.struct("is_add", "row"), F.struct(F.coalesce("seq", "low").alias("at"), "is_add"))
    existing = met.groupBy(*names).agg(latest.alias("l"), F.max("high").alias("seq")).where("l.is_add")
    later = placed.where(F.col("high").isNull() | (F.col("seq") > F.col("high")))
    columns = ["seq", *names, "is_read", "is_add", "row"]
    return existing.select("*", F.lit(True).alias("is_read"), "l.*").select(*columns).unionByName(
        later.withColumn("is_read", F.lit(False)).select(*columns))


def present_rows(events: DataFrame) -> DataFrame:
    """``(db, table_name, pk, row)`` for every row that exists after the events of :func:`live_snapshot`."""
    last = F.max_by(F.struct("is_add", "row"), F.struct("seq", "is_add"))
    return events.groupBy("db", "table_name", "pk").agg(last.alias("l")).where("l.is_add").select("db", "table_name", "pk", F.col("l.row").alias("row"))


def row_history(records: DataFrame) -> DataFrame:
    """Every version of every captured row, with the log positions and times between which it was valid.

    An update that changes nothing starts no version, one that changes the
    primary key ends the old row, and a row that still exists has no end.
    """
    rows = keyed_images(cdc_decode(records, keep=("key", "ts")))
    rows = rows.select("db", "table_name", "pk", "seq", "ts", "is_add", "image",
                       F.when(F.col("is_add"), _canonical(F.col("image"))).alias("_state"))
    log = Window.partitionBy("db", "table_name", "pk").orderBy("seq", "is_add")
    # An update retracts and adds under one position; only the later of the two counts.
    rows = rows.withColumn("_next", F.lead("seq").over(log)).where(~F.col("seq").eqNullSafe(F.col("_next")))
    rows = rows.withColumn("_before", F.lag("_state").over(log)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return rows.select(
        "db", "table_name", "pk", F.col("image").alias("row"), F.col("seq").alias("from_seq"),
        F.lead("seq").over(log).alias("to_seq"), F.col("ts").alias("valid_from"), F.lead("ts").over(log).alias("valid_to"),
        "is_add",
    ).where("is_add").drop("is_add")


def local_to_utc(text: Column, zone: str = "Asia/Shanghai") -> Column:
    """The instant at which a wall clock in ``zone`` shows ``text`` (``yyyy-MM-dd HH:mm:ss``)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" "), F.lit(zone)), F.lit("yyyy-MM-dd HH:mm:ss VV"))


TIME_COLUMNS = {"app_db.orders": "created_at", "ops_db.device": "installed_at"}


def cdc_normalize_time(
    changes: DataFrame, columns: Mapping[str, str] = TIME_COLUMNS, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Server-local datetime texts of after images as UTC instants."""
    name = F.concat_ws(".", "db", "table_name")
    rows = changes.where(name.isin(list(columns)) & F.col("after").isNotNull())
    branches = None
    for table, column in columns.items():
        text = F.get_json_object(F.col("after"), f"$.{column}")
        branches = F.when(name == table, text) if branches is None else branches.when(name == table, text)
    rows = rows.select("seq", "table_name", branches.alias("local_time"))
    return rows.select("seq", "table_name", "local_time", local_to_utc(F.col("local_time"), zone).alias("utc_time"))
