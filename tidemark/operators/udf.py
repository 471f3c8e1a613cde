"""User-defined functions: scalar, table, aggregate, table-aggregate and keyed process.

These let a user plug in Python logic.  Scalar and aggregate functions run
on Arrow batches (pandas UDFs).  Aggregates are two-phase: the user's
accumulator runs per (key, chunk of arrival order), and a merge step
combines the partial accumulators per key, so no key's rows meet in a single
Python call.  Keyed processes stream each partition's rows in key and order
without collecting a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
import json
import pickle
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf, udtf

from tidemark.operators.ordered import CHUNK, DEFAULT_ROWS_PER_CHUNK, chunk_cuts, chunk_of
from tidemark.session import ship_package


# ---------------------------------------------------------------- scalar


def scalar_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register ``fn`` (Series in, Series out) for SQL under ``name``; return the column function."""

    ship_package(spark)

    def call(values: pd.Series) -> pd.Series:
        return fn(values)

    f = pandas_udf(call, return_type)
    spark.udf.register(name, f)
    return f


class ScaledHash:
    """Scalar function: the JVM string hash times ``factor`` minus 10000, in 32-bit arithmetic."""

    def __init__(self, factor: int = 23, offset: int = -10000):
        self.factor = factor
        self.offset = offset

    def __call__(self, ids: pd.Series) -> pd.Series:
        return ids.map(self._one).astype("Int32")

    def _one(self, s: Any):
        if s is None or (isinstance(s, float) and np.isnan(s)):
            return None
        # ASCII bytes are the UTF-16 units; texts are mostly short, for which a plain loop takes less time than arrays.
        units = s.encode() if s.isascii() else map(int, np.frombuffer(s.encode("utf-16-le"), dtype="<u2"))
        h = 0
        for unit in units:
            h = (31 * h + unit) & 0xFFFFFFFF
        v = (h * self.factor + self.offset) & 0xFFFFFFFF
        return v - (1 << 32) if v >= (1 << 31) else v


# ---------------------------------------------------------------- table


class SplitWords:
    """Table function: pieces of a string split on a literal separator, with UTF-16 lengths.

    Trailing empty pieces are dropped, as JVM ``split`` does.
    """

    def eval(self, text: str | None, separator: str):
        if text is None:
            return
        pieces = text.split(separator)
        while pieces and pieces[-1] == "" and text != "":
            pieces.pop()
        for i, piece in enumerate(pieces):
            yield i + 1, piece, len(piece.encode("utf-16-be")) // 2


def table_function(spark: SparkSession, name: str, cls: type, schema: str):
    """Register a table function class (``eval`` yields rows) for lateral use in SQL."""
    ship_package(spark)
    f = udtf(cls, returnType=schema)
    spark.udtf.register(name, f)
    return f


# ---------------------------------------------------------------- aggregate


class AggregateFunction:
    """A user aggregate: ``create() -> acc``, ``accumulate(acc, v) -> acc``,
    ``merge(acc, acc) -> acc`` and ``result(acc) -> float``.

    Accumulators are lists of floats, passed between tasks as JSON text.
    Nulls are not accumulated; NaN is.
    """

    def __init__(self, create, accumulate, merge, result):
        self.create, self.accumulate, self.merge, self.result = create, accumulate, merge, result

    def register(self, spark: SparkSession, name: str):
        """Register ``<name>`` and ``<name>_partial`` for SQL; return their column functions, partial first.

        ``<name>`` takes a column of numbers, all values of a group in one task.
        For groups too large for that, ``<name>_partial`` gives the
        accumulator of a part of a group, and ``<name>`` takes those as well.
        """
        create, accumulate, merge, result = self.create, self.accumulate, self.merge, self.result
        ship_package(spark)

        def folded(values: pa.Array) -> list:
            acc = create()
            parts = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
            for v in values.drop_null().to_pylist():
                acc = merge(acc, json.loads(v)) if parts else accumulate(acc, float(v))
            return acc

        @arrow_udf("string")
        def partial(values: pa.Array) -> str:
            return json.dumps([float(x) for x in folded(values)])

        @arrow_udf("double")
        def final(values: pa.Array) -> float:
            return result(folded(values))

        spark.udf.register(f"{name}_partial", partial)
        spark.udf.register(name, final)
        return partial, final


def average_function() -> AggregateFunction:
    """The average as a user aggregate keeping a sum and a count."""
    return AggregateFunction(
        create=lambda: [0.0, 0.0],
        accumulate=lambda acc, v: [acc[0] + v, acc[1] + 1.0],
        merge=lambda a, b: [a[0] + b[0], a[1] + b[1]],
        result=lambda acc: acc[0] / acc[1] if acc[1] else None,
    )


def chunked(df: DataFrame, order: str, rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_chunk``, a range of ``order`` holding about ``rows_per_chunk`` rows."""
    cuts = chunk_cuts(df, order, rows_per_chunk)
    return df.withColumn(CHUNK, F.lit(0).cast("bigint") if cuts is None else chunk_of(F.col(order), cuts))


# ---------------------------------------------------------------- table aggregate


class TableAggregate:
    """A user table aggregate: ``create``, ``accumulate``, ``merge`` and ``emit(acc) -> rows``."""

    def __init__(self, create, accumulate, merge, emit, schema: str):
        self.create, self.accumulate, self.merge, self.emit = create, accumulate, merge, emit
        self.schema = schema


def top2_table_aggregate() -> TableAggregate:
    """Two slots holding the highest and the second highest distinct value.

    NaN compares false and is never accumulated; empty slots hold the lowest
    double and are emitted as they are.
    """
    low = -1.7976931348623157e308

    def accumulate(acc, v):
        first, second = acc
        if v > first:
            return [v, first]
        if first > v > second:
            return [first, v]
        return acc

    def merge(a, b):
        for v in b:
            if v != low:
                a = accumulate(a, v)
        return a

    return TableAggregate(
        create=lambda: [low, low],
        accumulate=accumulate,
        merge=merge,
        emit=lambda acc: [(acc[0], 1), (acc[1], 2)],
        schema="temp double, rank int",
    )


def table_aggregate(
    df: DataFrame,
    key: str,
    value: str,
    agg: TableAggregate,
    order: str = "seq",
    rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Apply a table aggregate per key: partial accumulators per (key, chunk), then merge and emit."""
    create, accumulate, merge, emit = agg.create, agg.accumulate, agg.merge, agg.emit
    key_type = dict(df.dtypes)[key]
    ship_package(df.sparkSession)

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for v in pdf[value]:
            acc = accumulate(acc, float(v))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "_acc": [list(map(float, acc))]})

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for a in pdf["_acc"]:
            acc = merge(acc, list(a))
        rows = list(emit(acc))
        out = pd.DataFrame(rows, columns=[f.strip().split()[0] for f in agg.schema.split(",")])
        out.insert(0, key, pdf[key].iloc[0])
        return out

    rows = chunked(df.where(F.col(value).isNotNull()).select(key, order, value), order, rows_per_chunk)
    parts = rows.groupBy(key, CHUNK).applyInPandas(partial, f"{key} {key_type}, _acc array<double>")
    return parts.groupBy(key).applyInPandas(final, f"{key} {key_type}, {agg.schema}")


# ---------------------------------------------------------------- reducer


def reduce_records(
    df: DataFrame, key: str, order: str, reducer: Callable[[dict, dict], dict], rows_per_chunk: int | None = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """One record per key: its rows folded in ``order`` by ``reducer(older, newer)``, which returns a record like its arguments.

    The reducer must be associative; it may care about the order.  Runs of
    consecutive rows are folded first, in parallel also within a key, and then
    their results in order.  Only one record per task is held.  Records are
    dicts of all columns, in which a null is None and NaN a number; rows that
    share ``order`` are copies and count once.
    """
    ship_package(df.sparkSession)

    def folded(group: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, record, last = None, None, None
            schema = None
            for batch in batches:
                schema, done = batch.schema, []
                for row in batch.to_pylist():
                    name = tuple(row[c] for c in group)
                    if record is None or name != current:
                        if record is not None:
                            done.append(record)
                        current, record = name, row
                    elif row[order] != last:
                        record = {**reducer(record, row), **dict(zip(group, name))}
                    last = row[order]
                yield pa.RecordBatch.from_pylist(done, schema=schema)
            if record is not None:
                yield pa.RecordBatch.from_pylist([record], schema=schema)

        return run

    def fold(rows: DataFrame, group: list[str], by: str) -> DataFrame:
        return rows.repartition(*group).sortWithinPartitions(*group, by).mapInArrow(folded(group), rows.schema)

    cuts = chunk_cuts(df, order, rows_per_chunk)
    if cuts is None:
        return fold(df, [key], order)
    return fold(fold(df.withColumn(CHUNK, chunk_of(F.col(order), cuts)), [key, CHUNK], order), [key], CHUNK).drop(CHUNK)


def latest_known(older: dict, newer: dict) -> dict:
    """Reducer that keeps each field's latest value that is not null."""
    return {name: older[name] if value is None else value for name, value in newer.items()}


# ---------------------------------------------------------------- keyed process


class KeyState(dict):
    """A key's state, and the times at which ``on_timer`` is due for it (``timers``, a set to add to and discard from)."""

    def __init__(self, *values):
        super().__init__(*values)
        self.timers = set()


class KeyedProcess:
    """User logic over each key's rows in order.

    ``open()`` builds per-key state, ``process(state, row) -> iterable of
    output tuples`` handles one row, and ``close(state, key) -> iterable``
    runs after a key's last row in a table.  A stream has no last row, so
    ``close`` never runs there.

    ``on_timer(state, key, due) -> iterable`` runs for each due time in
    ``state.timers``, earliest first, after removing it: before the key's next
    row whose clock has reached it, or else after the last row of a table.
    """

    def open(self) -> dict:
        return {}

    def process(self, state: dict, row) -> Sequence[tuple]:
        return ()

    def on_timer(self, state: KeyState, key, due) -> Sequence[tuple]:
        return ()

    def close(self, state: dict, key) -> Sequence[tuple]:
        return ()


def fire_timers(process: KeyedProcess, state: KeyState, key, now=None) -> Iterator[tuple]:
    """Output of a key's timers due by ``now`` (of all its timers without it), earliest first."""
    while state.timers and (now is None or min(state.timers) <= now):
        due = min(state.timers)
        state.timers.discard(due)
        yield from process.on_timer(state, key, due)


def handle_rows(process: KeyedProcess, state: KeyState, key, rows: Iterable, clock_pos: int | None) -> list[tuple]:
    """Output of a key's next rows, each after that of the timers its clock (the column at ``clock_pos``) has reached."""
    out, handle = [], process.process
    for row in rows:
        if clock_pos is not None and state.timers:
            now = row[clock_pos]
            if now is not None and min(state.timers) <= now:  # false for a missing time
                out.extend(fire_timers(process, state, key, now))
        out.extend(handle(state, row))
    return out


def keyed_process(
    df: DataFrame,
    key: str,
    order: str | Sequence[str],
    process: KeyedProcess,
    out_schema: str,
    clock: str | None = None,
    states: DataFrame | None = None,
) -> DataFrame:
    """Run ``process`` over each key's rows in ``order`` (batch form).

    Rows are hash partitioned by key and sorted within partitions, then
    streamed through the user logic batch by batch; only per-key state is
    held, never a whole group.  ``clock`` names the column whose values fire
    timers.  ``states`` (the key and ``logic``, a pickled state) lets keys go on
    from where a stream has left them.  ``streaming.jobs.keyed_process_stream`` is the form for streams.
    """
    ship_package(df.sparkSession)
    order = [order] if isinstance(order, str) else list(order)
    out_cols = [f.strip().split()[0] for f in out_schema.split(",")]
    key_pos = df.columns.index(key)
    clock_pos = None if clock is None else df.columns.index(clock)
    resumes = states is not None
    if resumes:
        df = df.unionByName(states.select(key, "logic"), allowMissingColumns=True)  # first of its key: its order is null

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def finish() -> Iterator[tuple]:
            if state is not None:
                yield from fire_timers(process, state, current)
                yield from process.close(state, current)

        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.itertuples(index=False):
                k = row[key_pos]
                if state is None or k != current:
                    out.extend(finish())
                    current, state = k, KeyState(process.open())
                if resumes and row.logic is not None:
                    state = pickle.loads(row.logic)
                else:
                    out.extend(handle_rows(process, state, k, (row,), clock_pos))
            if out:
                yield pd.DataFrame(out, columns=out_cols)
        last = list(finish())
        if last:
            yield pd.DataFrame(last, columns=out_cols)

    return df.repartition(F.col(key)).sortWithinPartitions(key, *order).mapInPandas(run, out_schema)


class ConnectedProcess(KeyedProcess):
    """User logic over two inputs that share one state per key: ``first`` and ``second`` handle a row of either.

    The inputs come merged, as one table in which ``second`` (a boolean column) tells them apart.
    """

    def first(self, state: KeyState, row) -> Sequence[tuple]:
        return ()

    def second(self, state: KeyState, row) -> Sequence[tuple]:
        return ()

    def process(self, state: KeyState, row):
        return self.second(state, row) if row.second else self.first(state, row)


class FarFromExpected(ConnectedProcess):
    """Rows of the first input set the value expected of their key; those of the second are compared with it.

    Gives ``(position, key, value, known, expected, far)``.
    """

    def __init__(self, threshold: float = 10.0, key: str = "id", value: str = "temperature", position: str = "position"):
        self.threshold, self.key, self.value, self.position = threshold, key, value, position

    def first(self, state: KeyState, row):
        state["expected"] = getattr(row, self.value)
        return ()

    def second(self, state: KeyState, row):
        value, expected = getattr(row, self.value), state.get("expected")
        far = expected is not None and abs(value - expected) > self.threshold
        return [(int(getattr(row, self.position)), getattr(row, self.key), value, expected is not None, expected, far)]


class SeededJumps(KeyedProcess):
    """Example keyed process: alert when a value differs from the previous one
    (0.0 before the first) by more than ``threshold``."""

    def __init__(self, threshold: float = 10.0, key: str = "id", value: str = "temperature", order: str = "seq"):
        self.threshold, self.key, self.value, self.order = threshold, key, value, order

    def open(self) -> dict:
        return {"last": 0.0}

    def process(self, state: dict, row):
        cur = getattr(row, self.value)
        prev = state["last"]
        state["last"] = cur
        if abs(cur - prev) > self.threshold:
            return [(getattr(row, self.order), getattr(row, self.key), prev, cur)]
        return ()


class RisingAlerts(KeyedProcess):
    """Example with timers: alert when a value rose and did not fall for ``wait`` units of the column ``clock``."""

    def __init__(self, wait: int | pd.Timedelta = pd.Timedelta(seconds=10), value: str = "temperature", clock: str = "clock"):
        self.wait, self.value, self.clock = wait, value, clock

    def open(self) -> dict:
        return {"last": 0.0}

    def process(self, state: KeyState, row):
        value = getattr(row, self.value)
        if value > state["last"] and not state.timers:
            state.timers.add(getattr(row, self.clock) + self.wait)
        elif value < state["last"]:
            state.timers.clear()
        state["last"] = value
        return ()

    def on_timer(self, state: KeyState, key, due):
        return [(key, due)]


class SilenceAlerts(KeyedProcess):
    """Watchdog: every row puts the key's timer off by ``wait``; one that fires tells the last row before the silence.

    Gives ``(order, key, clock of the last row, due time)``.
    """

    def __init__(self, wait: int | pd.Timedelta, clock: str = "now", order: str = "seq"):
        self.wait, self.clock, self.order = wait, clock, order

    def process(self, state: KeyState, row):
        now = getattr(row, self.clock)
        state.timers.clear()
        state.timers.add(now + self.wait)
        state["last"] = (getattr(row, self.order), now)
        return ()

    def on_timer(self, state: KeyState, key, due):
        order, seen = state["last"]
        return [(order, key, seen, due)]


class OpenSessions(KeyedProcess):
    """Sessions as merging intervals: ``[time, time + gap)`` of each row, joined where they overlap or touch.

    A session is given out once a row's ``watermark`` has reached its end, and
    nothing joins it after that; a row that meets no open session and ends by
    its own watermark is dropped.  Gives ``(key, first time, last time, rows,
    lowest value or NaN if any is NaN, time of the last row)``.
    """

    def __init__(self, gap: int, key: str = "id", time: str = "timestamp", value: str = "temperature", watermark: str = "watermark"):
        self.gap, self.key, self.time, self.value, self.watermark = gap, key, time, value, watermark

    def open(self) -> dict:
        return {"sessions": []}

    def process(self, state: KeyState, row):
        time, value, mark = getattr(row, self.time), getattr(row, self.value), getattr(row, self.watermark)
        closed, apart, joined = [], [], (time, time, 1, value, time)
        for session in state["sessions"]:
            first, last, rows, low, _ = session
            if last + self.gap <= mark:  # false for a missing watermark
                closed.append((getattr(row, self.key), *session))
            elif first <= time + self.gap and time <= last + self.gap:
                low = min(low, joined[3]) if low == low and joined[3] == joined[3] else float("nan")
                joined = min(first, joined[0]), max(last, joined[1]), joined[2] + rows, low, time
            else:
                apart.append(session)
        if joined[2] > 1 or not time + self.gap <= mark:
            apart.append(joined)
        state["sessions"] = apart
        return closed

    def close(self, state: KeyState, key):
        return [(key, *session) for session in state["sessions"]]
