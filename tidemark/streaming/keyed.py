"""Per-key stream state in Spark's state store, repeats removed by position, and rows delivered in order."""

from __future__ import annotations

import math
import pickle
import uuid
from collections import namedtuple
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tidemark.operators.ordered import ROWS_PER_TASK
from tidemark.operators.udf import AggregateFunction, KeyedProcess, KeyState, TableAggregate, fire_timers, handle_rows
from tidemark.session import one_pass_writes, state_by_cores, stored, work_dir
from tidemark.streaming.batches import run_available

SAVED = "saved"
BEFORE = "before"
SO_FAR = "so_far"
ROWS_PER_BATCH = 30_000_000  # delivered at a time
ROWS_PER_LIST = 1_000_000  # of all keys, put into lists at a time
ROWS_IN_PYTHON = 100_000  # of a key, held as Python objects at a time
STEPS = 1_000  # quantiles from which ranges are put together


def each_once(stream: DataFrame, *position: str) -> DataFrame:
    """Rows of a stream, each ``position`` (default ``seq``) once, in whatever order they arrive.

    The state store remembers every position, so a late row is never taken for a repeat.
    """
    return stream.dropDuplicates(list(position) or ["seq"])


def _publish(rows: DataFrame, path: str) -> None:
    """Write ``rows`` beside ``path`` and rename the finished folder, so that readers see all of it or nothing."""
    spark = rows.sparkSession
    draft = f"{path.rsplit('/', 2)[0]}/_drafts/{uuid.uuid4().hex}"
    rows.write.parquet(draft)
    _move(spark, draft, path)


def _move(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the finished folder ``draft`` to ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder.getParent())
    if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(draft), folder):
        raise RuntimeError(f"cannot rename {draft} to {path}")


def exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def deliver_slices(
    spark: SparkSession, ready: DataFrame, left: int, low, work: str, name: str, follow: Callable[[DataFrame], None], order: str,
    rows_per_batch: int,
) -> None:
    """Store the ``left`` rows of ``ready`` in slices of ascending ``order`` (above ``low``), and let ``follow`` run on a stream of them after each.

    ``ready`` should be stored in ranges of ``order``, so that a slice reads few files.
    The following stream runs in the session ``spark``: that of a batch holds the settings of its own stream.
    """
    number, ends = 0, False
    while left > 0:
        path = f"{work}/_sorted/{name}-{number}"
        if not exists(spark, path):
            rest, ends = ready if low is None else ready.where(F.col(order) > low), left <= rows_per_batch
            if not ends:
                high = int(rest.approxQuantile(order, [rows_per_batch / left], 0.01)[0])
                rest = rest.where(F.col(order) <= high)
            _publish(rest, path)
        with state_by_cores(spark):
            follow(spark.readStream.schema(ready.schema).parquet(f"{work}/_sorted/*"))
        if ends:
            return
        done, low = spark.read.schema(ready.schema).parquet(path).agg(F.count("*"), F.max(order)).first()
        left, number = left - done, number + 1


def _steps(order: str) -> Column:
    """Quantiles of ``order``, for :func:`_cuts`."""
    return F.percentile_approx(order, [n / STEPS for n in range(1, STEPS)], 2 * STEPS)


def _cuts(steps: list[int] | None, parts: int) -> list[float]:
    """Where to cut at the quantiles ``steps`` for about ``parts`` ranges of equal size."""
    return sorted({float(steps[n * STEPS // parts - 1]) for n in range(1, parts)}) if steps else []


def _in_ranges(rows: DataFrame, order: str, cuts: list[float], name: str) -> DataFrame:
    """``rows`` with the number of their range of ``order``, each of which starts at one of ``cuts``."""
    if not cuts:
        return rows.withColumn(name, F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=order, outputCol=name)
    return ranges.transform(rows).withColumn(name, F.col(name).cast("int"))


def _in_slices(
    rows: DataFrame, order: str, highest: str | None, prior: int | None, rows_per_batch: int, running: str = BEFORE,
) -> tuple[list[str], int | None, int | None]:
    """Store ``rows``, each once, in slices of ascending ``order`` with about ``rows_per_batch`` rows, copies included.

    With ``highest``, rows also get its largest value ``before`` them, ``prior`` included, or with ``running=SO_FAR`` the largest ``so_far``.
    Every task sorts one range of ``order``; it starts from the largest value of the ranges before its own.
    Returns the folders of the slices, and the largest values of ``order`` and ``highest``.
    """
    spark, lowest = rows.sparkSession, np.iinfo(np.int64).min
    count, last, steps = rows.agg(F.count("*"), F.max(order), _steps(order)).first()
    if not count:
        return [], None, prior
    size = min(rows_per_batch, ROWS_PER_TASK, -(-count // spark.sparkContext.defaultParallelism))
    parts = min(-(-count // size), STEPS)
    cuts = _cuts(steps, parts)
    ranges, per_slice = len(cuts) + 1, max(1, rows_per_batch * parts // count)
    placed = _in_ranges(rows, order, cuts, "_part")
    tops = [lowest if prior is None else prior] * (ranges + 1)
    if highest is not None:
        for part, top in placed.groupBy("_part").agg(F.max(highest).cast("long")).collect():
            tops[part + 1] = lowest if top is None else top
        tops = np.maximum.accumulate(tops).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, most = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            places, part = batch.column(order), batch.column("_part")[0].as_py()
            new = pc.not_equal(places, pa.concat_arrays([pa.array([last], places.type), places[:-1]])).fill_null(True)
            last, columns = places[-1].as_py(), {name: batch.column(name) for name in rows_schema.names}
            if highest is not None:
                values = pc.cast(batch.column(highest), pa.int64()).fill_null(lowest).to_numpy(zero_copy_only=False)
                reached = np.maximum.accumulate(np.concatenate([[tops[part] if most is None else most], values]))
                most, values = reached[-1], reached[:-1] if running == BEFORE else reached[1:]
                columns[running] = pa.array(values, mask=values == lowest)
            columns["_slice"] = pa.array(np.full(batch.num_rows, part // per_slice, dtype=np.int32))
            yield pa.RecordBatch.from_pydict(columns).filter(new)

    rows_schema = rows.schema
    schema = StructType(rows_schema.fields + ([StructField(running, LongType())] if highest else []) + [StructField("_slice", IntegerType())])
    path = work_dir(spark, "ordered")
    with one_pass_writes(spark):
        placed.repartitionById(ranges, F.col("_part")).sortWithinPartitions(order).mapInArrow(run, schema).write.partitionBy("_slice").parquet(path)
    folders = [f"{path}/_slice={n}" for n in range(-(-ranges // per_slice))]
    return [folder for folder in folders if exists(spark, folder)], last, None if tops[-1] == lowest else tops[-1]


def _in_coarse_slices(
    rows: DataFrame, order: str, highest: str | None, prior: int | None, rows_per_batch: int,
) -> tuple[list[str], int | None, int | None]:
    """As :func:`_in_slices`, but a slice holds its rows as they arrived, with their copies and without what was ``before`` them."""
    spark = rows.sparkSession
    top = F.greatest(F.max(highest), F.lit(prior)).cast("long") if highest else F.lit(None)
    count, last, top, steps = rows.agg(F.count("*"), F.max(order), top, _steps(order)).first()
    if not count:
        return [], None, prior
    cuts, path = _cuts(steps, min(-(-count // rows_per_batch), STEPS)), work_dir(spark, "ordered")
    with one_pass_writes(spark):
        _in_ranges(rows, order, cuts, "_slice").write.partitionBy("_slice").parquet(path)
    folders = [f"{path}/_slice={n}" for n in range(len(cuts) + 1)]
    return [folder for folder in folders if exists(spark, folder)], last, top


def in_order(
    rows: DataFrame, work: str, follow: Callable[[DataFrame], None], order: str = "seq", highest: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH, sort: bool = True, running: str = BEFORE,
) -> Row:
    """Deliver the stream ``rows``, each once and in ``order``, to the query that ``follow`` runs on a stream of them.

    What has arrived is put in order, in whatever order its files came, and cut
    into slices of about ``rows_per_batch`` rows.  Each is moved to a folder of
    its own under ``<work>/_sorted`` and followed to its end before the next,
    so every slice is one batch of the following query.  A row that belongs
    before those of an earlier run stops the job.

    With ``highest``, a column of whole numbers, every row also gets its
    largest value among all rows ``before`` it, over all keys and batches; with
    ``running=SO_FAR``, its own value counts too, and the column is ``so_far``.
    Returns the ``last`` position and the ``highest`` value reached so far.

    Without ``sort``, only the slices are in order: within one, rows come as
    they arrived, copies included, and without that column.  That is much
    less work, and enough for a query that puts each key's rows in order itself.
    """
    spark = rows.sparkSession
    cut = partial(_in_slices, running=running) if sort else _in_coarse_slices
    reached = f"last {dict(rows.dtypes)[order]}, highest long"
    schema = StructType(rows.schema.fields + ([StructField(running, LongType())] if highest and sort else []))

    def follow_sorted() -> None:
        with state_by_cores(spark):
            follow(spark.readStream.schema(schema).parquet(f"{work}/_sorted/*"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        last, top = spark.read.schema(reached).parquet(f"{work}/_reached/{batch_id - 1}").first() if batch_id else (None, None)
        number = 0
        while exists(spark, f"{work}/_sorted/{batch_id}-{number}"):  # left by a run that was stopped
            done = spark.read.schema(schema).parquet(f"{work}/_sorted/{batch_id}-{number}")
            last, top = done.agg(F.max(order), F.greatest(F.max(highest), F.lit(top)).cast("long") if highest else F.lit(None)).first()
            number += 1
        if number:
            follow_sorted()
        if last is not None:
            old = batch.where(F.col(order) <= last).select(order).distinct()  # rows that share a position are copies
            first = old.agg(F.min(order)).first()[0]
            if first is not None:
                known = spark.read.schema(schema).parquet(f"{work}/_sorted/*").where(F.col(order) >= first).select(order)
                refuse_late(old.join(known, order, "left_anti").count(), last, order)
            batch = batch.where(F.col(order) > last)
        slices, newest, top = cut(batch, order, highest, top, rows_per_batch)
        for number, path in enumerate(slices, number):
            _move(spark, path, f"{work}/_sorted/{batch_id}-{number}")
            follow_sorted()
        if not exists(spark, f"{work}/_reached/{batch_id}"):
            _publish(spark.createDataFrame([(last if newest is None else newest, top)], reached), f"{work}/_reached/{batch_id}")

    run_available(rows.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{work}/_arrived").trigger(availableNow=True).start())
    if not exists(spark, f"{work}/_reached"):
        return Row(last=None, highest=None)
    return spark.read.schema(reached).parquet(f"{work}/_reached/*").agg(F.max("last").alias("last"), F.max("highest").alias("highest")).first()


def merge_in_order(
    first: DataFrame, second: DataFrame, work: str, follow: Callable[[DataFrame], None], time: str, rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Deliver two stored inputs of the same columns to one following query, merged by ``time``, a column of whole numbers.

    Rows are delivered once neither input can bring earlier ones: up to the time
    that both have reached.  The rest is returned, and delivered in a later
    run.  A row of a time already delivered stops the job.
    """
    spark = first.sparkSession
    both, runs, last, rows = first.unionByName(second), 0, None, 0
    if exists(spark, f"{work}/_reached"):
        marks = spark.read.schema("last long, rows long").parquet(f"{work}/_reached/*")
        runs, last, rows = marks.agg(F.count("*"), F.max("last"), F.sum("rows")).first()
    figures = F.max(time), F.count(time), F.count_if(F.col(time) < F.lit(last))
    tops, counts, early = zip(*[part.agg(*figures).first() for part in (first, second)])
    if None in tops:
        return both
    if last is not None:
        refuse_late(sum(early) - rows, last, time)
    ready = both.where((F.col(time) < min(tops)) & (F.lit(last is None) | (F.col(time) >= (last or 0))))
    rest = both.where(F.col(time) >= min(tops))
    left = sum(counts) - rows - rest.count()  # mostly few rows wait, and files without any are not read
    ranges = stored(ready.repartitionByRange(time), "ordered") if left > rows_per_batch else ready
    deliver_slices(spark, ranges, left, None if last is None else last - 1, work, str(runs), follow, time, rows_per_batch)
    _publish(spark.createDataFrame([(min(tops), left)], "last long, rows long"), f"{work}/_reached/{runs}")
    return rest


def refuse_late(late: int, last: int, order: str) -> None:
    """Stop a job whose result depends on the order of rows, rather than leave rows out."""
    if late:
        raise ValueError(f"{late} rows arrived after a row with {order} {last} was handled, but belong before it; "
                         "run the job over all files with a new work folder")


def in_lists(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with those of a key put together: one row per key for up to about ``ROWS_PER_LIST`` rows, every other column a list.

    A stateful processor is handed single rows, which takes longer than most logic; so it gets few large ones.
    Timestamps become microseconds.
    """
    times = [name for name, kind in rows.dtypes if kind == "timestamp" and name != key]
    rows = rows.withColumns({name: F.unix_micros(name) for name in times})

    def together(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        codes = pc.fill_null(table[key].combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        by_key = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[by_key], prepend=-2))
        table, ends = table.take(pa.array(by_key)), pa.array(np.append(starts, len(codes)), pa.int32())
        columns = [table[name].combine_chunks() for name in table.column_names]
        return pa.RecordBatch.from_arrays(
            [c.take(pa.array(starts)) if name == key else pa.ListArray.from_arrays(ends, c) for name, c in zip(table.column_names, columns)],
            names=table.column_names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS_PER_LIST:
                yield together(held)
                held, size = [], 0
        if size:
            yield together(held)

    return rows.mapInArrow(run, StructType([f if f.name == key else StructField(f.name, ArrayType(f.dataType)) for f in rows.schema.fields]))


class StreamedProcess(StatefulProcessor):
    """Runs a :class:`KeyedProcess` on a stream whose batches come in order, as :func:`in_order` delivers them.

    The state store holds each key's user state and timers.  A key's rows of one
    batch are held together to be put in order and rid of copies, so the batch
    size bounds the memory it needs.
    """

    def __init__(self, process: KeyedProcess, order: str | list[str], out_columns: list[str], clock: str | None = None):
        self.process, self.order, self.out_columns, self.clock = process, [order] if isinstance(order, str) else order, out_columns, clock

    def run_on(self, rows: DataFrame, key: str, out_schema: str) -> DataFrame:
        """What the process gives for the stream ``rows``."""
        self.key, self.columns = key, rows.columns
        self.times = [name for name, kind in rows.dtypes if kind == "timestamp"]
        return in_lists(rows, key).groupBy(key).transformWithStateInPandas(self, out_schema, "Append", "None")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState(SAVED, "logic BINARY")
        self.row = namedtuple("Row", self.columns, rename=True)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parts = list(rows)
        held = {name: np.concatenate([v for part in parts for v in part[name]]) for name in self.columns if name != self.key}
        places = np.lexsort([held[name] for name in reversed(self.order)])
        positions = [held[name][places] for name in self.order]
        places = places[np.append(True, np.any([p[1:] != p[:-1] for p in positions], axis=0))]  # rows that share a position are copies
        saved = self.saved.get()
        state = KeyState(self.process.open()) if saved is None else pickle.loads(saved[0])
        clock_pos = None if self.clock is None else self.columns.index(self.clock)
        out = []
        for start in range(0, len(places), ROWS_IN_PYTHON):
            now = places[start : start + ROWS_IN_PYTHON]
            values = [repeat(key[0]) if name == self.key else list(pd.to_datetime(held[name][now], unit="us")) if name in self.times
                      else held[name][now].tolist() for name in self.columns]
            out.extend(handle_rows(self.process, state, key[0], map(self.row._make, zip(*values)), clock_pos))
        self.saved.update((pickle.dumps(state),))
        if out:
            yield pd.DataFrame(out, columns=self.out_columns)

    def close(self) -> None:
        """Nothing to release: the state store outlives the batch."""


def outstanding(states: DataFrame, process: KeyedProcess, out_schema: str, now) -> DataFrame:
    """What ``process`` would still give if its stream ended at time ``now``; the stored state stays as it is.

    ``states`` is the state store of :class:`StreamedProcess`.  Timers due by ``now`` fire, then ``close`` runs.
    """
    names = [f.strip().split()[0] for f in out_schema.split(",")]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for key, logic in zip(part["key"], part["logic"]):
                state = pickle.loads(logic)
                if now is not None:
                    out.extend(fire_timers(process, state, key, now))
                out.extend(process.close(state, key))
            if out:
                yield pd.DataFrame(out, columns=names)

    return states.select(F.col("key.*"), F.col("value.logic").alias("logic")).toDF("key", "logic").mapInPandas(run, out_schema)


class StreamedAggregates(StatefulProcessor):
    """Runs a table aggregate and any number of aggregates over each key's ``value``, with their accumulators in the state store.

    Takes rows as :func:`in_lists` gives them; those that share ``order`` are copies and count once.  Gives a changed key's rows of the table aggregate, each with the results of the others.
    """

    def __init__(self, key: str, value: str, order: str, table: TableAggregate, functions: list[AggregateFunction], out_columns: list[str]):
        self.key, self.value, self.order, self.table, self.functions, self.out_columns = key, value, order, table, functions, out_columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState(SAVED, "accumulators BINARY")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        every = [self.table, *self.functions]
        saved = self.saved.get()
        held = [f.create() for f in every] if saved is None else pickle.loads(saved[0])
        parts = list(rows)
        places, values = [np.concatenate([v for part in parts for v in part[name]]) for name in (self.order, self.value)]
        values = values[np.unique(places, return_index=True)[1]]
        for start in range(0, len(values), ROWS_IN_PYTHON):
            now = values[start : start + ROWS_IN_PYTHON].tolist()
            for n, f in enumerate(every):
                held[n] = reduce(f.accumulate, now, held[n])
        self.saved.update((pickle.dumps(held),))
        results = [f.result(acc) for f, acc in zip(self.functions, held[1:])]
        yield pd.DataFrame([(key[0], *row, *results) for row in self.table.emit(held[0])], columns=self.out_columns)

    def close(self) -> None:
        """Nothing to release: the state store outlives the batch."""


class HighestTwo(StatefulProcessor):
    """Each key's two highest distinct values, NaN left out; ``pad`` stands for a missing one.

    Repeated rows cannot change them, so no position is kept.
    """

    def __init__(self, key: str, value: str, pad: float):
        self.key, self.value, self.pad = key, value, pad

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState(SAVED, "first DOUBLE, second DOUBLE")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        top = set(self.saved.get()) if self.saved.exists() else set()
        for part in rows:
            values = part[self.value].dropna().drop_duplicates().nlargest(2)
            top = set(sorted(top | set(values.tolist()), reverse=True)[:2])
        first, second = (sorted(top, reverse=True) + [self.pad, self.pad])[:2]
        self.saved.update((first, second))
        yield pd.DataFrame({self.key: [key[0]], "first": [first], "second": [second]})

    def close(self) -> None:
        """Nothing to release: the state store outlives the batch."""
