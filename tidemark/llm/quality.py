"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

A factorisation machine adds to a linear model the interaction of every two
features, as the product of their short factor vectors.  The sum over all pairs
equals half of (square of the sum - sum of the squares), so scoring takes time
linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import ALNUM, batch_words, slices
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

WORDS = 2048  # buckets of hashed words
FACTORS = 8
TRAINING_ROWS = 8000  # most labelled texts that a model is fitted on
GOOD = 0.7  # least score of a text taken as good

_UPPER, _LOWER, _DIGIT, _SPACE, _BREAK, _STOP, _MARK, _OTHER = range(8)
_KIND = np.full(256, _MARK, dtype=np.uint8)
for _bytes, _kind in (
    (range(65, 91), _UPPER), (range(97, 123), _LOWER), (range(48, 58), _DIGIT), (b" \t", _SPACE),
    (b"\n\r", _BREAK), (b".,;:'?", _STOP), (range(128, 256), _OTHER),
):
    _KIND[[*_bytes]] = _kind


def _structure(part: pa.RecordBatch, words, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters, word lengths and repetition, and the lengths of the text."""
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = np.maximum(ends - starts, 1)
    kinds = _KIND[data]
    shares = []
    for kind in range(8):
        total = np.concatenate([[0], np.cumsum(kinds == kind)])
        shares.append((total[ends] - total[starts]) / size)
    count = np.diff(words.bounds)
    text = np.repeat(np.arange(len(count)), count)
    some = np.maximum(count, 1)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    length = (words.ends - words.starts).astype(float)
    told = part.column("n_chars").to_numpy(zero_copy_only=False).astype(float)
    told = np.where(np.isfinite(told) & (told > 0), told, size)
    return np.stack(
        [
            *shares,
            np.bincount(text, again, len(count)) / some,
            np.bincount(text, length, len(count)) / some,
            np.log1p(count),
            np.log1p(told),
        ],
        axis=1,
    )


def _features(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Word counts by bucket and structure statistics, a few hundred texts at a time."""
    for big in slices(batch, "text", 1 << 21):
        for at in range(0, big.num_rows, 512):
            part = big.slice(at, 512)
            words, data, ends = batch_words(part.column("text"), ALNUM)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            place = text * WORDS + (words.hashes % np.uint64(WORDS)).astype(np.int64)
            counts = np.bincount(place, minlength=part.num_rows * WORDS).reshape(-1, WORDS)
            yield part, counts, _structure(part, words, data, ends)


class QualityModel(NamedTuple):
    """Weights of the factorisation machine; ``mean`` and ``spread`` scale the structure statistics."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, counts: np.ndarray, structure: np.ndarray) -> np.ndarray:
        words = np.log1p(counts.astype(np.float32))
        words /= np.maximum(np.sqrt((words * words).sum(axis=1, keepdims=True)), 1e-6)
        return np.hstack([words, np.clip((structure - self.mean) / self.spread, -4, 4).astype(np.float32) / 2])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.linear + 0.5 * ((x @ self.factors) ** 2 - (x * x) @ (self.factors**2)).sum(axis=1)

    def score(self, counts: np.ndarray, structure: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.inputs(counts, structure)).astype(float), -30, 30)))


def fit(counts: np.ndarray, structure: np.ndarray, labels: np.ndarray, passes: int = 15, seed: int = 7) -> QualityModel:
    """Logistic loss by Adam over small batches; without any row, a model that scores 0.5."""
    rng = np.random.default_rng(seed)
    size = WORDS + structure.shape[1]
    spread = structure.std(axis=0) + 1e-6 if len(labels) else np.ones(structure.shape[1])
    mean = structure.mean(axis=0) if len(labels) else np.zeros(structure.shape[1])
    start = QualityModel(0.0, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32), mean, spread)
    if not len(labels):
        return start
    x = start.inputs(counts, structure)
    weights = [np.zeros(1, np.float32), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)]
    first, second, turn = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 128):
            rows = order[at : at + 128]
            part, turn = x[rows], turn + 1
            model = QualityModel(weights[0][0], weights[1], weights[2], mean, spread)
            error = (1 / (1 + np.exp(-np.clip(model.margin(part), -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            pull = part.T @ (error[:, None] * (part @ weights[2])) - ((part * part).T @ error)[:, None] * weights[2]
            slopes = [error.sum(keepdims=True), part.T @ error + 1e-5 * weights[1], pull + 1e-5 * weights[2]]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return QualityModel(float(weights[0][0]), weights[1], weights[2], mean, spread)


def _inputs(docs: DataFrame, text_column: str, size_column: str, *others: Column) -> DataFrame:
    size = F.col(size_column) if size_column in docs.columns else F.lit(None)
    return docs.select(*others, F.col(text_column).cast("binary").alias("text"), size.cast("double").alias("n_chars"))


def train_quality(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    size_column: str = "n_chars",
    most: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit on labelled texts (1: good, 0: bad; null: skipped), at most ``most`` of them, drawn by a hash of the id."""
    ship_package(labelled.sparkSession)

    def run(batches):
        for batch in batches:
            for part, counts, structure in _features(batch):
                row, bucket = np.nonzero(counts)
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                bucket, value = bucket.astype(np.uint16), np.minimum(counts[row, bucket], 65535).astype(np.uint16)
                spans = [*zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("label"),
                        pa.array([bucket[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([value[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([s.tobytes() for s in structure], pa.binary()),
                    ],
                    names=["label", "buckets", "counts", "structure"],
                )

    usable = labelled.where(F.col(label_column).isin(0, 1))
    drawn = usable.select(F.col(id_column).alias("drawn")).distinct().orderBy(F.xxhash64("drawn"), "drawn").limit(most)
    rows = (
        _inputs(
            usable.join(drawn, F.col(id_column) == F.col("drawn"), "left_semi"),
            text_column,
            size_column,
            F.col(label_column).cast("int").alias("label"),
            F.xxhash64(id_column, text_column).alias("at"),
        )
        .orderBy("at")
        .drop("at")
        .limit(most)
        .mapInArrow(run, "label int, buckets binary, counts binary, structure binary")
        .collect()
    )
    counts = np.zeros((len(rows), WORDS), dtype=np.float32)
    for i, r in enumerate(rows):
        counts[i, np.frombuffer(r.buckets, np.uint16)] = np.frombuffer(r.counts, np.uint16)
    structure = np.array([np.frombuffer(r.structure) for r in rows]).reshape(-1, 12)
    return fit(counts, structure, np.array([r.label for r in rows], dtype=np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text", size_column: str = "n_chars"
) -> DataFrame:
    """``(id, score)`` for every row, from its whole text; a null text scores as an empty one."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for part, counts, structure in _features(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(model.score(counts, structure))], names=["id", "score"]
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return (
        _inputs(docs, text_column, size_column, F.col(id_column).alias("id"))
        .mapInArrow(run, f"id {kind}, score double")
        .withColumnRenamed("id", id_column)
    )


def keep_good(
    docs: DataFrame, model: QualityModel, text_column: str = "text", size_column: str = "n_chars", least: float = GOOD
) -> DataFrame:
    """The rows whose text scores ``least`` or more, with their columns as they are."""
    ship_package(docs.sparkSession)
    columns = docs.columns
    place = columns.index(text_column)

    def run(batches):
        for batch in batches:
            size = batch.column(columns.index(size_column)) if size_column in columns else pa.nulls(batch.num_rows)
            plain = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(batch.num_rows)), batch.column(place).cast(pa.binary()), size.cast(pa.float64())],
                names=["row", "text", "n_chars"],
            )
            good = [
                part.column("row").to_numpy()[model.score(counts, structure) >= least]
                for part, counts, structure in _features(plain)
            ]
            yield batch.take(pa.array(np.concatenate(good) if good else [], pa.int64()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all ids, set aside to measure models."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` that have a quality label and are not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    return read_table(spark, folder, "documents").where(~is_held_out()).join(labels, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of ``documents``, by a model of its labelled ones."""
    model = train_quality(labelled_documents(spark, folder))
    return score_quality(read_table(spark, folder, "documents"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
