"""Benchmark passages in documents, verbatim or reworded, by latent semantic retrieval.

1. Texts are cut into overlapping passages.  Word frequencies over all documents
   give TF-IDF weights.
2. A randomised singular value decomposition of the passage matrix, summed up
   on the cluster, gives each word a short vector.  Dividing by the singular
   values keeps words that all texts share from dominating.
3. Every passage of every document is compared with every benchmark item, in
   blocks of items.  Near ones are confirmed by their longest common
   subsequence of words, and doubtful ones by the item's closing words, its answer.
4. A long run of an item's words is a leak by itself, however long the item is.
   Runs are looked up by hash in every text.
5. An item of few words, or in a script without spaces, is looked for as it
   stands, but for its punctuation and upper case.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import ALNUM, Words, batch_words, mix, slices
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table

BUCKETS = 1 << 13  # of hashed words
RANK = 64
STEP = 12  # words; a passage has two steps, and one starts at each
NEAR = 0.5  # least cosine of a candidate
SHARED = 0.4  # least weight of an item passage's words that a candidate holds
SURE, LIKELY = 0.8, 0.6  # shares of an item's words, in order: enough alone, and enough with the answer
ANSWER = 4  # closing words of an item
RUN = 13  # consecutive words of an item that are enough alone
SHORTEST = 8  # words of an item that passages and runs can tell from chance
SHORT_BYTES = 24  # of a shorter item that is looked for as it stands
TASKS_TOGETHER = 1000  # whose sums are merged first
ITEM_BLOCK = 4 << 20  # bytes of benchmark text compared at a time


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of each step (past the text's end: the number of all words), its first word and its text."""
    count = -(-np.diff(words.bounds) // STEP)
    text = np.repeat(np.arange(len(count)), count)
    start = words.bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    own = start[:, None] + np.arange(STEP)
    return np.where(own < words.bounds[1:][text][:, None], own, len(words.hashes)), start, text


def _buckets(words: Words) -> np.ndarray:
    """Buckets of all words, and one more for what lies past a text's end."""
    return np.append((words.hashes % np.uint64(BUCKETS)).astype(np.int64), BUCKETS)


def _step_sums(vectors: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    padded = np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    total = padded[buckets[:, 0]]
    for k in range(1, STEP):
        total += padded[buckets[:, k]]
    return total


class Passages(NamedTuple):
    """Steps joined with the next one of the same text: unit vector, words (-1: none), first word and text."""

    vectors: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


def passages(words: Words, vectors: np.ndarray) -> Passages:
    own, start, text = _steps(words)
    sums = _step_sums(vectors, _buckets(words)[own])
    short = np.append((words.hashes >> np.uint64(33)).astype(np.int32), np.int32(-1))[own]
    after = np.zeros(len(text), dtype=bool)
    after[:-1] = text[1:] == text[:-1]
    next_words = np.full_like(short, -1)
    next_words[after] = short[1:][after[:-1]]
    joined = sums.copy()
    joined[after] += sums[1:][after[:-1]]
    # A text's last step stands alone only if it has no other.
    keep = after.copy()
    keep[1:] |= ~after[:-1] & ~after[1:]
    keep[:1] = True
    joined = joined[keep]
    joined /= np.maximum(np.linalg.norm(joined, axis=1, keepdims=True), 1e-9)
    return Passages(joined, np.hstack([short, next_words])[keep], start[keep], text[keep])


def _summed(docs: DataFrame, width: int, add: Callable[[Words, np.ndarray], None]) -> np.ndarray:
    """The sum over all texts of what ``add`` puts into a ``(BUCKETS, width)`` array.

    Tasks send one array each; those of ``TASKS_TOGETHER`` tasks are summed up
    first, so that no task gets the arrays of all.
    """
    parts = 64
    rows = BUCKETS // parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, width))
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                add(batch_words(part.column("text"), ALNUM)[0], total)
        sums = [total[i * rows : (i + 1) * rows].astype(np.float32).tobytes() for i in range(parts)]
        lane = TaskContext.get().partitionId() // TASKS_TOGETHER
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array([lane] * parts, pa.int32()), pa.array(sums, pa.binary())], names=["part", "lane", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(rows * width)
        for x in table.column("sums"):
            total += np.frombuffer(x.as_buffer(), np.float32)
        return pa.table({"part": table.column("part")[:1], "lane": table.column("lane")[:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    kind = "part int, lane int, sums binary"
    merged = docs.mapInArrow(run, kind).groupBy("part", "lane").applyInArrow(merge, kind).groupBy("part").applyInArrow(merge, kind).collect()
    out = np.zeros((parts, rows * width))
    for r in merged:
        out[r.part] = np.frombuffer(r.sums, np.float32)
    return out.reshape(BUCKETS, width)


def _count(words: Words, total: np.ndarray) -> None:
    total[:, 0] += np.bincount(_buckets(words)[:-1], minlength=BUCKETS)


def _project(vectors: np.ndarray):
    """Adds (passages transposed) x (passages x vectors), for passages of one step."""

    def add(words: Words, total: np.ndarray) -> None:
        buckets = _buckets(words)[_steps(words)[0]]
        sums = np.ascontiguousarray(_step_sums(vectors, buckets).T)
        for k in range(vectors.shape[1]):
            total[:, k] += np.bincount(buckets.ravel(), np.repeat(sums[k], STEP), BUCKETS + 1)[:-1]

    return add


def word_vectors(texts: DataFrame, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """A vector and a weight for each word bucket, from ``text`` (binary), both from all texts."""
    count = _summed(texts, 1, _count)[:, 0]
    idf = np.log1p(count.sum() / np.maximum(count, 1))[:, None]
    start = np.random.default_rng(1).standard_normal((BUCKETS, rank))
    basis, _ = np.linalg.qr(idf * _summed(texts, rank, _project((idf * start).astype(np.float32))))
    image = idf * _summed(texts, rank, _project((idf * basis).astype(np.float32)))
    square, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
    scale = 1 / np.sqrt(np.maximum(square, max(square[-1], 1e-12) * 1e-9))
    return (idf * (basis @ turn) * scale).astype(np.float32), idf[:, 0]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in text.tolist():
        if hit := places.get(word, 0) & free:
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _share(item: np.ndarray, text: np.ndarray) -> float:
    """Share of the item's words found in order, or 0 if that and the answer do not make a leak."""
    share = common_words(item, text) / len(item)
    if share >= SURE:
        return share
    answer = item[-ANSWER:]
    told = len(text) >= ANSWER and (np.lib.stride_tricks.sliding_window_view(text, ANSWER) == answer).all(axis=1).any()
    return share if share >= LIKELY and told else 0.0


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of every ``RUN`` consecutive words of a text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    start = np.flatnonzero(np.arange(len(text)) + RUN <= words.bounds[1:][text])
    total = np.zeros(max(0, len(text) - RUN + 1), np.uint64)
    for k in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k : k + len(total)]
    return mix(total)[start], start, text[start]


def _run_index(items: Words) -> Callable[[Words], Iterator[tuple[int, int, int]]]:
    """A search for ``(text, item, first word)`` of texts that hold a run of an item, each pair once."""
    runs, _, owner = _runs(items)
    order = np.argsort(runs, kind="stable")
    runs, owner = runs[order], owner[order]
    seen = np.zeros(1 << 22, dtype=bool)  # by a part of the hash, as few words of a text start a run
    low = np.uint64(len(seen) - 1)
    seen[runs & low] = True

    def find(words: Words) -> Iterator[tuple[int, int, int]]:
        found, start, text = _runs(words)
        maybe = np.flatnonzero(seen[found & low])
        first, last = (np.searchsorted(runs, found[maybe], side) for side in ("left", "right"))
        met = set()
        for at, a, b in zip(maybe[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
            for item in owner[a:b].tolist():
                if (pair := (int(text[at]), item)) not in met:
                    met.add(pair)
                    yield *pair, int(start[at])

    return find


def _search(vectors: np.ndarray, idf: np.ndarray, items: list[np.ndarray], numbers: list[int]):
    """Rows ``(id, item, share)`` for every leak of an item in a text; ``numbers`` names the items."""
    words = Words(np.concatenate(items), np.concatenate([[0], np.cumsum([len(x) for x in items])]), *[np.zeros(0)] * 2)
    wanted = passages(words, vectors)
    places = np.minimum(wanted.starts[:, None] + np.arange(2 * STEP), len(words.hashes) - 1)
    weight = np.where(wanted.words >= 0, idf[_buckets(words)[places]], 0)
    weight /= weight.sum(axis=1, keepdims=True)
    runs_in = _run_index(words)

    def candidates(found: Passages) -> Iterator[tuple[int, int]]:
        """Passages and items' passages that are near and share words that weigh enough."""
        for at in range(0, len(found.vectors), 2048):
            p, q = np.nonzero(found.vectors[at : at + 2048] @ wanted.vectors.T >= NEAR)
            for i in range(0, len(p), 20_000):
                a, b = p[i : i + 20_000] + at, q[i : i + 20_000]
                shared = np.zeros((len(a), 2 * STEP), dtype=bool)
                for k in range(2 * STEP):
                    shared |= found.words[a, k][:, None] == wanted.words[b]
                good = (shared * weight[b]).sum(axis=1) >= SHARED
                yield from zip(a[good].tolist(), wanted.texts[b[good]].tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words, _, _ = batch_words(part.column("text"), ALNUM)
                leaks: dict[tuple[int, int], float] = {}
                found = passages(words, vectors)
                for p, i in candidates(found):
                    row, start = int(found.texts[p]), int(found.starts[p])
                    if leaks.get((row, i), 0) < 1:
                        low = max(int(words.bounds[row]), start - len(items[i]))
                        high = min(int(words.bounds[row + 1]), start + 2 * STEP + len(items[i]))
                        leaks[row, i] = max(leaks.get((row, i), 0), _share(items[i], words.hashes[low:high]))
                for row, i, start in runs_in(words):
                    if not leaks.get((row, i)):
                        low = max(int(words.bounds[row]), start - len(items[i]))
                        high = min(int(words.bounds[row + 1]), start + RUN + len(items[i]))
                        leaks[row, i] = common_words(items[i], words.hashes[low:high]) / len(items[i])
                rows = [(r, i, s) for (r, i), s in leaks.items() if s]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array([r for r, _, _ in rows], pa.int64())),
                        pa.array([numbers[i] for _, i, _ in rows], pa.int32()),
                        pa.array([s for _, _, s in rows], pa.float64()),
                    ],
                    names=["id", "item", "share"],
                )

    return run


def _plain(text: bytes) -> str:
    """The words of a text, A-Z lower-cased, with a space before, between and after them."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    low = np.where(ALNUM[raw], np.where((raw >= 65) & (raw <= 90), raw + 32, raw), 32).astype(np.uint8)
    keep = low != 32
    keep[1:] |= low[:-1] != 32
    keep[0] = True
    return low[keep].tobytes().decode("utf-8", "replace")


def _pattern(item: str) -> str:
    """An item's plain form; beside a letter of a script without spaces, any character may stand."""
    return item[0 if item[1] < "\x80" else 1 : len(item) if item[-2] < "\x80" else -1]


def _exact(items: dict[str, list[int]]):
    """Rows ``(id, item, share)`` for every text that holds one of ``items`` (patterns with their numbers) whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ahocorasick import Automaton

        known = Automaton()
        for pattern, numbers in items.items():
            known.add_word(pattern, numbers)
        known.make_automaton()
        for batch in batches:
            texts = enumerate(batch.column("text"))
            found = sorted({(row, i) for row, text in texts if text.is_valid for _, own in known.iter(_plain(text.as_buffer().to_pybytes())) for i in own})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array([r for r, _ in found], pa.int64())), pa.array([i for _, i in found], pa.int32()), pa.array([1.0] * len(found), pa.float64())],
                names=["id", "item", "share"],
            )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(id, item id, share)`` for each document that holds a benchmark item; ``share`` of its words occur in order.

    Null and empty texts hold nothing.  Items of fewer than ``SHORTEST`` words
    must occur whole and in one piece; those that hold fewer than ``SHORT_BYTES``
    bytes as well occur by chance and are not looked for.  Repeated rows of
    ``docs`` are all reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias(item_column), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, vectors, leaks = max(1, math.ceil(size / ITEM_BLOCK)), None, []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # bounded by ITEM_BLOCK
        words, _, _ = batch_words(pa.array([bytes(r.text) for r in rows], pa.binary()), ALNUM)
        own = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        long = [i for i, x in enumerate(own) if len(x) >= SHORTEST]
        plain = {i: _plain(bytes(rows[i].text)) for i in range(len(own)) if len(own[i]) < SHORTEST}
        short: dict[str, list[int]] = {}
        for i, item in plain.items():
            if len(item.encode()) - 2 >= SHORT_BYTES:
                short.setdefault(_pattern(item), []).append(i)
        searches = [_exact(short)] if short else []
        if long:
            vectors = word_vectors(texts.select("text")) if vectors is None else vectors
            searches.append(_search(*vectors, [own[i] for i in long], long))
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"item int, {item_column} {items.schema[0].dataType.simpleString()}")
        for search in searches:
            found = stored(texts.mapInArrow(search, f"id {kind}, item int, share double"), "leaks")
            leaks.append(found.join(names, "item").select(F.col("id").alias(id_column), item_column, "share"))
    if not leaks:
        return spark.createDataFrame([], f"{id_column} {kind}, {item_column} {items.schema[0].dataType.simpleString()}, share double")
    return functools.reduce(DataFrame.unionByName, leaks)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark, id_column).select(id_column).distinct(), id_column, "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
