"""Packing tokenized documents into fixed-length sequences, with certified bounds.

1. Documents become token pieces of at most one sequence's length.
2. Pieces are dealt into partitions of bounded size, and each is packed by
   best-fit decreasing.
3. Dual-feasible functions give each partition a number of sequences that no
   packing can go below.  A partition that meets it is done, but for its
   emptiest sequence.  One with a gap gives up its unfilled sequences.
4. The pieces given up are exchanged: dealt anew over fewer partitions and packed again.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table

LENGTH = 2048
END = 0  # token that closes each document
PIECES = 20_000  # of an average partition
ROUNDS = 6
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Token ids of UTF-8 texts under a vocabulary that drops white space and never merges across it.

    Such a vocabulary gives a text the ids of its words one after another, so
    each distinct word is tokenized once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode(" a \n b ", add_special_tokens=False).ids != [*self._slow(b"a"), *self._slow(b"b")]:
            raise ValueError(f"the vocabulary keeps white space: {path}")
        self.known: dict[bytes, bytes] = {}
        # Whether a plain word is one piece in lower case, and a closing mark another.
        self.plain = all(self._word(w) == self._slow(w) for w in (b"Word", b"word,", b"WORD."))

    def _slow(self, word: bytes) -> list[int]:
        return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids

    def _word(self, word: bytes) -> list[int]:
        """Ids of ASCII letters, with or without one closing mark, straight from the merge table."""
        letters, mark = (word[:-1], word[-1:]) if word[-1:] in (b".", b",") else (word, b"")
        return [t.id for part in (letters.lower(), mark) if part for t in self.tokenizer.model.tokenize(part.decode())]

    def _learn(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            letters = word[:-1] if word[-1:] in (b".", b",") else word
            if not (self.plain and letters.isalpha()):
                rest.append(word)
                continue
            low = letters.lower()
            ids = self.known.get(low)
            if ids is None:
                ids = self.known[low] = np.array(self._word(low), dtype="<u4").tobytes()
            if len(letters) < len(word):
                mark = word[-1:]
                if mark not in self.known:
                    self.known[mark] = np.array(self._slow(mark), dtype="<u4").tobytes()
                ids += self.known[mark]
            self.known[word] = ids
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in rest], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(rest, found))

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = text.split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def _pieces(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path)
        end = np.array([END], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                rows, out = [], []
                for i, text in enumerate(part.column("text")):
                    ids = (encode(text.as_buffer().to_pybytes()) if text.is_valid else b"") + end
                    for n, at in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[at : at + 4 * length]
                        rows.append(i)
                        out.append((n, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), *columns], names=["id", "piece", "start", "length", "ids_crc32"]
                )

    return run


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, by two families of dual-feasible functions.

    A dual-feasible function changes sizes so that no set that fits a bin
    exceeds it afterwards; the changed sizes' sum still needs that many bins.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    # Sizes below a limit vanish, and those that leave less than the limit fill their bin.
    mass, number = np.cumsum(count * size), np.cumsum(count)
    limit = np.arange(1, capacity // 2 + 1)
    middle = mass[capacity - limit] - mass[limit - 1]
    best = max(int(mass[-1]), int((middle + capacity * (number[-1] - number[capacity - limit])).max()))
    bound = -(-best // capacity)
    # Sizes are rounded down to multiples of a k-th, of which k + 1 must not fit.
    for k in range(1, 50):
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        weight = int((count * np.where(whole, size * k, scaled // capacity * capacity)).sum())
        bound = max(bound, -(-weight // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece, and room left in each bin: longest first, each to the fullest bin that takes it."""
    bins, room = np.empty(len(lengths), dtype=np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r: there is a bin with room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = some >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                some &= ~(1 << left)
        else:
            b, left = len(room), capacity
            room.append(capacity)
        left -= need
        room[b] = left
        by_room[left].append(b)
        some |= 1 << left
        bins[i] = b
    return bins, np.array(room, dtype=np.int64)


def _packed(turn: int, capacity: int, last: bool):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, room = best_fit(lengths, capacity)
        freed = np.zeros(len(room), dtype=bool)
        if not last:
            if len(room) > least_bins(lengths, capacity):
                freed = room > 0
            else:
                freed[room.argmax()] = room.max() > 0
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.searchsorted(bins[order], np.arange(len(room)))
        offset = np.empty(len(bins), dtype=np.int64)
        offset[order] = starts - starts[first][bins[order]]
        name = (turn << 56) + (table.column("part")[0].as_py() << 28) + bins
        return (
            table.select(["row", "id", "piece", "start", "length", "ids_crc32"])
            .append_column("sequence_id", pa.array(name))
            .append_column("offset", pa.array(offset))
            .append_column("freed", pa.array(freed[bins]))
        )

    return run


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str | None = None,
    length: int = LENGTH,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most ``length`` tokens.

    A document is the ids of its text and one closing token (a null or empty
    text: only that).  Longer ones are cut into pieces of ``length``.  Returns
    the id, ``piece``, ``start`` (ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  ``vocabulary`` is the path of a tokenizer
    file (default: ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names).
    A special token's name in a text becomes that token, as the tokenizer has
    it.  Repeated rows are packed as documents of their own.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_column].dataType.simpleString()
    fields = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    left = stored(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
        .mapInArrow(_pieces(path, length), fields)
        .withColumn("row", F.monotonically_increasing_id()),
        "pieces",
    )
    done = []
    for turn in range(ROUNDS):
        parts = max(1, round(left.count() / PIECES))
        last = parts == 1 or turn == ROUNDS - 1
        packed = stored(
            left.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)))
            .groupBy("part")
            .applyInArrow(_packed(turn, length, last), f"row long, {fields}, sequence_id long, offset long, freed boolean"),
            "packed",
        )
        done.append(packed.where("not freed"))
        if last:
            break
        left = packed.where("freed").drop("sequence_id", "offset", "freed")
    return functools.reduce(DataFrame.unionByName, done).drop("row", "freed").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
