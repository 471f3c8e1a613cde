"""Secrets in texts: known shapes, and random strings exposed by a tokenizer.

A byte-pair vocabulary covers ordinary words with few tokens and needs many for
random characters, so a low number of characters per token marks a random string.
"""

from __future__ import annotations

import base64
import bisect
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[SECRET]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")

#: Least length of a random string, and most characters per token in it.
RANDOM_LENGTH, RANDOM_RATIO = 20, 2.2
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % RANDOM_LENGTH)
_RUN_BYTE = np.zeros(256, dtype=bool)
_RUN_BYTE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True

#: Hex digests of usual lengths, UUIDs, plain numbers and dates are known identifiers.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
#: Split rule that belongs to the vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(text: str, vocabulary: str) -> bool:
    """Whether a run of characters looks drawn at random: letters and digits mixed, and few characters per token."""
    if _KNOWN.fullmatch(text) or not re.search("[0-9]", text) or not re.search("[A-Za-z]", text):
        return False
    parts = [text[i : i + 256] for i in range(0, len(text), 256)]  # token search slows down on long runs
    return len(text) <= RANDOM_RATIO * sum(map(len, _encoding(vocabulary).encode_ordinary_batch(parts, num_threads=1)))


def secret_spans(text: str, vocabulary: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, in code points, by start and then kind as in ``KINDS``."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), kind) for kind, shape in (("access", _ACCESS), ("hex", _HEX)) for m in shape.finditer(text)]
    known = sorted(found)
    starts, reached = [start for start, _, _ in known], list(itertools.accumulate((end for _, end, _ in known), max))
    for m in _RUN.finditer(text):
        before = bisect.bisect_left(starts, m.end())  # known spans that start before the run's end
        if not (before and reached[before - 1] > m.start()) and is_random(m[0], vocabulary):
            found.append((*m.span(), "random"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _suspects(texts: pa.Array) -> np.ndarray:
    """Rows that can hold a secret: those with a keyword, an access key's prefix or a long run."""
    parts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    ends = np.cumsum(np.fromiter((len(x) + 1 for x in parts), dtype=np.int64, count=len(parts)))
    stops = np.flatnonzero(~_RUN_BYTE[data])
    long = stops[np.flatnonzero(np.diff(stops, prepend=-1) > RANDOM_LENGTH)]
    out = np.zeros(len(parts), dtype=bool)
    out[np.searchsorted(ends, long, side="right")] = True
    for i in np.flatnonzero(~out):
        low = parts[i].lower()
        out[i] = b"akia" in low or any(word in low for word in _KEYWORDS)
    return out


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scanned(vocabulary: str):
    clean = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [clean] * part.num_rows
                for i in np.flatnonzero(_suspects(part.column("text"))):
                    spans = secret_spans(part.column("text")[i].as_py().decode("utf-8", "replace"), vocabulary)
                    base = [s for s in spans if s[2] != "random"]
                    counts = (sum(s[2] == kind for s in base) for kind in KINDS[:3])
                    rows[i] = (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))
                kinds = [pa.int64()] * 3 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                    names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
                )

    return run


def vocabulary_path(path: str | None) -> str:
    """``path``, or the byte-pair ranks in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """Per row: counts of assigned values, access keys and hex strings, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end`` in code points; ``base_sha256`` is the
    SHA-256 of that list without the random strings.  A null or empty text has none.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
        .mapInArrow(
            _scanned(vocabulary_path(vocabulary)),
            f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        )
        .withColumnRenamed("id", id_column)
    )


def redact(text: str, vocabulary: str) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``PLACEHOLDER``."""
    out, at = [], 0
    for start, end, _ in secret_spans(text, vocabulary):
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(
    docs: DataFrame, text_column: str = "text", size_column: str = "n_chars", vocabulary: str | None = None
) -> DataFrame:
    """``docs`` with every secret in the text replaced, and the text's length where it changed; all else stays."""
    ship_package(docs.sparkSession)
    path, docs_columns = vocabulary_path(vocabulary), docs.columns
    place = docs_columns.index(text_column)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column):
                texts = part.column(place)
                rows = np.flatnonzero(_suspects(texts.cast(pa.binary())))
                if len(rows):
                    values, changed = texts.to_pylist(), {}
                    for i in rows.tolist():
                        if (clean := redact(values[i], path)) != values[i]:
                            values[i], changed[i] = clean, len(clean)
                    part = part.set_column(place, part.schema.field(place), pa.array(values, texts.type))
                    if size_column in docs_columns:
                        at = docs_columns.index(size_column)
                        sizes = [changed.get(i, n) for i, n in enumerate(part.column(at).to_pylist())]
                        part = part.set_column(at, part.schema.field(at), pa.array(sizes, part.schema.field(at).type))
                yield part

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return scan_secrets(read_table(spark, folder, "documents"))
