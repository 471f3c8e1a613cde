"""How the sources of each language differ in their words.

1. Every text's distinct terms are counted once, and each language keeps the
   terms that enough of its documents hold.
2. The kept terms, sorted, become a minimal acyclic transducer (in blocks of
   bounded size).  All texts stream through it to count the kept terms of every
   source; the terms' ordinals stand for them from here on and break ties.
3. Smoothed shares of a source are compared with those of its language (which
   terms set it apart) and of every other source (how far the two lie apart).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranks import numbered
from tidemark.llm.transducer import Transducer
from tidemark.llm.words import batch_words, slices
from tidemark.session import ship_package, stored
from tidemark.sources.tables import read_table

#: ASCII letters and every non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

SCALE = 1_000_000_000  # shares are counted in billionths
DOCUMENTS = 3  # of a language that must hold a term
TOP_TERMS = 200
BLOCK_TERMS = 1_000_000  # of one transducer
BLOCKS_PER_PASS = 8  # transducers that a pass over the texts holds
COMPARED_TERMS = 512  # rows of a matrix of terms and sources

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _groups(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A number for the language and source of every row, and the first row of each number."""
    langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    both = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
    _, first, number = np.unique(both, return_index=True, return_inverse=True)
    return number, first


def _pairs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of occurrences of each distinct combination of ``keys``."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    starts = np.flatnonzero(new)
    return order[starts], np.diff(np.append(starts, len(order)))


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, term, documents)`` for a few texts at a time."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, data, _ = batch_words(part.column("text"), LETTERS)
            text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
            once, _ = _pairs(text, words.hashes)  # each word of a text once
            langs = part.column("lang").dictionary_encode().indices.to_numpy()
            first, documents = _pairs(langs[text[once]], words.hashes[once])
            word, lower = once[first], _LOWER[data]
            terms = [lower[a:b].tobytes() for a, b in zip(words.starts[word].tolist(), words.ends[word].tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(text[word])), pa.array(terms, pa.binary()), pa.array(documents, pa.int64())],
                names=["lang", "term", "documents"],
            )


def _transducer(table: pa.Table) -> pa.Table:
    """One row with the transducer of a block's terms, and the ordinal of its first."""
    table = table.sort_by("ordinal")
    built = Transducer.build(table.column("term").to_pylist())
    return pa.table({"first": table.column("ordinal")[:1], **{name: pa.array([part.tobytes()], pa.binary()) for name, part in built._asdict().items()}})


def _recount(blocks: list[tuple[int, Transducer]]):
    """``(lang, source, ordinal, count)`` of the terms in ``blocks`` for a few texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, data, _ = batch_words(part.column("text"), LETTERS)
                groups, row = _groups(part)
                _, word, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                lower, ordinal = _LOWER[data], np.full(len(word), -1, dtype=np.int64)
                for first, block in blocks:
                    found = block.ordinals(lower, words.starts[word], words.ends[word])
                    ordinal = np.where(found >= 0, found + first, ordinal)
                own = ordinal[which]
                group = groups[np.repeat(np.arange(len(part)), np.diff(words.bounds))][own >= 0]
                own = own[own >= 0]
                at, count = _pairs(group, own)
                rows = pa.array(row[group[at]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(rows), part.column("source").take(rows), pa.array(own[at]), pa.array(count, pa.int64())],
                    names=["lang", "source", "ordinal", "count"],
                )

    return run


def _share(count: str, words: str, terms: str) -> Column:
    """``1 + floor(SCALE * (count + 1) / (words + terms))`` of the named columns, exact for any counts."""
    return F.expr(f"1 + cast({count} + 1 as decimal(20, 0)) * {SCALE} div greatest({words} + {terms}, 1)")


def _distances(table: pa.Table) -> pa.Table:
    """Sums over a block's terms of ``floor((p - q)^2 / q)`` for all ordered pairs of sources."""
    place, ordinal, share = (table.column(c).to_numpy() for c in ("place", "ordinal", "share"))
    base = ordinal < 0  # what each source gives a term that it lacks
    places = np.sort(place[base])
    absent = np.empty(len(places), dtype=np.int64)
    absent[np.searchsorted(places, place[base])] = share[base]
    terms, row = np.unique(ordinal[~base], return_inverse=True)
    shares = np.repeat(absent[None, :], len(terms), axis=0)
    shares[row, np.searchsorted(places, place[~base])] = share[~base]
    sums = [((p - shares.T) ** 2 // shares.T).sum(axis=1) for p in shares.T]
    size = len(places)
    return pa.table({
        "lang_id": pa.array(np.full(size * size, table.column("lang_id")[0].as_py())),
        "place": np.repeat(places, size), "other": np.tile(places, size), "value": np.concatenate(sums),
    })


def source_divergence(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    documents: int = DOCUMENTS, top: int = TOP_TERMS,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    A term is a run of ASCII letters and non-ASCII characters, A-Z lower-cased.
    Each language keeps those that at least ``documents`` of its documents hold.
    A group of ``N`` kept words gives a term it holds ``count`` times the share
    ``p = 1 + floor(10^9 (count + 1) / (N + kept terms))``; against a share
    ``q``, a term diverges by ``floor((p - q)^2 / q)``.

    * Part ``pair``: ``item`` is another source of the language, ``value`` the
      divergence from it over all kept terms (0 if none are kept).
    * Part ``term``: the ``top`` terms of the source that it uses more than its language as a whole.

    Ranks start at 1 in each group and part; ties go to the item that comes first by
    code point.  Null texts, languages and sources count as empty ones, repeated
    rows as documents of their own; an empty table gives an empty result.  Words
    are told apart by 64-bit hashes within a few texts, and by their text beyond.
    A language's rows of part ``pair`` grow with the square of its sources.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_column, "lang"), (source_column, "source"))],
        F.col(text_column).cast("binary").alias("text"),
    )
    kept = stored(
        texts.select("lang", "text").mapInArrow(_document_terms, "lang string, term binary, documents long")
        .groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= documents).drop("documents"),
        "kept_terms",
    )
    vocabulary = stored(numbered(kept.select("term").distinct(), "term", "ordinal"), "vocabulary")
    blocks = stored(
        vocabulary.groupBy(F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")).applyInArrow(
            _transducer, "first long, arcs binary, targets binary, skips binary, final binary"),
        "transducers",
    )
    counted = None
    firsts = sorted(r[0] for r in blocks.select("first").collect())  # one for each BLOCK_TERMS terms
    for at in range(0, max(1, len(firsts)), BLOCKS_PER_PASS):
        loaded = [
            (r.first, Transducer(*[np.frombuffer(part, kind) for part, kind in zip(r[1:], (np.int64, np.int32, np.int64, np.bool_))]))
            for r in blocks.where(F.col("first").isin(firsts[at : at + BLOCKS_PER_PASS])).select("first", *Transducer._fields).collect()
        ]
        part = texts.mapInArrow(_recount(loaded), "lang string, source string, ordinal long, count long")
        counted = part if counted is None else counted.unionByName(part)
    of_lang = kept.join(vocabulary, "term").select("lang", "ordinal")
    counts = stored(
        counted.groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count")).join(of_lang, ["lang", "ordinal"], "left_semi"),
        "term_counts",
    )

    # One row for each group and language from here on, beside the counts.
    terms = of_lang.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("words")), ["lang", "source"], "left")
        .join(terms, "lang", "left")
        .select("lang", "source", F.coalesce("words", F.lit(0)).alias("words"), F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "words", "terms"))

    apart = F.col("share") - F.col("lang_share")
    totals = groups.groupBy("lang").agg(F.sum("words").alias("lang_words"))
    whole = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("lang_count")).join(totals, "lang").join(terms, "lang").select(
        "lang", "ordinal", _share("lang_count", "lang_words", "terms").alias("lang_share"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "ordinal")
    leading = (
        shares.join(whole, ["lang", "ordinal"]).where(apart > 0)
        .select("lang", "source", "ordinal", F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(vocabulary, "ordinal")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    )

    block = F.floor(F.col("ordinal") / COMPARED_TERMS)
    used = counts.select("lang", block.alias("block")).distinct()
    bases = groups.join(used, "lang").select(
        "lang", "block", "group", F.lit(-1).cast("long").alias("ordinal"), _share("0", "words", "terms").alias("share"))
    ids = groups.groupBy("lang").agg(F.min("group").alias("lang_id"))
    sums = (
        shares.select("lang", block.alias("block"), "group", "ordinal", "share").unionByName(bases).join(ids, "lang")
        .select("lang_id", "block", F.col("group").alias("place"), "ordinal", "share")
        .groupBy("lang_id", "block").applyInArrow(_distances, "lang_id long, place long, other long, value long")
        .groupBy("place", "other").agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("group").alias("other"))
    pairs = (
        groups.select("lang", "source", F.col("group").alias("place")).join(others, "lang").where("place != other")
        .join(sums, ["place", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    by_distance = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return pairs.withColumn("rank", F.row_number().over(by_distance)).unionByName(leading)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ from each other and from their language."""
    return source_divergence(read_table(spark, folder, "documents"))
