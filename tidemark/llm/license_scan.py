"""License notices in texts by diagonal voting.

All rolling word pairs of all texts are joined with the pairs of known notices
and phrases.  A hit votes for its diagonal, the offset between the place in the
text and the place in the notice: a copied passage gathers its votes on one
diagonal, and a word added or left out moves the rest to a neighbouring one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import ALNUM, batch_words, mix, slices
from tidemark.session import ship_package
from tidemark.sources.tables import read_table

#: Phrases whose words must stand next to each other, with their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

#: Opening or closing sentences of common licenses, with their labels.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl-notice"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lgpl-notice"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "agpl-notice"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
]

MAX_PAIRS = 100_000  # of all notices together: they are sent to every executor
COVERED = 0.75  # share of a notice's word pairs that a span must hold
SHIFT = 3  # diagonals this far apart belong to one copy
_END = -1


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]).view(np.int64)


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word pair and, after a text's last pair, one with its number of words and its id."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            words, _, _ = batch_words(part.column("text"), ALNUM)
            count = np.diff(words.bounds)
            n = len(words.hashes) + part.num_rows
            text = np.repeat(np.arange(part.num_rows), count + 1)
            first = (words.bounds[:-1] + np.arange(part.num_rows))[text]
            place = np.arange(n) - first
            last = place == count[text]
            pair = np.full(n, _END, np.int64)
            inner = ~last
            inner[np.flatnonzero(last)[count > 0] - 1] = False  # a text's last word opens no pair
            at = place[inner] + words.bounds[:-1][text[inner]]
            pair[inner] = _pairs(words.hashes)[at] if len(words.hashes) > 1 else pair[inner]
            keep = inner | last
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row").take(pa.array(text[keep])),
                    part.column("id").take(pa.array(np.where(last, text, 0)[keep], mask=~last[keep])),
                    pa.array(place[keep].astype(np.int32)),
                    pa.array(pair[keep]),
                ],
                names=["row", "id", "place", "pair"],
            )


def _entries(phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> list[tuple]:
    texts = [*phrases, *notices]
    words, _, _ = batch_words(pa.array([t for t, _ in texts], pa.binary()), ALNUM)
    out = [(_END, 0, 0, 1, "", True)]
    for i, (text, label) in enumerate(texts):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        if len(own) < 2:
            raise ValueError(f"a phrase or notice needs two words or more: {text!r}")
        out += [(int(p), i + 1, at, len(own) - 1, label, i < len(phrases)) for at, p in enumerate(_pairs(own))]
    if len(out) > MAX_PAIRS:
        raise ValueError(f"phrases and notices hold more than {MAX_PAIRS} word pairs; scan with parts of them")
    return out


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its words, places of the phrases, and labels of phrases and notices found.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  ``n_base`` counts the places of all phrases, ``first_word``
    and ``last_word`` are the smallest and largest start of one (else null),
    and ``score`` is the largest share of a phrase or notice that the text
    holds in one place.  A null or empty text has no words and score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    entries = spark.createDataFrame(
        _entries(phrases, notices), "pair long, entry int, at int, pairs int, label string, base boolean"
    )
    hits = (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(text_column).cast("binary").alias("text"),
        )
        .mapInArrow(_rolling, f"row long, id {kind}, place int, pair long")
        .join(F.broadcast(entries), "pair")
    )
    diagonals = hits.groupBy("row", "entry", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"),
        F.min("place").alias("start"),
        F.max("place").alias("stop"),
        *(F.first(c).alias(c) for c in ("pairs", "label", "base")),
        F.max("id").alias("id"),
    )
    # Neighbouring diagonals that follow each other closely are one copy with words added or left out.
    along = Window.partitionBy("row", "entry").orderBy("start", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) > SHIFT) | (
        F.col("start") - F.lag("stop").over(along) > 2 * SHIFT
    )
    spans = (
        diagonals.withColumn("span", F.sum(F.when(F.col("base") | apart, 1).otherwise(0)).over(along))
        .groupBy("row", "entry", "span")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            *(F.first(c).alias(c) for c in ("pairs", "label", "base")),
            F.max("id").alias("id"),
        )
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("pairs")))
    )
    is_end, is_phrase = F.col("entry") == 0, F.col("base") & (F.col("entry") > 0) & (F.col("votes") == F.col("pairs"))
    is_notice = ~F.col("base") & (F.col("share") >= COVERED) & (F.col("stop") - F.col("start") < 2 * F.col("pairs"))
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",")
    return (
        spans.groupBy("row")
        .agg(
            F.max(F.when(is_end, F.col("id"))).alias(id_column),
            F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
            F.count(F.when(is_phrase, 1)).alias("n_base"),
            F.min(F.when(is_phrase, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(is_phrase, F.col("start"))).cast("long").alias("last_word"),
            joined(is_phrase).alias("base_labels"),
            joined(is_phrase | is_notice).alias("labels"),
            F.coalesce(F.max(F.when(is_phrase | ~F.col("base"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every text of ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
