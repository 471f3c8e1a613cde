"""Shards are contiguous, gapless and nearly equal in bytes."""

import zlib

from tidemark.llm.sharding import balanced_shards


def test_shards_cut_the_running_size_evenly(spark):
    texts = [None, "", "é" * 50, *("x" * (i * 37 % 900) for i in range(700)), *["same"] * 300]
    rows = [(i, t, "b") for i, t in enumerate(texts)] + [(None, "no id", "b"), (5, texts[5], "b")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, size string"), 7).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["size"], r.text_crc32) for r in got) == sorted(
        (-1 if i is None else i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r)
    assert sorted(by) == list(range(7))
    share = sum(r["size"] for r in got) / 7
    assert all(abs(sum(r["size"] for r in own) - share) <= 916 for own in by.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())
    ordered = [r.doc_id if r.doc_id is not None else -1 for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert ordered == sorted(ordered)


def test_empty_table_and_one_row(spark):
    kind = "doc_id long, text string"
    assert balanced_shards(spark.createDataFrame([], kind), 4).count() == 0
    assert [r.slot for r in balanced_shards(spark.createDataFrame([(1, "a")], kind), 4).collect()] == [0]
