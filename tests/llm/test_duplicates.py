"""Near duplicates equal a brute-force search over all pairs; odd rows have defined results."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.components import components
from tidemark.llm.embedding_duplicates import duplicate_embeddings, embedding_duplicates
from tidemark.llm.near_duplicates import drop_near_duplicates, near_duplicate_documents, near_duplicates
from tidemark.sources.tables import read_table


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").replace("\f", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def expected_components(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    full = [i for i in sets if sets[i]]
    links = []
    for n, i in enumerate(full):
        for j in full[:n]:
            a, b = sets[i], sets[j]
            if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
                continue
            shared = len(a & b)
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                links.append((i, j))
    return {i: (len(sets[i]), root, root == i) for i, root in smallest_reachable(texts, links).items()}


def test_chains_and_odd_links_give_smallest_reachable_nodes(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), (1, 2), (2, 1), (7, 7), (None, 4), *((500, 500 + i) for i in range(1, 40))]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in chain}, 1: 1, 2: 1, **{i: 500 for i in range(500, 540)}}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_documents_equal_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_documents(spark, folder).collect()}
    assert got == expected_components(texts, 2, 80)


def test_large_group_of_unequal_edits_keeps_every_link(spark):
    """Edits of one text, some so strong that few others still resemble them."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(80)]
    texts = {}
    for i in range(350):
        words = list(base)
        for k in rng.sample(range(80), rng.choice([0, 1, 2, 3, 5, 7, 9])):
            words[k] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    texts |= {1000: None, 1001: "", 1002: " \t\n", 1003: "one", 1004: "ONE", 1005: " ", 1006: base[0] + " word" * 30_000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, node string, bucket int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle=2).collect()}
    assert got == expected_components(texts, 2, 80)


def test_empty_table_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).count() == 0
    got = near_duplicates(spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (None, None)], kind)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (5, text + " end"), (5, text + " end"), (8, "other words here"), (8, "other words here"), (9, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kept string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in got.collect()) == [0, 3, 8, 9]


def expected_vectors(vectors, cosine):
    good = {}
    for i, v in vectors.items():
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))
    links = [(a, b) for a in good for b in good if a < b and len(good[a]) == len(good[b]) and good[a] @ good[b] >= cosine]
    roots = smallest_reachable(vectors, links)
    count = Counter(i for pair in links for i in pair)
    return {i: (count[i], roots[i], roots[i] == i) for i in vectors}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_embeddings_equal_all_pairs(spark, data_dir, name):
    if not os.path.exists(f"{data_dir}/{name}"):
        pytest.skip(name)
    vectors = {r.vec_id: r.embedding for r in read_table(spark, f"{data_dir}/{name}", "embeddings").collect()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicate_embeddings(spark, f"{data_dir}/{name}").collect()}
    assert got == expected_vectors(vectors, 0.9)


def test_large_group_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = {i: (centre + rng.standard_normal(16) * rng.choice([0.05, 0.3, 0.5])).tolist() for i in range(900)}
    vectors |= {2000 + i: centre.tolist() for i in range(200)}
    vectors |= {3000: None, 3001: [], 3002: [0.0] * 16, 3003: [float("nan")] * 16, 3004: [None, *[1.0] * 15], 3005: [float("inf")] * 16}
    vectors |= {3006: [1.0, 2.0], 3007: [2.0, 4.0], 3008: [1e-300, 2e-300]}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(table).collect()}
    want = expected_vectors({i: v for i, v in vectors.items() if i != 3008} | {3008: [1.0, 2.0]}, 0.9)
    links = sum(x[0] for x in want.values())
    assert {i: x[1:] for i, x in got.items()} == {i: x[1:] for i, x in want.items()}
    assert 0.999 * links <= sum(x[0] for x in got.values()) <= links
