"""Mixed sources meet their targets; odd rows have defined results."""

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.mixing import mix_sources, rates


@pytest.mark.parametrize("part", [0.001, 0.3, 1.0, 1.4, 1.999, 2.0, 0.0])
def test_rates_reach_any_target(part):
    words, documents = np.array([0, 1, 7, 300, 20_000]), np.array([4, 50, 900, 20, 1])
    total = (words * documents).sum()
    rate = rates(words, documents, part * total)
    assert (rate * words * documents).sum() == pytest.approx(part * total, rel=1e-6)
    assert ((0 <= rate) & (rate <= 2)).all()


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", "é", None]), "x") for n in range(1500)]
    rows += [(n, "eleven words make this text one of very many equal ones", "b", "x") for n in range(2000, 4500)]
    rows += [(5000, None, "a", "x"), (5001, " \t\n", "empty", "x"), (5002, "long " * 3_000, "c", "x"), (5003, "one\x0btwo\xa0three", "a", "x")]
    rows += [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)

    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").replace("\xa0", "_").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while set(target) != set(size):
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        level = left / sum(weight[s] for s in size if s not in full)
        over = {s for s in size if s not in full and weight[s] * level > 2 * size[s] or s in full}
        if over == full:
            target = {s: 2 * size[s] if s in full else weight[s] * level for s in size}
        full = over

    source_of, taken = {r[0]: r[2] for r in rows}, Counter()
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == size[source] and r.target == pytest.approx(target[source])
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r["size"]
        taken[source] += r.taken
    assert {s: taken[s] for s in size} == pytest.approx(target, abs=12)
    assert sorted(map(tuple, mix_sources(docs.repartition(3)).collect())) == sorted(map(tuple, got))


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None)], "doc_id long, text string, source string")
    assert [(r["size"], r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mix_sources(docs.limit(0)).count() == 0
