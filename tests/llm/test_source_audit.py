"""Source divergence equals a plain version on whole texts; the vocabulary finds every term and nothing else."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.source_audit import source_divergence
from tidemark.llm.transducer import Transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def ordinals(built, words):
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    return built.ordinals(data, ends - [len(w) for w in words], ends).tolist()


def test_transducer_gives_every_term_its_place():
    rng = random.Random(5)
    words = {bytes(rng.choices(b"abc\xc3\xa9", k=rng.randint(1, 7))) for _ in range(600)}
    terms, others = sorted(words)[::2], sorted(words)[1::2]
    built = Transducer.build(terms)
    assert ordinals(built, terms) == list(range(len(terms)))
    assert set(ordinals(built, others)) == {-1}
    assert len(built.final) < len({t[:i] for t in terms for i in range(len(t) + 1)})  # endings are shared
    assert ordinals(Transducer.build([]), [b"a"]) == [-1]


def expected(rows, top=200):
    documents, count, groups = Counter(), Counter(), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents.update((lang, t) for t in set(terms))
        count.update((lang, source, t) for t in terms)
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for (a, t), n in documents.items() if a == lang and n >= 3)
        sources = sorted(s for a, s in groups if a == lang)
        words = {s: sum(count[lang, s, t] for t in kept) for s in sources}

        def share(n, total):
            return 1 + 10**9 * (n + 1) // (total + len(kept))

        whole = {t: share(sum(count[lang, s, t] for s in sources), sum(words.values())) for t in kept}
        for s in sources:
            own = {t: share(count[lang, s, t], words[s]) for t in kept}
            pairs = [(o, sum((own[t] - q) ** 2 // q for t in kept for q in [share(count[lang, o, t], words[o])])) for o in sources if o != s]
            terms = [(t, (own[t] - q) ** 2 // q) for t, q in whole.items() if count[lang, s, t] and own[t] > q]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, n + 1) for n, (item, value) in enumerate(items[:most])]
    return sorted(out)


def test_divergence_equals_plain_version(spark):
    rng = random.Random(7)
    words = ["Tide", "tide", "mark", "Éa", "éa", "x1y", "don't", "日本", "zu", "a" * 5000]
    rows = [(" ".join(rng.choices(words[: 4 + n % 7], k=n % 9)), rng.choice(["en", "de", None]), rng.choice("abc")) for n in range(60)]
    rows += [(None, "en", None), ("", "", ""), ("\x00 12 _", "fr", "only"), ("tide tide", "fr", "only"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("ordinal", F.lit("named like a column of the operator"))
    got = source_divergence(docs)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert source_divergence(docs.limit(0)).count() == 0

