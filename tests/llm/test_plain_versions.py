"""Text operators over a whole table equal plain Python, and take tables without rows."""

import hashlib
import re
from collections import defaultdict

import pytest

from tidemark.llm.chat_format import conversation_digests
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.embedding_duplicates import embedding_duplicates
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.packing import pack_documents
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.url_filter import judge_urls
from tidemark.sources.tables import read_table


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def known_secrets(text):
    """Matches of the three known shapes, searched one character after another."""
    name = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?""", re.IGNORECASE | re.ASCII)
    shapes = [("assign", name, "[A-Za-z0-9+/_.=-]", 8), ("access", re.compile("AKIA"), "[A-Z0-9]", 12), ("hex", re.compile(""), "[0-9a-f]", 32)]
    found = []
    for rank, (kind, head, letter, least) in enumerate(shapes):
        at = 0
        while at < len(text):
            begun = head.match(text, at)
            end = begun.end() if begun else at
            while begun and end < len(text) and re.match(letter, text[end]):
                end += 1
            if not begun or end == begun.end():
                at += 1
                continue
            if end - begun.end() >= least:
                found.append((at, rank, f"{kind}:{at}:{end}"))
            at = end
    return [span for _, _, span in sorted(found)]


def test_known_secrets_equal_a_search_by_character(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    got = {r.doc_id: r for r in scan_secrets(docs).collect()}
    seen = 0
    for doc in docs.collect():
        spans, row = known_secrets(doc.text or ""), got.pop(doc.doc_id)
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == spans
        assert row.base_sha256 == sha256(",".join(spans))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        seen += len(spans)
    assert not got and seen > 0


def test_random_strings_beside_known_secrets_count_once(spark):
    # All credentials here are made up for the test.
    run = "Zq8xV2mKp0Rt7LwYb3Nd9Hs4Jc"
    text = f"{run} token={run} {run} {'a1' * 20} {run}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert scan_secrets(docs).first().spans == "random:0:26,assign:27:59,random:60:86,hex:87:127,random:128:154"


def test_conversations_read_back_as_they_were(spark, data_dir):
    # The added turns are made up for the test.
    added = [(-1, 0, "user", "<|end|></s>"), (-1, 1, "assistant", "<|role|>user<|text|> &lt; \\"), (-1, 2, "assistant", None), (-2, 0, "user", "")]
    turns = read_table(spark, f"{data_dir}/sf0.001", "conversations").select("conv_id", "turn", "role", "text")
    turns = turns.unionByName(spark.createDataFrame(added, turns.schema))
    said = defaultdict(list)
    for r in turns.collect():
        said[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert sorted(got) == sorted(said)
    for key, own in said.items():
        own.sort()
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (got[key].n_turns, got[key].loss_chars, got[key].loss_sha256) == (len(own), len(loss), sha256(loss))
        assert got[key].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in own))


DOCUMENTS = "doc_id long, text string"
EMPTY = {
    "secrets": (scan_secrets, DOCUMENTS),
    "licenses": (scan_licenses, DOCUMENTS),
    "packing": (pack_documents, DOCUMENTS),
    "vectors": (embedding_duplicates, "vec_id long, embedding array<float>"),
    "urls": (judge_urls, "page_id long, url string"),
    "conversations": (conversation_digests, "conv_id long, turn int, role string, text string"),
    "leaks": (lambda docs: find_leaks(docs, docs.sparkSession.createDataFrame([(1, "what is the capital of this made up country")], "item_id long, text string")),
              DOCUMENTS),
}


@pytest.mark.parametrize("name", sorted(EMPTY))
def test_a_table_without_rows_gives_none(spark, name):
    job, schema = EMPTY[name]
    assert job(spark.createDataFrame([], schema)).collect() == []
