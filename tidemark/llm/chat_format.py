"""Conversations as training text: one string each, with the spans that count in the loss."""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.chat_template import ChatTemplate
from tidemark.session import ship_package

#: Strings that mark turns here or in common chat formats; inside a message they are escaped.
CONTROLS = ("<|role|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

TEMPLATE = """<s>{% for turn in turns %}<|role|>{{ turn.role }}<|text|>{% if turn.role == 'assistant' %}\
{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}<|end|>{% endfor %}</s>"""

_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


@functools.lru_cache(maxsize=4)
def compiled(source: str) -> ChatTemplate:
    return ChatTemplate(source, CONTROLS)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, key: str = "conv_id") -> DataFrame:
    """Per conversation: ``formatted`` text and ``loss_spans``, its parts to learn as ``(start, end)`` code points.

    Rows are ordered by ``turn``; ties go by role and text, and repeated rows
    are turns of their own.  A null role or text is empty.  A conversation is
    one training example, so all its turns meet in one row.
    """
    ship_package(turns.sparkSession)
    compiled(template)  # an error in the template shows here and not in a task
    kind = turns.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = compiled(template)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [make.render(turns=own) for own in part.column("turns").to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in m.spans] for m in made]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array([m.text for m in made], pa.string()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ],
                    names=["key", "formatted", "loss_spans"],
                )

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return (
        turns.groupBy(F.col(key).alias("key"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
        .mapInArrow(run, f"key {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")
        .withColumnRenamed("key", key)
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation in the standard template, as they were."""
    return [(ChatTemplate.unescape(role), ChatTemplate.unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations in the standard template and read them back: counts and digests of turns and of the loss text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                read = read_turns(text)
                loss = "".join(ChatTemplate.unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in read)
                digest = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                rows.append((len(read), digest[0], len(loss), digest[1], len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *columns],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    made = format_conversations(turns)
    kind = made.schema["conv_id"].dataType.simpleString()
    return made.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
