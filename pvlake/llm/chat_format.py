"""Conversations as training text: turns marked by control strings, with spans for what the model learns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm.chat_template import compiled

#: Strings that mark turns in this or other common chat formats; none may come out of a message.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = """
{%- for m in messages -%}
<|im_start|>{{ m.role | escape }}<|im_sep|>
{%- if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
{%- else %}{{ m.text | escape }}{% endif -%}
<|im_end|>
{%- endfor -%}
"""

_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)

#: Characters from which a long conversation goes on in another part.
PART = 1_000_000


@cache
def escaping(control: tuple[str, ...] = CONTROL) -> tuple[Callable[[str | None], str], Callable[[str], str]]:
    """Functions that escape control strings in a text, and that undo it.

    A backslash is put behind the first character of each control string, and one
    more where a text already has such backslashes, so undoing gives back any text.
    That needs strings whose first characters stand nowhere else in them.
    """
    starts = {c[0] for c in control}
    if any(len(c) < 2 or starts & set(c[1:]) or "\\" in c for c in control):
        raise ValueError("the first character of a control string must not stand further on in any of them, nor a backslash")
    either = "|".join(re.escape(c[0]) + r"\\*" + f"(?={re.escape(c[1:])})" for c in control)
    escaped = "|".join(re.escape(c[0]) + r"\\+" + f"(?={re.escape(c[1:])})" for c in control)
    add, remove = re.compile(either), re.compile(escaped)
    return lambda text: add.sub(lambda m: m[0] + "\\", text or ""), lambda text: remove.sub(lambda m: m[0][:-1], text)


def formatted(turns: DataFrame, template: str = TEMPLATE, control: tuple[str, ...] = CONTROL, id_col: str = "conv_id",
              order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each conversation as one text: ``conv_id, part, text, learned``.

    ``learned`` holds the spans of ``text`` that a model learns to write, as
    ``array<struct<start, end>>`` in code points.  A conversation beyond a million
    characters goes on in further parts, cut between messages; its parts joined in
    order are the whole.  Turns are taken by ``order_col``, then role and text, so
    repeated turns stay; null roles and texts are written as nothing.  Rows without
    an id form one conversation.

    Conversations are sorted, not gathered: a task reads their messages one by one,
    and one conversation may be longer than its memory.
    """
    schema = f"conv_id {turns.schema[id_col].dataType.simpleString()}, part int, text string, learned array<struct<start:long,end:long>>"

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template, {"escape": escaping(control)[0]})
        rows = (row for batch in batches for row in batch.to_pylist())
        ready, size = [], 0
        for conv_id, messages in groupby(rows, key=itemgetter("conv_id")):
            part, texts, spans, length = 0, [], [], 0
            for piece in render(messages):
                if piece is None:
                    if length >= PART:
                        ready.append((conv_id, part, "".join(texts), spans))
                        yield _batch(ready)
                        part, texts, spans, length = part + 1, [], [], 0
                        ready, size = [], 0
                    continue
                text, learn = piece
                if learn and text:
                    if spans and spans[-1]["end"] == length:
                        spans[-1]["end"] += len(text)
                    else:
                        spans.append({"start": length, "end": length + len(text)})
                texts.append(text)
                length += len(text)
            if length or not part:
                ready.append((conv_id, part, "".join(texts), spans))
                size += length
            if size >= PART:
                yield _batch(ready)
                ready, size = [], 0
        if ready:
            yield _batch(ready)

    out_type = turns.select(F.col(id_col).alias("conv_id")).limit(0).toArrow().schema.field("conv_id").type

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [out_type, pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["conv_id", "part", "text", "learned"])

    wanted = turns.select(F.col(id_col).alias("conv_id"), F.col(order_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return wanted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(of_partition, schema)


def read_turns(text: str, control: tuple[str, ...] = CONTROL) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a text in the format of ``TEMPLATE``, as they were before."""
    plain = escaping(control)[1]
    return ((plain(role), plain(said)) for role, said in _TURN.findall(text))
