"""Render conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tillwatch.llm.corpus import coalesce_to_empty
from tillwatch.llm.execution import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_text_batches,
)
from tillwatch.llm.template_compiler import RenderResult, compile_template
from tillwatch.llm.template_sandbox import unescape
from tillwatch.runtime import broadcast_if_small

# Every control token begins with "<|", so escaping that prefix prevents token injection through a role or text.
CHATML = r"""
{%- for message in messages -%}
    {{- turn_start ~ message.role | escape("<|", "\n") ~ "\n" -}}
    {%- set content = message.content | escape("<|") -%}
    {%- if message.role == "assistant" -%}
        {%- generation -%} {{- content -}} {%- endgeneration -%}
    {%- else -%}
        {{- content -}}
    {%- endif -%}
    {{- turn_end ~ "\n" -}}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{- turn_start ~ "assistant\n" -}}
{%- endif -%}
"""
_CHATML_TURN = re.compile(
    r"<\|im_start\|>((?:[^\\\n]|\\.)*+)\n(.*?)<\|im_end\|>\n", re.DOTALL
)

FORMATTED_SCHEMA = "conv_id bigint, section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>"
_SUMMARY_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

MAX_TURNS = 4096
MAX_CHARS = 1 << 24
_LAST_TURN = (1 << 63) - 1


def compile_chatml(add_generation_prompt: bool = False) -> Callable[..., RenderResult]:
    """Compile the ``CHATML`` template, optionally ending with a generation prompt for the assistant's next turn."""
    control_tokens = {"turn_start": "<|im_start|>", "turn_end": "<|im_end|>"}
    return compile_template(
        CHATML, control_tokens | {"add_generation_prompt": add_generation_prompt}
    )


def parse_chatml(text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered by the ``CHATML`` template into the original role and text of each turn."""
    return (
        (unescape(turn[1]), unescape(turn[2])) for turn in _CHATML_TURN.finditer(text)
    )


def format_conversations(
    turns: DataFrame,
    template: Callable[..., RenderResult],
    max_turns: int = MAX_TURNS,
    max_chars: int = MAX_CHARS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows to ``FORMATTED_SCHEMA``; loss spans mark the code points to train on.

    The compiled template receives ``messages``, each with ``role`` and ``content``. A conversation produces one row,
    with section and part 0, unless it exceeds ``max_turns`` or ``max_chars``. In that case it is partitioned into
    sections by turn number and split at turn boundaries into parts, each rendered as a separate conversation.

    Turns are ordered by number, nulls last, with ties broken by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped, other columns are
    ignored, and empty input produces empty output.
    """
    normalized = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(_LAST_TURN)).alias("turn"),
        coalesce_to_empty("role").alias("role"),
        coalesce_to_empty("text").alias("text"),
    )
    long_conversations = broadcast_if_small(
        normalized.groupBy("conv_id").count().filter(col("count") > max_turns)
    )
    section = when(isnull("count"), 0).otherwise(expr(f"turn div {max_turns:d}"))
    ordered = (
        normalized.join(long_conversations, "conv_id", "left")
        .select(*normalized.columns, section.alias("section"))
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for key, section_rows in groupby(
            _rows(batches), itemgetter("conv_id", "section")
        ):
            for part, messages in enumerate(
                _chunk_messages(section_rows, max_turns, max_chars)
            ):
                rendered = template(messages=messages)
                buffer.append((*key, part, *rendered))
                if (buffer_size := buffer_size + len(rendered.text) + 1) >= SLICE_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffer_size = [], 0
        yield list(zip(*buffer))

    return map_partitions(ordered, render_partition, FORMATTED_SCHEMA)


def summarize_chatml(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from ``CHATML`` text, for reconciliation with the source.

    ``turns_sha256`` covers each role and text followed by a line feed, and ``loss_sha256`` covers the unescaped text
    in the loss spans. The digests are order-dependent, so parts are hashed incrementally in order.
    """

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summaries = (
            (conv_id, *_summarize_conversation(parts))
            for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id"))
        )
        return (list(zip(*chunk)) for chunk in batched(summaries, 4096))

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_partitions(ordered, summarize_partition, _SUMMARY_SCHEMA)


CHAT_SUMMARY_SQL = """
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
       sum(length(answer))::BIGINT AS loss_chars,
       sha256(string_agg(answer, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256
FROM (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           coalesce(CASE WHEN role = 'assistant' THEN text END, '') AS answer
    FROM conversations WHERE conv_id IS NOT NULL
)
GROUP BY conv_id
"""


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_text_batches(batches) for row in batch.to_pylist())


def _chunk_messages(
    rows: Iterable[dict], max_turns: int, max_chars: int
) -> Iterator[list[dict]]:
    messages, chunk_chars = [], 0
    for row in rows:
        message_chars = len(row["role"]) + len(row["text"])
        if messages and (
            len(messages) == max_turns or chunk_chars + message_chars > max_chars
        ):
            yield messages
            messages, chunk_chars = [], 0
        messages.append({"role": row["role"], "content": row["text"]})
        chunk_chars += message_chars
    yield messages


def _summarize_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chatml(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
