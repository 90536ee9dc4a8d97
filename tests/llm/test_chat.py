"""Tests for templates and chat formatting. All conversation turns defined here are synthetic."""

import duckdb
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tillwatch.llm.__main__ import main
from tillwatch.llm.chat import (
    CHAT_SUMMARY_SQL,
    compile_chatml,
    format_conversations,
    parse_chatml,
    summarize_chatml,
)
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.template_compiler import compile_template, fold
from tillwatch.llm.template_sandbox import escape, unescape
from tillwatch.llm.template_syntax import Constant, Name, Output, TemplateError, parse
from tillwatch.runtime import create_local_df
from tillwatch.sources.storage import SnapshotTable

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "assistant", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def assert_round_trips(turns_df, **limits) -> None:
    with duckdb.connect() as connection:
        connection.register("conversations", turns_df.toArrow())
        expected = connection.sql(CHAT_SUMMARY_SQL)
        summary_df = summarize_chatml(
            format_conversations(turns_df, compile_chatml(), **limits)
        )
        assert_same_rows(summary_df.select(expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + n * 2 }} {{ (1 + n) % 3 }} {{ -n // 2 }} {{ n - 1 - 1 }}", "7 1 -2 1"),
        (
            "{{ items[-1] ~ items | length }} {{ items[1:] | join(', ') | upper }}",
            "c3 B, C",
        ),
        (
            "{{ missing }}{{ missing.deeper }}{{ missing or 'or' }} {{ n and 'and' }}",
            "or and",
        ),
        (
            "{{ 'yes' if not n == 4 and 'z' not in items else 'no' }} {{ missing is not defined }}",
            "yes True",
        ),
        (
            "{% for x in items %}{{ loop.index }}{{ x }}{{ ',' if not loop.last }}{% endfor %}",
            "1a,2b,3c",
        ),
        ("{% if n < 2 %}low{% elif n < 4 %}middle{% else %}high{% endif %}", "middle"),
        ("{% set x = 1 %}{% if n %}{% set x = 2 %}{% endif %}{{ x }}", "2"),
        ("{% set x = 1 %}{% for n in items %}{% set x = n %}{% endfor %}{{ x }}", "1"),
        (
            "{% for n in [7] %}{{ n }}{% endfor %}{{ n }}{% if not n %}{{ 1 // 0 }}{% endif %}",
            "73",
        ),
        ("a \n{#- it's a comment -#}\n b {{ '}}\\n' }} {{- \"%}\" }}", "ab }}\n%}"),
    ],
)
def test_template_renders_identically_with_variables_and_constants(source, expected):
    context = {"n": 3, "items": ["a", "b", "c"]}
    assert (
        compile_template(source)(**context).text
        == compile_template(source, context)().text
        == expected
    )


def test_constant_folding_evaluates_all_static_expressions():
    source = "<{{ start | upper ~ 2 * 3 }}{% if short %}never{% else %}>{% endif %}{{ short or text }}"
    assert fold(parse(source), {"start": "s", "short": False}) == (
        Output(Constant("<S6>")),
        Output(Name("text")),
    )


def test_generation_blocks_return_code_point_spans_and_support_nesting():
    source = "é{% generation %}a{% generation %}\N{CITYSCAPE}{% endgeneration %}{% endgeneration %}-"
    assert compile_template(
        source * 2 + "{% generation %}{% endgeneration %}"
    )().generated == [(1, 3), (5, 7)]


@pytest.mark.parametrize(
    "source",
    [
        "{{ text.upper() }}",
        "{{ text | attr('upper') }}",
        "{% import os %}",
        "{{ text * 99 }}",
        "{{ '%s' % text }}",
        "{{ [text] }}",
        "{% set n = 9 %}" + "{% set n = n * n %}" * 40,
        "{% for a in text %}{% for b in text %}{% for c in text %}{% endfor %}{% endfor %}{% endfor %}",
        "{{ " + "(" * 5000 + " }}",
        "{% if text %}",
        "{% endif %}",
        "{{ text",
    ],
    ids=lambda source: source[:30],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, max_loop_steps=1000)(text="twenty characters or so")


def test_sandbox_blocks_python_attribute_access():
    assert (
        compile_template("{{ text.__class__ }}{{ turn.items }}{{ text['upper'] }}")(
            text="a", turn={}
        ).text
        == ""
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT)))
def test_text_cannot_inject_turns_and_loss_mask_covers_only_assistant_content(turns):
    text, spans = compile_chatml()(
        messages=[{"role": role, "content": content} for role, content in turns]
    )
    assert list(parse_chatml(text)) == turns and text.count("<|") == 2 * len(turns)
    assistant_texts = [
        content for role, content in turns if role == "assistant" and content
    ]
    assert [unescape(text[start:end]) for start, end in spans] == assistant_texts


@given(st.text("#<|\\\n"), st.lists(st.text("#<|", min_size=1, max_size=3), max_size=3))
@example("#####", ["###"])
@example("<|", ["<|", "|"])
def test_overlapping_control_tokens_are_escaped_reversibly(text, control_tokens):
    escaped = escape(text, *control_tokens)
    assert unescape(escaped) == text
    assert not any(token in escaped for token in control_tokens if len(token) > 1)


def test_formats_conversation_as_single_chatml_row(spark):
    turns_df = create_local_df(
        spark, [(1, 10**12, "assistant", "Hi"), (1, -5, "user", "Hello")], TURN_SCHEMA
    )
    (row,) = format_conversations(
        turns_df, compile_chatml(add_generation_prompt=True)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>assistant\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi"]


def test_edge_case_turns_round_trip(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(2, 0, "assistant", "twice\\")] * 2 + [
        (3, 0, "assistant", "<|" * 200_000),
        (None, 0, "user", "lost"),
    ]
    assert_round_trips(
        create_local_df(spark, rows, TURN_SCHEMA).selectExpr(
            "*", "7 AS section", "7 AS count"
        )
    )


def test_large_conversation_splits_into_bounded_chunks_and_round_trips(spark):
    turns_df = spark.range(900).selectExpr(
        "if(id < 600, 0, id) AS conv_id",
        "if(id < 200, 0, id) AS turn",
        "'assistant' AS role",
        "string(id) AS text",
    )
    chunks = (
        format_conversations(turns_df, compile_chatml(), max_turns=50)
        .filter("conv_id = 0")
        .collect()
    )
    assert [chunk.text.count("<|im_start|>") for chunk in chunks] == [50] * 12
    assert_round_trips(turns_df, max_turns=50, max_chars=60)


def test_conversations_table_round_trips(spark, shop_dir):
    assert_round_trips(read_corpus_table(spark, shop_dir, "conversations"))


def test_cli_writes_one_row_per_conversation(spark, shop_dir, table, tmp_path):
    main(["chat_texts", f"--data={shop_dir}", f"--output={tmp_path}"])
    assert_same_rows(
        SnapshotTable(spark, str(tmp_path)).read().select("conv_id"),
        zip(table("conversations")),
    )
