"""Tests for the chat template compiler and conversation round-tripping. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import (
    CHAT_MARKUP,
    INSTRUCT,
    Escaper,
    digest_conversations,
    format_conversations,
    parse_turns,
)
from tallyhouse.llm.templates import (
    Block,
    Constant,
    TemplateError,
    Variable,
    compile_template,
    parse,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *INSTRUCT.control_strings,
    *CHAT_MARKUP.control_strings,
    *"&#;60[]<>/s \né😀",
    "[inst]",
    "&#91;",
    "<|im_",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def per_turn_template(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_supports_conditionals_loop_variables_and_generation_spans():
    render = compile_template(
        "{{ name }}: {# no output #}" + per_turn_template("""
            {%- set text = trim(message.content) -%}
            {% if loop.first and message.role not in ['system'] %}(no rules) {% elif loop.index % 2 == 0 -%}
            > {% endif -%}
            {% if message.role == 'bot' %}{% generation %}{{ upper(text) or '}}' }}{% endgeneration -%}
            {% else %}{{ text }}{% endif -%}
            {{ '' if loop.last else ' | ' }}""") + ".",
        {"name": "Chat"},
    )
    text, spans = render([("user", " hi "), ("bot", "é"), ("bot", "")])
    assert text == "Chat: (no rules) hi | > É | }}."
    assert [text[start:stop] for start, stop in spans] == ["É", "}}"]


def test_folds_constants_and_removes_dead_branches():
    body = "<{{ upper(tag) + '!' }}{% if level > 1 %}>{% else %}{{ message.role }}{% endif %}{{ message.content }}"
    tree = parse("{% set level = 1 + 2 %}" + per_turn_template(body), {"tag": "b"})
    assert tree == (
        Block(()),
        Block((Constant("<B!>"), Variable("message.content"))),
        Block(()),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.__class__ }}",
        "{{ message.content.format }}",
        "{{ __import__('os') }}",
        "{{ open }}",
        "{{ message['role'] }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ '%999999999s' % 'a' }}",
        "{{ [x for x in 'a'] }}",
        "{{ (lambda: 1)() }}",
        "{% set a = 'x' %}" + "{% set a = a + a %}" * 40,
        "{% for message in messages %}{% endfor %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        "{% include 'file' %}",
        "{% if loop.first %}",
        "{{ 1 + }}",
        "{{ message.role",
    ],
)
def test_rejects_sandbox_escapes_and_malformed_templates(body):
    with pytest.raises(TemplateError):
        compile_template(per_turn_template(body))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_text, adversarial_text
        ),
        max_size=4,
    )
)
@pytest.mark.parametrize("chat_format", [INSTRUCT, CHAT_MARKUP])
def test_arbitrary_turns_round_trip(chat_format, turns):
    escape = Escaper(chat_format.control_strings).escape
    escaped_turns = [(escape(role), escape(content)) for role, content in turns]
    escaped_text = "".join(role + content for role, content in escaped_turns).upper()
    assert not any(
        control.upper() in escaped_text for control in chat_format.control_strings
    )
    text, _ = compile_template(chat_format.template, chat_format.constants)(
        escaped_turns
    )
    assert list(parse_turns(text, chat_format)) == turns


def test_learn_eos_and_add_generation_prompt_options():
    constants = {**INSTRUCT.constants, "learn_eos": True, "add_generation_prompt": True}
    render = compile_template(INSTRUCT.template, constants)
    assert render([("assistant", "a"), ("user", "b")]) == (
        "<s>[ANSWER]a</s>[INST]b[/INST][ANSWER]",
        [(11, 16)],
    )


def test_edge_case_rows(frame):
    long_text = "😀[INST]" * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 5, "assistant", long_text),
        (1, 0, None, None),
        (1, 5, "assistant", "</s>"),
    ]
    turns_df = with_conflicting_columns(
        frame(TURNS_SCHEMA, [*turns, *[(None, 0, "user", "hi")] * 2]),
        "part",
        "total",
        "conversation",
    )
    formatted_df = format_conversations(turns_df)
    assert collect_sorted_rows(formatted_df.filter("conv_id IS NULL")) == [
        (None, 0, "<s>[INST]hi[/INST][INST]hi[/INST]", [])
    ]
    transcript = f"\n\nassistant\n</s>\nassistant\n{long_text}\nuser\nlast\n"
    assert collect_sorted_rows(
        digest_conversations(formatted_df).drop("formatted_chars")
    ) == [
        (None, 2, sha256("user\nhi\n" * 2), 0, sha256("")),
        (1, 4, sha256(transcript), 4 + len(long_text), sha256("</s>" + long_text)),
    ]


def test_split_conversation_matches_unsplit_rendering(frame):
    turns_df = frame(
        TURNS_SCHEMA,
        [
            (n // 20, n // 4, ["user", "assistant"][n % 2], f"text {n // 3}")
            for n in range(23)
        ],
    )
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, part_turns=6)
    parts = collect_sorted_rows(split_df)
    assert [part[:2] for part in parts] == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]
    assert "".join(part[2] for part in parts) == "".join(
        row[2] for row in collect_sorted_rows(unsplit_df)
    )
    assert collect_sorted_rows(digest_conversations(split_df)) == collect_sorted_rows(
        digest_conversations(unsplit_df)
    )


def test_empty_input(frame):
    assert (
        collect_sorted_rows(
            digest_conversations(format_conversations(frame(TURNS_SCHEMA, [])))
        )
        == []
    )


@pytest.mark.parametrize(
    "expression",
    ["(" * 60 + "loop.first" + " or 1)" * 60, "+".join(["loop.index"] * 3000)],
    ids=["doubling", "deep"],
)
def test_rejects_expressions_exceeding_compiler_limits(expression):
    with pytest.raises(TemplateError):
        compile_template(
            "{% for message in messages %}{{ " + expression + " }}{% endfor %}"
        )
