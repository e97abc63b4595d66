"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import (
    CHUNK_ROWS,
    iter_chunks,
    sanitize_utf8,
    with_struct_fields,
)
from tallyhouse.llm.templates import compile_template
from tallyhouse.operators.joins import checkpoint_with_size, lookup
from tallyhouse.operators.running import running_sum

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ChatFormat(NamedTuple):
    """A chat template, its constants, and the control strings that only the template may emit.

    ``turn_pattern`` is a regex that matches one turn, with named groups ``role`` and ``content``.
    ``role_names`` maps the template's role markers back to role names where the two differ.
    """

    template: str
    constants: Mapping[str, str | int | bool]
    control_strings: Sequence[str]
    turn_pattern: str
    role_names: Mapping[str, str] = {}


INSTRUCT = ChatFormat(
    template="""
        {{- bos -}}
        {% for message in messages -%}
            {% if message.role == 'user' -%}
                [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [ANSWER]{% generation %}{{ message.content + (eos if learn_eos else '') }}{% endgeneration -%}
                {{ '' if learn_eos else eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
            {%- endif -%}
        {% endfor -%}
        {{ '[ANSWER]' if add_generation_prompt else '' -}}
    """,
    constants={
        "bos": "<s>",
        "eos": "</s>",
        "learn_eos": False,
        "add_generation_prompt": False,
    },
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    turn_pattern=(
        r"(\[ROLE])?(?P<role>(?(1).*?|\[(?:INST|ANSWER)]))(?(1)\[TEXT])(?P<content>.*?)(?:\[/INST]|</s>|\[/TEXT])"
    ),
    role_names={"[INST]": "user", "[ANSWER]": "assistant"},
)

CHAT_MARKUP = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ '<|im_start|>' + message.role + '<|im_sep|>' -}}
            {% set body = message.content + '<|im_end|>' -%}
            {% if message.role == 'assistant' %}{% generation %}{{ body }}{% endgeneration -%}
            {% else %}{{ body }}{% endif -%}
        {% endfor -%}
        {{ '<|im_start|>assistant<|im_sep|>' if add_generation_prompt else '' -}}
    """,
    constants={"add_generation_prompt": False},
    control_strings=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    turn_pattern=r"<\|im_start\|>(?P<role>.*?)<\|im_sep\|>(?P<content>.*?)<\|im_end\|>",
)


class Escaper:
    """Escapes control strings, case-insensitively, by replacing their first character with ``&#code;``.

    ``&#`` itself is also escaped, which makes the encoding reversible. So is a control string prefix
    at the end of a text, because the text that follows could complete it.
    """

    def __init__(self, control_strings: Sequence[str]):
        reserved = [*control_strings, "&#"]
        prefixes = sorted(
            {string[:length] for string in reserved for length in range(1, len(string))}
        )
        first_chars = "".join(sorted({re.escape(string[0]) for string in reserved}))
        unsafe_patterns = [
            *map(re.escape, reserved),
            *(re.escape(prefix) + r"\Z" for prefix in prefixes),
        ]
        self._candidate = re.compile(f"[{first_chars}]", re.IGNORECASE)
        self._danger = re.compile("|".join(unsafe_patterns), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Return the text with all control strings escaped."""
        return self._candidate.sub(
            lambda match: (
                f"&#{ord(match[0])};"
                if self._danger.match(text, match.start())
                else match[0]
            ),
            text,
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` and return the original text."""
        return re.sub(r"&#([0-9]+);", lambda entity: chr(int(entity[1])), text)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = INSTRUCT, part_turns: int = 1000
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as each conversation's ``text`` and ``loss_spans``.

    Each conversation produces one row with ``part`` 0. One with more than ``part_turns`` turns is split into parts
    that are rendered in separate tasks and concatenate to the full text. Spans are half-open ranges of code point
    offsets within their part. Roles and texts are escaped before rendering.

    Turns are ordered by number, with nulls last, and then by role and text. A null role or text is treated as empty,
    duplicate rows are all rendered, and rows with a null id form one conversation. Other columns are ignored.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = Escaper(chat_format.control_strings).escape

    @arrow_udf("text string, loss_spans array<struct<start: long, stop: long>>")
    def render_parts(parts: pa.Array, offsets: pa.Array, totals: pa.Array) -> pa.Array:
        escaped = (
            [(escape(turn["role"]), escape(turn["text"])) for turn in part.as_py()]
            for part in parts
        )
        return pa.array(
            map(render, escaped, offsets.to_pylist(), totals.to_pylist()),
            _RENDERED_TYPE,
        )

    normalized = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            coalesce(sanitize_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    parts = (
        _assign_parts(normalized, part_turns)
        .groupBy("conversation.conv_id", "part", "total")
        .agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    )
    return with_struct_fields(
        parts, render_parts("turns", col("part") * part_turns, "total")
    ).drop("total", "turns")


def digest_conversations(
    formatted: DataFrame, chat_format: ChatFormat = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and compute digests to validate them against their source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Partial digests cannot be
    merged, so a conversation's parts are streamed through a single task in order.
    """
    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        partial(_digest_batches, chat_format), _DIGEST_SCHEMA
    )


def parse_turns(
    text: str, chat_format: ChatFormat = INSTRUCT
) -> Iterator[tuple[str, str]]:
    """Yield ``(role, content)`` for each turn in a formatted text."""
    for turn in re.finditer(chat_format.turn_pattern, text, re.DOTALL):
        role = chat_format.role_names.get(turn["role"]) or Escaper.unescape(
            turn["role"]
        )
        yield role, Escaper.unescape(turn["content"])


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the ``part`` index and the ``total`` turn count, which is null for single-part conversations."""
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("total"))
    oversized, size_bytes = checkpoint_with_size(
        turn_counts.filter(col("total") > part_turns)
    )
    turns = lookup(turns, oversized, "conversation", "left", table_bytes=size_bytes)
    single_part = turns.filter(col("total").isNull()).withColumn(
        "part", lit(0).cast("long")
    )
    if not size_bytes:
        return single_part
    # A unique tiebreaker lets even duplicate rows fall into different slices.
    multi_part = turns.filter(col("total").isNotNull()).withColumn(
        "number", monotonically_increasing_id()
    )
    ranked = running_sum(
        multi_part, {"place": lit(1)}, [*_TURN_ORDER, "number"], ["conversation"]
    )
    part = floor((col("place") - 1) / part_turns)
    return single_part.unionByName(
        ranked.withColumn("part", part).drop("number", "place")
    )


def _digest_batches(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for chunk in iter_chunks(batches) for part in chunk.to_pylist())
    conversations = itertools.groupby(parts, key=lambda part: part["conv_id"])
    digests = (
        {"conv_id": conv_id, **_digest_conversation(conv_parts, chat_format)}
        for conv_id, conv_parts in conversations
    )
    while rows := list(itertools.islice(digests, CHUNK_ROWS)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(parts: Iterator[dict], chat_format: ChatFormat) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"], chat_format):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in part["loss_spans"]:
            loss_text = Escaper.unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
