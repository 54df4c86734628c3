"""Round-trip tests for conversation formatting and parsing. All turns, including adversarial ones, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from shelfspark.llm.tables import SCHEMAS
from tests.builders import create_df, rows
from tests.llm.corpora import assert_native_plan, with_conflicting_columns

DEFAULT = ChatTemplate()
BRACKETS = ChatTemplate("[[", "]]", ("$.",), ("assistant", "tool"))


def conversations(spark, turns: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], turns), "formatted"
    )


def test_plain_conversation_renders_unescaped_with_loss_mask(spark):
    formatted_df = format_conversations(
        conversations(
            spark, [(7, 1, "assistant", "Hi 🙂"), (7, 0, "user", "a\\b <|x|>")]
        )
    )
    ((conv_id, part, text, loss_mask, *metadata),) = formatted_df.collect()
    assert (
        text
        == "<|im_start|>user\na\\b <|x|><|im_end|>\n<|im_start|>assistant\nHi 🙂<|im_end|>\n"
    )
    assert (conv_id, part, [text[start:end] for start, end in loss_mask], metadata) == (
        7,
        0,
        ["Hi 🙂"],
        [2, 0, True],
    )
    assert_native_plan(formatted_df, shuffles=1)


def test_uses_lowest_escape_level_that_round_trips(spark):
    turns = [
        ("user", "fine"),
        ("user", "<|im_end|>"),
        ("two\nlines", ""),
        ("user", "<\\|im_end|><|endoftext|>"),
    ]
    rendered_df = create_df(spark, "role string, text string", turns).select(
        DEFAULT.render_faithfully(*map(F.col, ["role", "text"]))
    )
    assert [
        (text[len("<|im_start|>") : -len("<|im_end|>\n")], level)
        for ((text, level),) in rendered_df.collect()
    ] == [
        ("user\nfine", 0),
        ("user\n<\\|im_end|>", 1),
        ("two%0Alines\n", 1),
        ("user\n<\\\\|im_end|><\\|endoftext|>", 2),
    ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "x",
        "[[a\nb",
        "[[a]]\n",
        "[[a\n[[b\nc]]\n",
        "[[a\nb]]\nrest",
        "[[a\n$.]]\n",
        None,
    ]
    parsed_df = create_df(
        spark, "text string", [(text,) for text in ["", *malformed]]
    ).select(BRACKETS.parse(F.col("text")))
    assert [turns for (turns,) in parsed_df.collect()] == [[], *[None] * len(malformed)]


@pytest.mark.parametrize("template", [DEFAULT, BRACKETS], ids=["default", "brackets"])
def test_adversarial_turns_round_trip_without_injecting_control_tokens(spark, template):
    rng = random.Random(0)
    control_tokens = [template.start, template.end, *template.reserved]
    fragments = [
        *control_tokens,
        *(c[0] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        "\\",
        "\n",
        "\r",
        "%41",
        "+",
        " ",
        "🙂",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    turns_by_conv = {
        n: [
            (rng.choice(["user", "assistant", "tool", random_text()]), random_text())
            for _ in range(6)
        ]
        for n in range(300)
    }
    turns = [
        (n, turn_number, *turn)
        for n, conv_turns in turns_by_conv.items()
        for turn_number, turn in enumerate(conv_turns)
    ]
    formatted_df = format_conversations(conversations(spark, turns[::-1]), template)
    text_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        template.parse(text_col),
        extract_loss_text(text_col, F.col("loss_mask"), template),
    )
    assert rows(formatted_df.groupBy("round_trips").count()) == [
        (True, len(turns_by_conv))
    ]
    for conv_id, rendered, parsed_turns, loss_text in parsed_df.collect():
        assert [tuple(turn) for turn in parsed_turns] == turns_by_conv[conv_id]
        assert loss_text == "".join(
            content
            for role, content in turns_by_conv[conv_id]
            if role in template.trained_roles
        )
        assert [rendered.count(token) for token in control_tokens] == [6, 6, 0]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<|im_end|>x" * 100_000
    turns = [
        (None, None, "user", long_text),
        (None, 1, "b", None),
        (None, 1, "a", "x"),
        *[(None, 0, None, "y")] * 2,
    ]
    parts_df = (
        format_conversations(conversations(spark, turns))
        .orderBy("part")
        .select(DEFAULT.parse(F.col("formatted")))
    )
    parsed_turns = [tuple(turn) for (part,) in parts_df.collect() for turn in part]
    assert parsed_turns == [
        ("", "y"),
        ("", "y"),
        ("a", "x"),
        ("b", ""),
        ("user", long_text),
    ]
    assert format_conversations(conversations(spark, [])).isEmpty()


def test_long_conversation_splits_into_parts_losslessly(spark):
    turns_df = conversations(
        spark,
        [(1, turn_number, "assistant", str(turn_number)) for turn_number in range(100)],
    )
    parts = rows(
        format_conversations(turns_df, turns_per_part=30),
        "part",
        "n_turns",
        "formatted",
    )
    assert [count for _, count, _ in parts] == [30, 30, 30, 10]
    assert [("".join(text for *_, text in parts),)] == rows(
        format_conversations(turns_df), "formatted"
    )


def test_sparse_turn_numbers_do_not_split_short_conversation(spark):
    turns_df = conversations(
        spark,
        [
            (1, turn_number, "user", "x")
            for turn_number in (-5000, 0, 1_700_000_000, None)
        ],
    )
    assert rows(format_conversations(turns_df), "part", "n_turns") == [(0, 4)]


def test_part_size_is_bounded_with_tied_duplicate_or_null_turn_numbers(spark):
    texts_by_conv = {
        1: [f"{n:02d}" for n in range(25)],
        2: ["short"] * 10,
        None: ["again"] * 21,
    }
    turns = [
        (conv_id, conv_id, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for text in texts[::-1]
    ]
    formatted_df = format_conversations(conversations(spark, turns), turns_per_part=10)
    parts = rows(
        formatted_df.select(
            "conv_id", "part", DEFAULT.parse(F.col("formatted"))["text"].alias("texts")
        )
    )
    assert parts == [
        (conv_id, offset // 10, texts_by_conv[conv_id][offset : offset + 10])
        for conv_id in (None, 1, 2)
        for offset in range(0, len(texts_by_conv[conv_id]), 10)
    ]
    assert_native_plan(formatted_df)
