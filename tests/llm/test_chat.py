import random

import pytest

from chartwatch.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.compare import get_executed_plan
from tests.llm.corpora import generate_prose, table

# All chat turns in this module are synthetic.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def collect_rendered_chats(spark, rows, template=ChatTemplate()):
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA), template)
    parsed_df = chats_df.select(
        "conv_id", "text", parse_turns(template=template), extract_loss_text()
    )
    rows = parsed_df.collect()
    return {
        conv_id: (text, list(map(tuple, turns)), loss_text)
        for conv_id, text, turns, loss_text in rows
    }


def test_consecutive_turns_with_same_role_share_a_header(spark):
    rows = [(1, 2, "assistant", "Hi"), (1, 0, "user", "A"), (1, 1, "user", "B")]
    rows.append((1, 3, "assistant", "😀"))
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    *_, text, spans = chats_df.first()
    assert (
        text
        == "<|turn|>user<|text|>A<|more|>B</s><|turn|>assistant<|text|>Hi<|more|>😀</s>"
    )
    assert [text[start:end] for start, end in spans] == ["Hi", "😀"]
    assert "Python" not in get_executed_plan(chats_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[A]", "[B]", "[C]", "[D]", ("</s>",))]
)
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\<[\n\ufeffé",
        "<|",
        "|>",
        "/s>",
        "<\\/s>",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(1 + conv_id % 7)
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    for conv_id, (text, turns, loss_text) in collect_rendered_chats(
        spark, rows, template
    ).items():
        assert turns == chats[conv_id]
        assert loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert text.count(template.closer) + text.count(template.more) == len(turns)
        assert not any(token in text for token in template.reserved)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "x"),
    ]
    rows += [(1, 2, "assistant", None), *[(None, 0, "assistant", "twice")] * 2]
    chats = collect_rendered_chats(spark, rows)
    roles = ["user", "user", "", "assistant", "user"]
    texts = ["a", "b", "x", "", "last"]
    assert chats[1][1] == list(zip(roles, texts))
    assert chats[None][2] == "twicetwice"


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [(("user", "assistant")[n % 3 > 0], f"turn {n} é") for n in range(30_000)]
    turns.append(("assistant", generate_prose(0, 100_000)))
    rows = [(None, n, *turn) for n, turn in enumerate(turns)] + [
        (1, 0, "user", "short")
    ]
    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    assert chats_df.where("conv_id = 1").first()[1:3] == (0, 1)
    long_chat_df = chats_df.where("conv_id IS NULL").select(
        "part", parse_turns(), extract_loss_text()
    )
    _, parsed_parts, loss_texts = zip(*sorted(long_chat_df.collect()))
    assert list(map(len, parsed_parts)) == [10_000, 10_000, 10_000, 1]
    assert [tuple(turn) for part in parsed_parts for turn in part] == turns
    assert "".join(loss_texts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_handles_empty_input(spark):
    assert collect_rendered_chats(spark, []) == {}


def test_rejects_ambiguous_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(more="\n")
