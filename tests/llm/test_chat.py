"""All chat turns in this file are synthetic test data."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import chat
from airtally.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, table, with_extra_columns

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<>[]/\\s\n😀", "INST", "SYS"]), max_size=10
).map("".join)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(messages):
    count, text, spans = chat.render_messages(messages)
    assert count == len(messages) and list(parse_turns(text)) == messages
    assert [unescape(text[slice(*span)]) for span in spans] == [
        content for role, content in messages if role == "assistant"
    ]
    assert not any(
        control in escape(content)
        for _, content in messages
        for control in CONTROL_STRINGS
    )


def test_replays_out_of_order_and_duplicate_events(spark):
    events = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Helo"),
        (2, "message", "assistant", ""),
        (2, "delta", None, "Wh"),
        (1, "edit", None, "Hello </s>"),
        (2, "delta", None, "at?"),
        (2, "regenerate", None, None),
        (2, "delta", None, "ha"),
        (2, "delta", None, "ha"),
        (3, "message", "user", "oops"),
        (3, "delete", None, None),
    ]
    rows = [(7, turn, seq, *event) for seq, (turn, *event) in enumerate(events)] * 2
    random.Random(0).shuffle(rows)
    (row,) = chat.format_chats(
        with_extra_columns(table(spark, rows, EVENT_SCHEMA), "part", "n_turns")
    ).collect()
    assert row.text == r"<<SYS>>Be brief.<</SYS>>[INST]Hello <\/s>[/INST]<s>haha</s>"
    assert (
        row.conv_id,
        row.n_turns,
        [row.text[slice(*span)] for span in row.loss_spans],
    ) == (7, 3, ["haha"])


def test_handles_nulls_sequence_ties_and_orphan_events(spark):
    rows = [
        (None, None, None, None, None, None),
        (1, None, 0, "message", "user", "last"),
        (1, 0, None, "delta", None, "!"),
        (1, 0, 5, "delta", "tool", "b"),
        (1, 0, 5, "delta", "tool", "a"),
        (2, 0, 0, "delete", None, None),
    ]
    rendered_df = chat.format_chats(table(spark, rows, EVENT_SCHEMA)).select(
        "conv_id", "part", "text"
    )
    expected = [
        (None, None, "[ROLE][/ROLE][/TURN]"),
        (1, 0, "[ROLE]tool[/ROLE]ab![/TURN]"),
        (1, None, "[INST]last[/INST]"),
        (2, 0, ""),
    ]
    assert_same_rows(rendered_df, expected)


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    messages = [
        (
            "assistant" if n % 2 else "user",
            f"\\ 😀 {prose(n, 200_000 if n == 5 else 3)}",
        )
        for n in range(1000)
    ]
    rows = [(1, n - 10, n, "message", *message) for n, message in enumerate(messages)]
    rendered_df = chat.format_chats(table(spark, rows, EVENT_SCHEMA), turns_per_part=64)
    turns_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    assert rendered_df.count() == 17
    expected = (
        1,
        1000,
        turns_sha256,
        len(loss_text),
        loss_sha256,
        len(chat.render_messages(messages)[1]),
    )
    assert_same_rows(chat.compute_chat_digests(rendered_df), [expected])


def test_empty_event_log(spark):
    assert chat.compute_chat_digests(
        chat.format_chats(table(spark, [], EVENT_SCHEMA))
    ).isEmpty()
