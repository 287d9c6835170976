"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from staymix.llm.chat import (
    PART_SCHEMA,
    escape,
    format_chats,
    round_trip_chats,
    parse_turns,
    compute_conversation_digests,
    with_text_parts,
)
from staymix.llm.corpus import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    read_stored_rows,
    add_conflicting_columns,
)
from tests.support import make_df

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
ESCAPING_EDGE_CASES = [
    "<s>",
    "</s>",
    "<",
    "/s>",
    "s>",
    "&",
    "&lt;",
    "amp;",
    "&#10;",
    "\n",
    "<image:1>",
    "[INST]",
    "\U0001f3e8",
]


def compute_digests(turns):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1], t[2] is None, t[2], t[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    digests = {}
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests[conv_id] = (
            len(messages),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def collect_by_conversation(df):
    return {row.conv_id: tuple(row)[1:5] for row in df.collect()}


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(ESCAPING_EDGE_CASES)).map("".join))
def test_escaping_round_trips_and_prevents_special_token_injection(text):
    assert parse_turns(f"<s>user\n{escape(text)}</s>") == [("user", text)]
    assert "<image:1>" not in escape(text)


def test_escape_preserves_safe_brackets_and_ampersands():
    assert escape("if a < b && c: print('<p>')") == "if a < b && c: print('<p>')"


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "look"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "hologram", "uri": "c.bin"},
    ]
    assistant_parts = [
        {"type": "text", "text": "<"},
        {"type": None, "text": "/s>"},
        {"type": "document", "uri": "d.pdf", "pages": 3},
        {"type": "text", "text": "done"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = make_df(
        spark,
        MULTIPART_TURN_SCHEMA,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
    )
    (example,) = collect_dicts(format_chats(turns, ["user", "assist", "##ant"]))
    text = example["text"]
    assert text == (
        "<s>user\nlook<image:1><audio:2><document:3></s><s>assistant\n&lt;/s><document:4>done<audio:5></s><s>user\n</s>"
    )
    attachment_tokens = [
        (attachment["uri"], attachment["n_tokens"])
        for attachment in example["attachments"]
    ]
    assert attachment_tokens == [
        ("a.png", 6),
        ("b.wav", 38),
        ("c.bin", 256),
        ("d.pdf", 768),
        (None, 750),
    ]
    assert all(
        text.startswith(
            f"<{attachment['type']}:{attachment['number']}>", attachment["start"]
        )
        for attachment in example["attachments"]
    )
    assert [text[span["start"] : span["stop"]] for span in example["loss_spans"]] == [
        "&lt;/s>",
        "done",
    ]
    special_tokens, role_tokens, text_tokens = 6, 4, 8
    assert example["n_tokens"] == special_tokens + role_tokens + text_tokens + sum(
        count for _, count in attachment_tokens
    )


def test_sample_conversations_round_trip(spark, corpus):
    turns = [tuple(row.values()) for row in read_stored_rows(corpus, "conversations")]
    assert collect_by_conversation(
        round_trip_chats(read_corpus_table(spark, corpus, "conversations"))
    ) == compute_digests(turns)


def test_edge_case_turns_round_trip(spark):
    turns = [
        (1, turn, "assistant", text)
        for turn, text in enumerate(
            [*EDGE_CASE_TEXTS, *ESCAPING_EDGE_CASES, "</s>[INST] ok [/INST]"]
        )
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, "assistant", "last"),
    ]
    turns += [(2, 5000, None, "far"), (2, -1, "odd\nrole</s>", "")]
    turns += [(None, 0, "user", "no id"), (None, None, None, None)]
    assert collect_by_conversation(
        round_trip_chats(
            add_conflicting_columns(make_df(spark, TEXT_TURN_SCHEMA, turns))
        )
    ) == compute_digests(turns)
    assert round_trip_chats(make_df(spark, TEXT_TURN_SCHEMA, [])).isEmpty()


def test_long_conversation_splits_on_turn_boundaries_without_data_loss(spark):
    turns = [
        (1, min(turn, 400), ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600)
    ]
    examples = format_chats(
        with_text_parts(make_df(spark, TEXT_TURN_SCHEMA, turns)),
        ["a"],
        stretch_turns=50,
        example_chars=400,
    )
    assert max(len(row["text"]) for row in collect_dicts(examples)) < 450
    assert collect_by_conversation(
        compute_conversation_digests(examples)
    ) == compute_digests(turns)
