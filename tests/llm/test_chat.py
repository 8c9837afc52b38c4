"""Tests for reply trees and the chat template. All messages are synthetic."""

import io
import itertools
import random
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.chat import format_reply_trees, format_transcripts, turns_to_messages
from stowline.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_loss_text,
    parse_turns,
    unescape,
)
from tests.compare import collect_records, rows
from tests.harness import create_df
from tests.llm.corpus import has_python_step, with_clashing_columns

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    *CONTROL_STRINGS,
    "&",
    "&amp;",
    "&lt;",
    "&#91;",
    "<",
    "[",
    "/s>",
    "lt;",
    "\n",
    "😀",
    "",
]


def parse_formatted_chats(formatted: DataFrame) -> list[dict]:
    text = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(text),
        "loss": extract_loss_text(text, F.col("loss_spans")),
    }
    records = collect_records(formatted.withColumns(parsed_columns))
    return sorted(
        records, key=lambda row: (row["conv_id"] is None, row["conv_id"], row["branch"])
    )


def get_turn_texts(conversation: dict) -> list[str]:
    return [turn["text"] for turn in conversation["turns"]]


def test_escape_round_trips_and_leaves_no_control_strings(spark):
    texts = [
        ("".join(parts),) for parts in itertools.product(ADVERSARIAL_STRINGS, repeat=3)
    ]
    escaped_df = create_df(spark, texts, "text string").withColumn(
        "safe", escape(F.col("text"))
    )
    for text, escaped, restored in rows(
        escaped_df.withColumn("restored", unescape(F.col("safe")))
    ):
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_best_branch_is_formatted_with_its_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be brief & kind.", None),
        (1, 2, 1, "user", "Où? </s>", 1.0),
        (1, 3, 2, "assistant", "No idea.", 1.0),
        (1, 4, 2, "assistant", "Là [1].", 5.0),
    ]
    messages = with_clashing_columns(
        create_df(spark, messages, MESSAGE_SCHEMA), but="score"
    )
    result = format_reply_trees(messages)
    (best,) = collect_records(result)
    assert (
        best["formatted"]
        == "<s>[SYS]Be brief & kind.[/SYS][INST]Où? &lt;/s>[/INST]Là [1].</s>"
    )
    assert best["loss_spans"] == [
        {"start": 54, "length": 7, "byte_start": 55, "byte_length": 8}
    ]
    assert (best["branch"], best["leaf_id"], best["score"]) == (1, 4, 2.0)
    assert not has_python_step(result)


def test_branch_ranking_matches_brute_force_on_random_forests(spark):
    rng, messages, expected = random.Random(1), [], []
    for conv_id, size in enumerate([1, 2, 9, 33, 70]):
        parents = [rng.randint(max(i - 3, -1), i - 1) for i in range(size)]
        scores = [float(rng.randint(0, 1)) for _ in range(size)]
        for i, (parent, score) in enumerate(zip(parents, scores, strict=True)):
            messages.append((conv_id, i, parent, "user", str(i), score))
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] >= 0:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[i] for i in p) / len(p), -len(p), p[-1]))
        expected += [(conv_id, list(map(str, path))) for path in paths]

    actual = parse_formatted_chats(
        format_reply_trees(create_df(spark, messages, MESSAGE_SCHEMA), branches=None)
    )
    assert [(row["conv_id"], get_turn_texts(row)) for row in actual] == expected


def test_reply_trees_handle_cycles_orphans_null_ids_and_duplicates(spark):
    messages = [
        (1, 1, 2, "user", "in a loop", 9.0),
        (1, 2, 1, "user", "in a loop", 9.0),
        (1, 3, 2, "user", "below a loop", 9.0),
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, 5, 99, "user", "orphan", float("nan")),
        (1, 6, 5, "assistant", "first draft", 1.0),
        (1, 6, 5, "assistant", "edited", 2.0),
        (1, 6, 5, "assistant", "edited", 2.0),
        (None, 1, None, None, None, None),
        (None, None, 1, "assistant", "nameless", None),
    ]
    actual = parse_formatted_chats(
        format_reply_trees(create_df(spark, messages, MESSAGE_SCHEMA), branches=5)
    )
    assert [(row["conv_id"], row["score"], get_turn_texts(row)) for row in actual] == [
        (1, 1.0, ["orphan", "edited"]),
        (None, 0.0, ["", "nameless"]),
    ]


def test_transcripts_round_trip_adversarial_duplicate_and_long_turns(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", None]
    turn_numbers = [*range(8), None]
    turns = [
        (rng.randrange(6), rng.choice(turn_numbers), rng.choice(roles), "".join(parts))
        for parts in itertools.product(
            ADVERSARIAL_STRINGS[:12], ADVERSARIAL_STRINGS[9:]
        )
    ]
    turns += [
        *turns[:20],
        (0, 3, "assistant", None),
        (1, 3, "assistant", "é" * 1_000_000),
    ]

    turns_df = create_df(spark, turns, TURN_SCHEMA)
    actual = parse_formatted_chats(format_transcripts(with_clashing_columns(turns_df)))

    hashed_df = turns_df.fillna("").select("*", F.xxhash64("turn", "role", "text"))
    turns = sorted(
        rows(hashed_df), key=lambda t: (t[1] is None, *t[1:3], len(t[3].encode()), t[4])
    )
    assert len(actual) == 6
    for row in actual:
        expected = [
            (role, text)
            for conv_id, _, role, text, _ in turns
            if conv_id == row["conv_id"]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected
        assert row["loss"] == "".join(
            text for role, text in expected if role == "assistant"
        )
        for span in row["loss_spans"]:
            span_bytes = row["formatted"].encode()[span["byte_start"] :][
                : span["byte_length"]
            ]
            assert (
                row["formatted"][span["start"] :][: span["length"]]
                == span_bytes.decode()
            )


def test_transcripts_of_varying_length_preserve_order_and_shuffle_text_once(spark):
    lengths = {**{length: length for length in range(1, 19)}, None: 3}
    turns = [
        (conv_id, -i, "user", str(i))
        for conv_id, n in lengths.items()
        for i in range(n)
    ]
    formatted = format_transcripts(create_df(spark, turns, TURN_SCHEMA))
    assert {
        row["conv_id"]: get_turn_texts(row) for row in parse_formatted_chats(formatted)
    } == {
        conv_id: [str(i) for i in reversed(range(n))] for conv_id, n in lengths.items()
    }

    with redirect_stdout(io.StringIO()) as plan:
        formatted.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
    assert (
        sum("text#" in columns or "piece#" in columns for columns in exchange_inputs)
        == 1
    )


def test_turns_to_messages_builds_reply_trees_preserving_duplicates_and_nulls(spark):
    turns = [(1, 7, "assistant", "b"), (1, None, None, None), (1, 2, "user", "a")]
    turns_df = create_df(spark, [*turns, turns[0], (None, 0, "user", "c")], TURN_SCHEMA)

    messages = turns_to_messages(with_clashing_columns(turns_df))

    assert rows(messages) == [
        (1, 1, None, "user", "a", 0.0),
        (1, 2, 1, "assistant", "b", 0.0),
        (1, 3, 2, "assistant", "b", 0.0),
        (1, 4, 3, "", "", 0.0),
        (None, 1, None, "user", "c", 0.0),
    ]
    assert parse_formatted_chats(format_reply_trees(messages)) == parse_formatted_chats(
        format_transcripts(turns_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(format_transcripts(create_df(spark, [], TURN_SCHEMA))) == []
    assert rows(format_reply_trees(create_df(spark, [], MESSAGE_SCHEMA))) == []
