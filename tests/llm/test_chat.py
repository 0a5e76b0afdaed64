"""Round-trip tests for chat windows. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kerbwatt.llm import chat_template, queries
from kerbwatt.llm.chat import WindowBudget, audit_windows, format_conversations
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_conversations(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(ordered_rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        targets = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)


def length_with_markers(turn):
    return len("".join([*chat_template.MARKERS[turn[0]], turn[1]]))


def reference_windows(turns, budget):
    """Yield each window's turns, finding the longest window that fits by brute force."""

    def count_tokens(window_turns):
        return sum(map(length_with_markers, window_turns))

    start, has_system_prompt = 0, turns[0][0] == "system"
    while start < len(turns):
        system = turns[:1] if has_system_prompt and start else []
        history = turns[max(start - budget.history_turns, has_system_prompt) : start]
        while history and (
            count_tokens(history) > budget.history_tokens
            or 1 + count_tokens([*system, *history, turns[start]]) > budget.tokens
        ):
            history = history[1:]
        ends = range(start + 1, len(turns) + 1)
        valid_ends = [
            end
            for end in ends
            if count_tokens(system + history + turns[start:end]) < budget.tokens
        ]
        end = max(valid_ends, default=start + 1)
        yield system + history + turns[start:end]
        start = end


@pytest.mark.parametrize("spacing", [1, 1024])
def test_windows_match_reference_packing_regardless_of_turn_numbering(spark, spacing):
    rng = random.Random(15)
    budget = WindowBudget(tokens=200, history_turns=3, history_tokens=90)
    roles = list(chat_template.MARKERS)
    chats = [
        [
            (rng.choice(roles), "." * int(rng.expovariate(1 / 40)))
            for _ in range(1 + size)
        ]
        for size in range(40)
    ]
    rows = [
        (n, i * spacing, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rows[-1] = (39, None, *chats[-1][-1])
    windows_df = format_conversations(make_conversations(spark, rows), F.length, budget)
    texts = [
        text
        for *_, text in collect_sorted_rows(windows_df, "conv_id", "window", "text")
    ]
    actual = [list(chat_template.parse_window(text)) for text in texts]
    assert actual == [
        window for chat in chats for window in reference_windows(chat, budget)
    ]


def test_windows_keep_system_turn_and_mask_repeated_targets(spark):
    messages = zip(
        ["system", *["user", "assistant"] * 2], ["s", "q1", "a1", "q2", "a2"]
    )
    df = make_conversations(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    windows_df = format_conversations(
        df, lambda _: F.lit(10), WindowBudget(41, 2, history_tokens=20)
    )
    first, second = windows_df.orderBy("window").collect()
    assert first.text == "<s>[SYS]s[/SYS][INST]q1[/INST][REPLY]a1</s>[INST]q2[/INST]"
    assert second.text == "<s>[SYS]s[/SYS][REPLY]a1</s>[INST]q2[/INST][REPLY]a2</s>"
    assert [(row.n_tokens, row.n_repeated, row.n_new) for row in (first, second)] == [
        (41, 0, 4),
        (41, 3, 1),
    ]
    for row, targets in [(first, ["a1"]), (second, ["a2"])]:
        assert [row.text[start:end] for start, end in row.loss_spans] == targets


@pytest.mark.parametrize("opening", ["system", "user"])
def test_long_conversation_is_split_with_context_preserved(spark, opening):
    rng = random.Random(16)
    roles = [opening] + ["assistant", "user", "assistant", "system"] * 150
    rows = [
        (1, n, role, f"{n}" + "." * rng.randrange(40)) for n, role in enumerate(roles)
    ]
    budget = WindowBudget(
        tokens=400, history_turns=2, history_tokens=150, section_tokens=2_000
    )
    shuffled_df = make_conversations(spark, rng.sample(rows, len(rows)))
    windows_df = format_conversations(shuffled_df, F.length, budget)
    assert collect_sorted_rows(audit_windows(windows_df), *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )

    offset, chat = 0, [row[2:] for row in rows]
    for window in windows_df.orderBy("section", "window").collect():
        turns = list(chat_template.parse_window(window.text))
        context = (
            chat[:1] * (opening == "system") + chat[offset - 2 : offset]
            if offset
            else []
        )
        assert turns == context + chat[offset : offset + window.n_new]
        assert window.n_tokens == len(window.text) - len("<s>") + 1 <= budget.tokens
        assert window.section == sum(map(length_with_markers, chat[:offset])) // 2_000
        offset += window.n_new


def test_control_strings_in_text_cannot_inject_turns(spark):
    rng = random.Random(17)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "\\",
        "\n",
        "[",
        "<",
        "/s>",
        "INST]",
        "$0",
        "🙂",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)
    ]
    rows = [
        (i // 6, i, rng.choice(["user", "assistant", "system", text]), text)
        for i, text in enumerate(adversarial_texts)
    ]
    digests_df = queries.chat_digests(make_conversations(spark, rows))
    assert collect_sorted_rows(digests_df, *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, 0, "user", "no id"),
        (1, -5, "user", None),
        (1, 0, None, "no role"),
        (1, 1, "assistant", "same"),
        (1, 1, "assistant", "same"),
        (1, 1, "assistant", "tied"),
        (1, 2, "assistant", LONG_TEXT),
        (1, 3, "assistant", ""),
        (1, None, "user", "no number"),
        (2, 0, "system", "alone"),
    ]
    df = make_conversations(spark, rows[::-1]).selectExpr(
        "*", "'extra' AS section", "1 AS tokens"
    )
    windows_df = format_conversations(df, F.length)
    assert collect_sorted_rows(audit_windows(windows_df), *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )
    assert collect_sorted_rows(
        windows_df.filter("n_tokens > 2048"), "n_repeated", "n_new"
    ) == [(0, 1)]
    assert audit_windows(format_conversations(df.limit(0), F.length)).collect() == []
