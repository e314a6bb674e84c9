"""Tests for chat formatting and windowing. All conversations are synthetic."""

import hashlib
import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfgauge.llm import chat_template as template
from shelfgauge.llm.chat import WindowLimits, audit_windows, format_chats
from tests.llm.support import (
    collect_by_id,
    create_df,
    generate_prose,
    with_extra_columns,
)

FRAGMENTS = [*template.CONTROL_STRINGS, "\\", "\n", "[", "<", "s>", "INST]"]
adversarial_fragments = st.lists(st.sampled_from(FRAGMENTS))


def create_turns_df(spark, rows):
    return create_df(spark, "conv_id long, turn long, role string, text string", rows)


def collect_sorted_windows(windows):
    return sorted(
        windows.collect(), key=lambda w: (w.section is None, w.section, w.window)
    )


def compute_expected_digest(turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return len(turns), *digests, len(assistant_text)


def collect_audit_digests(windows):
    rows = collect_by_id(audit_windows(windows), "conv_id")
    return {
        k: (r.n_turns, r.turns_sha256, r.loss_sha256, r.loss_chars)
        for k, r in rows.items()
    }


@given(
    adversarial_fragments.map("".join) | st.just("user"),
    adversarial_fragments.map("".join),
)
def test_escaping_prevents_turn_injection_via_role_or_text(role, text):
    opening, closing = template.get_role_markers(role)
    assert not any(
        control in template.escape(text) for control in template.CONTROL_STRINGS
    )
    assert list(template.parse(opening + template.escape(text) + closing)) == [
        (role, text)
    ]


def test_short_conversation_yields_one_window_with_loss_on_assistant_turn(
    spark, tokenizer
):
    rows = [
        (1, 2, "assistant", "Hi 🙂 </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hey"),
    ]
    (window,) = format_chats(create_turns_df(spark, rows), tokenizer).collect()
    assert window.text == "<s>[SYS]Be brief.[/SYS][INST]Hey[/INST][ANS]Hi 🙂 <\\/s></s>"
    assert [window.text[start:stop] for start, stop in window.loss_spans] == [
        "Hi 🙂 <\\/s>"
    ]
    loss_tokens = [
        token
        for token, in_loss in zip(window.token_ids, window.loss_mask, strict=True)
        if in_loss
    ]
    assert tokenizer.transducer.decode(pa.array([loss_tokens])).to_pylist() == [
        "Hi 🙂 <\\/s>"
    ]
    assert [token for token in window.token_ids if token < 3] == [1, 2]


def test_windows_fit_token_budget_retain_system_turn_and_repeat_history(
    spark, tokenizer
):
    rng = random.Random(4)
    turns = [("system", "Answer in rhymes.")]
    turns += [
        (("user", "assistant")[n % 2], generate_prose(n, rng.randint(1, 25)))
        for n in range(300)
    ]
    turns[100] = ("assistant", generate_prose(0, 50_000))
    rows = [(7, i, *turn) for i, turn in enumerate(turns)]
    limits = WindowLimits(tokens=150, history_turns=2, section_turns=32)
    windows = format_chats(create_turns_df(spark, rows), tokenizer, limits)
    offset, full_history_windows = 0, set()
    for window in collect_sorted_windows(windows):
        parsed = list(template.parse(window.text))
        repeated, new_turns = (
            parsed[: window.repeated_turns],
            parsed[window.repeated_turns :],
        )
        assert parsed[0] == turns[0] and parsed.count(turns[0]) == 1
        assert new_turns == turns[offset : offset + len(new_turns)]
        assert (
            len(repeated) <= 3
            and repeated[1:] == turns[offset - len(repeated[1:]) : offset]
        )
        assert (
            window.over_budget
            == (len(window.token_ids) > 150)
            == (new_turns == [turns[100]])
        )
        targets = [window.text[start:stop] for start, stop in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += len(new_turns)
        if len(repeated) == 3:
            full_history_windows.add(window.window)
    assert offset == len(turns)
    assert {0, 1} <= full_history_windows
    assert collect_audit_digests(windows) == {7: compute_expected_digest(turns)}


def test_handles_nulls_ties_and_duplicate_rows(spark, tokenizer):
    rows = [
        *[(1, None, "assistant", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")],
        *[
            (1, -3, "system", "first"),
            (1, 5, "user", "a"),
            (1, 6, None, None),
            (1, 7, "tool", ""),
        ],
        *[
            (None, 0, "user", "x"),
            (None, 900, "assistant", "y"),
            (2, 0, "assistant", None),
        ],
        *[(3, 0, "assistant", "same")] * 20,
    ]
    turns = with_extra_columns(
        create_turns_df(spark, rows), "section", "use", "window", "opening"
    )
    windows = format_chats(turns, tokenizer, WindowLimits(section_turns=4))
    ordered_turns = [
        ("system", "first"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
    ]
    assert collect_audit_digests(windows) == {
        1: compute_expected_digest(
            [*ordered_turns, ("tool", ""), ("assistant", "last")]
        ),
        None: compute_expected_digest([("user", "x"), ("assistant", "y")]),
        2: compute_expected_digest([("assistant", "")]),
        3: compute_expected_digest([("assistant", "same")] * 20),
    }
    assert all(
        w.text.count("[SYS]first") == 1 for w in windows.filter("conv_id = 1").collect()
    )


def test_system_turn_at_section_end_is_not_duplicated_in_history(spark, tokenizer):
    rows = [(1, 3, "system", "s"), (1, 4, "user", "u")]
    windows = format_chats(
        create_turns_df(spark, rows), tokenizer, WindowLimits(section_turns=4)
    )
    assert collect_sorted_windows(windows)[-1].text == "<s>[SYS]s[/SYS][INST]u[/INST]"


def test_empty_input_yields_no_windows(spark, tokenizer):
    assert (
        collect_audit_digests(format_chats(create_turns_df(spark, []), tokenizer)) == {}
    )
