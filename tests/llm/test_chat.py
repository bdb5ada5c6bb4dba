"""Test chat windows for lossless round trips and tokenizer-measured budgets. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.chat import audit_windows, format_windows
from orderloom.llm.chat_template import (
    CONTROL_STRINGS,
    START,
    escape,
    parse_turns,
    render_turn,
)
from orderloom.llm.settings import BYTE_TOKENIZER
from orderloom.llm.tokenizer import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\\n<[]>/s", "SYS", "INST"])
).map("".join)


def expected_window_audit(rows) -> list[tuple]:
    """Return the expected ``audit_windows`` output for presorted rows, excluding ``formatted_chars``."""
    expected = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_text_and_roles_cannot_inject_control_strings(turns):
    assert (
        parse_turns(START + "".join("".join(render_turn(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_short_conversation_has_expected_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi"),
    ]
    [window] = records(
        format_windows(
            table(spark, TURNS_SCHEMA, rows), get_tokenizer_path(BYTE_TOKENIZER)
        ),
        "conv_id",
    )
    assert (
        window["text"]
        == "<s>\n<<SYS>>\nBe brief.\n<</SYS>>\n[INST]\nHi\n[/INST]\n[ANSWER]\né<\\/s>\n</s>"
    )
    assert [
        window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
    ] == ["é<\\/s>"]


@pytest.mark.parametrize("section_turns", [13, 10_000])
def test_windows_respect_token_budget_and_repeat_system_turn_and_history(
    spark, as_on_a_cluster, section_turns
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    turns = [("system", "Be brief.")]
    turns += [
        (
            ["user", "assistant"][n % 2],
            generate_text(n, rng.choice([1, 3, 8, 8, 20, 150])),
        )
        for n in range(400)
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    windows_df = format_windows(
        table(spark, TURNS_SCHEMA, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        200,
        60,
        2,
        section_turns,
    )

    def count_tokens(selected_turns, prefix: str = START) -> int:
        return len(
            tokenizer.encode(
                prefix + "".join("".join(render_turn(*turn)) for turn in selected_turns)
            ).ids
        )

    end = 0
    for window in records(windows_df, "first_turn"):
        window_turns = parse_turns(window["text"])
        n_history = max(window["n_repeated"] - 1, 0)
        first_turn = end
        end = end + len(window_turns) - window["n_repeated"]
        assert (window["conv_turns"], window["first_turn"], window["n_new"]) == (
            len(turns),
            first_turn,
            end - first_turn,
        )
        assert window_turns == turns[:1] + turns[max(first_turn - n_history, 1) : end]
        assert window["n_tokens"] == count_tokens(window_turns)
        assert window["over_budget"] == (count_tokens(window_turns) > 200)
        assert not window["over_budget"] or len(window_turns) == 2
        assert (
            count_tokens(turns[first_turn - n_history : first_turn], prefix="") <= 60
            and n_history <= 2
        )
        if first_turn - n_history > 1 and n_history < 2:
            extended_history = turns[first_turn - n_history - 1 : first_turn]
            assert (
                count_tokens(extended_history, prefix="") > 60
                or count_tokens([turns[0], *extended_history, turns[first_turn]]) > 200
            )
        if end % section_turns and end < len(turns):
            assert count_tokens([*window_turns, turns[end]]) > 200
    assert collect_sorted_rows(
        audit_windows(windows_df).drop("formatted_chars")
    ) == expected_window_audit(rows)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, as_on_a_cluster
):
    rows = [
        *(
            (1, turn_index, "assistant", text)
            for turn_index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(2, 0, None, "z"), (2, 0, "tool", "a"), (2, 0, "tool", "b")],
        *[(2, 5, "system", "late"), (2, None, "user", "a")],
        *[
            (3, 0, "system", generate_text(1, 100_000)),
            (3, 1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        *[(4, 0, "assistant", "the same")] * 3000,
        (5, 0, "system", "alone"),
        (None, 0, "user", "no id"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, rows), "n_tokens", "section", "_slice"
    ).repartition(3)
    windows_df = format_windows(
        turns_df,
        get_tokenizer_path(BYTE_TOKENIZER),
        budget=100,
        history=30,
        section_turns=9,
    )
    assert collect_sorted_rows(
        audit_windows(windows_df).drop("formatted_chars")
    ) == expected_window_audit(rows)


def test_audit_is_independent_of_partitioning_and_detects_missing_windows(spark):
    roles = ["user", "assistant"]
    rows = [
        (conv_id, n, roles[n % 2], generate_text(100 * conv_id + n, 12))
        for conv_id in range(6)
        for n in range(1 + 4 * conv_id)
    ]
    windows_df = format_windows(
        table(spark, TURNS_SCHEMA, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        60,
        30,
        2,
        section_turns=10,
    )
    windows_df = spark.createDataFrame(windows_df.toArrow())
    reversed_df = windows_df.coalesce(1).sortWithinPartitions(
        "conv_id", "first_turn", ascending=False
    )
    for input_df in (reversed_df, windows_df.repartition(4, "text")):
        assert collect_sorted_rows(
            audit_windows(input_df).drop("formatted_chars")
        ) == expected_window_audit(rows)
    partial_audit_df = audit_windows(windows_df.where("first_turn > 0")).drop(
        "formatted_chars"
    )
    assert collect_sorted_rows(partial_audit_df) == expected_window_audit(
        [row for row in rows if row[1] > 0]
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = table(spark, TURNS_SCHEMA, [])
    assert (
        audit_windows(
            format_windows(empty_df, get_tokenizer_path(BYTE_TOKENIZER))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="history"):
        format_windows(
            empty_df, get_tokenizer_path(BYTE_TOKENIZER), budget=10, history=10
        )
