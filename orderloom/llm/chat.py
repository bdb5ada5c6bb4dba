"""Pack conversations into training windows of whole turns that fit a token budget.

Window bounds come from two binary searches over the prefix sums of per-turn token counts. To handle skew, a
task packs one *section* of a conversation at a time, along with the system turn and a few preceding turns, so
even a conversation with a third of all rows is distributed across the cluster. Single-section conversations
are shuffled only once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
)

from orderloom.llm.arrays import flatten_bytes
from orderloom.llm.chat_template import START, parse_turns, render_turn, unescape
from orderloom.llm.columns import sanitize_text
from orderloom.llm.tokenizer import ID_DTYPE, SharedTokenizer
from orderloom.llm.workers import map_records
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedRows
from orderloom.sinks.scratch import materialize_with_metric

SECTION_TURNS = 1024

_CONTENT_SCHEMA = (
    "n_repeated int, text string, loss_spans array<struct<start: int, end: int>>"
)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
WINDOW_SCHEMA = f"conv_id long, conv_turns long, first_turn long, n_new int, n_tokens long, over_budget boolean, {_CONTENT_SCHEMA}"

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def format_windows(
    turns_df: DataFrame,
    tokenizer_path: str,
    budget: int = 2048,
    history: int = 512,
    history_turns: int = 8,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Pack ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) into windows with ``WINDOW_SCHEMA``.

    Each of a conversation's ``conv_turns`` turns is new in exactly one window. A window holds ``n_new`` new
    turns, starting at the zero-based index ``first_turn``. These are preceded by ``n_repeated`` context turns:
    the system turn, if the conversation starts with one that is shorter than the budget, and as many of the
    latest ``history_turns`` turns as fit into ``history`` tokens.

    ``loss_spans`` are the code point ranges of the new assistant texts, so no target is trained on twice. A
    window takes as many new turns as fit, but always ends at a section boundary (every ``section_turns`` turns).

    Nothing is truncated: a turn that cannot fit gets its own window, flagged ``over_budget``.
    A null text or role is treated as empty, and a null ``turn`` sorts last. Rows with the same ``turn`` are all
    kept, ordered by role and then by text. Rows with a null ``conv_id`` form one conversation. Other input
    columns are ignored.
    """
    if not (0 <= history < budget and 0 <= history_turns < section_turns):
        raise ValueError(
            "history must be less than the budget, and history_turns less than section_turns"
        )
    tokenizer = SharedTokenizer(turns_df.sparkSession, tokenizer_path)

    def count_tokens(texts: list[str]) -> list[int]:
        _, offsets = flatten_bytes(
            tokenizer.encoder().encode(pa.array(texts, pa.large_string()))
        )
        return (np.diff(offsets) // ID_DTYPE.itemsize).tolist()

    def render_and_count(rows: Iterator[dict]) -> Iterator[dict]:
        while batch := list(islice(rows, section_turns)):
            rendered = [render_turn(row["role"], row["text"]) for row in batch]
            for row, parts, n_tokens in zip(
                batch, rendered, count_tokens(list(map("".join, rendered))), strict=True
            ):
                yield row | {"parts": parts, "n_tokens": n_tokens}

    def build_windows(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        (start_tokens,) = count_tokens([START])
        for (conv_id, section_index), section in groupby(
            render_and_count(sorted_rows), itemgetter("conv_id", "section")
        ):
            turns = list(section)
            conv_turns = turns[0]["conv_turns"] or len(turns)
            for turn_offset, *window in _pack_windows(
                turns, start_tokens, budget, history, history_turns
            ):
                yield conv_id, conv_turns, section_index * section_turns + turn_offset, *window

    sanitized_df = turns_df.select(
        col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    sections_df = _assign_sections(
        sanitized_df.withColumn("unnumbered", isnull("turn")),
        section_turns,
        history_turns,
    )
    sections_df = sections_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", "number", *_TURN_SORT_COLUMNS
    )
    return map_records(sections_df, build_windows, WINDOW_SCHEMA)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Parse the windows and return per-conversation counts and digests for reconciliation with the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_sha256`` covers
    the unescaped text under the loss mask. Windows may be in any order. A conversation whose windows are
    contiguous in one partition, as ``format_windows`` leaves those of one section, is hashed map-side to avoid
    shuffling its text. Partial SHA-256 digests cannot be merged, so any other conversation is streamed through
    a single task, one window at a time.
    """
    get_audit_inputs = itemgetter(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )

    def audit_map_side(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            buffered = list(islice(group, SECTION_TURNS))
            if sum(window["n_new"] for window in buffered) == buffered[0]["conv_turns"]:
                yield conv_id, None, None, None, None, _audit_conversation(
                    sorted(buffered, key=itemgetter("first_turn"))
                )
            else:
                yield from (
                    (*get_audit_inputs(window), None)
                    for window in chain(buffered, group)
                )

    def audit_reduce_side(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, rows in groupby(sorted_rows, itemgetter("conv_id")):
            first = next(rows)
            yield conv_id, *(
                first["audit"].values()
                if first["audit"]
                else _audit_conversation(chain([first], rows))
            )

    partial_df = map_records(
        windows_df,
        audit_map_side,
        f"conv_id long, first_turn long, {_CONTENT_SCHEMA}, audit struct<{_AUDIT_SCHEMA}>",
    )
    shuffled_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_records(shuffled_df, audit_reduce_side, f"conv_id long, {_AUDIT_SCHEMA}")


def _audit_conversation(windows: Iterable[dict]) -> tuple:
    """Compute the ``_AUDIT_SCHEMA`` fields for one conversation from its ordered windows."""
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in windows:
        new_turns = parse_turns(window["text"])[window["n_repeated"] :]
        span_texts = (
            window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
        )
        loss_text = "".join(map(unescape, span_texts))
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(new_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(window["text"])
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _assign_sections(
    df: DataFrame, section_turns: int, overlap_turns: int
) -> DataFrame:
    """Add ``section``, and populate ``conv_turns`` for conversations with multiple sections.

    A conversation's first turn and the last ``overlap_turns`` turns of each section are replicated to later
    sections as context, flagged by the ``lent`` column.
    """
    long_convs_df = df.groupBy("conv_id").count().where(col("count") > section_turns)
    long_convs_df, n_long = materialize_with_metric(
        long_convs_df, "long-conversations", count("*")
    )
    single_section_df = (
        lookup_join(df, long_convs_df, "conv_id", "left_anti") if n_long else df
    )
    single_section_df = single_section_df.selectExpr(
        "*",
        "0L AS number",
        "bigint(NULL) AS conv_turns",
        "0L AS section",
        "false AS lent",
    )
    if not n_long:
        return single_section_df
    # `serial` is only a tiebreaker that lets many identical, interchangeable rows be split across slices.
    multi_section_df = lookup_join(
        df, long_convs_df, "conv_id", "left_semi"
    ).sortWithinPartitions("conv_id", *_TURN_SORT_COLUMNS)
    multi_section_df = multi_section_df.withColumn(
        "serial", monotonically_increasing_id()
    )
    ordered = OrderedRows.of(
        multi_section_df, ["conv_id"], [*_TURN_SORT_COLUMNS, "serial"]
    )
    first_section = f"(number - 1) div {section_turns}"
    last_section = f"IF(number = 1, number_overall - 1, number - 1 + {overlap_turns}) div {section_turns}"
    numbered_df = ordered.with_running_sums(number=lit(1)).rows
    section_expr = f"explode(sequence({first_section}, {last_section})) AS section"
    exploded_df = numbered_df.selectExpr(
        *df.columns, "number", "number_overall AS conv_turns", section_expr
    )
    return single_section_df.union(
        exploded_df.withColumn("lent", expr(f"section > {first_section}"))
    )


def _pack_windows(
    turns: list[dict], start_tokens: int, budget: int, history: int, history_turns: int
) -> Iterator[tuple]:
    """Yield the windows of one section.

    ``turns`` must start with the conversation's first turn, and context (``lent``) turns must precede the rest.
    """
    offsets = [0, *accumulate(turn["n_tokens"] for turn in turns)]
    keep_system_turn = turns[0]["role"] == "system" and offsets[1] < budget
    start = n_context = sum(turn["lent"] for turn in turns)
    while start < len(turns):
        n_system = int(keep_system_turn and start > 0)
        available_tokens = budget - start_tokens - offsets[n_system]
        # The first new turn takes priority over history; further new turns fill the remaining budget.
        min_offset = max(
            offsets[start] - history, offsets[start + 1] - available_tokens
        )
        history_start = bisect_left(
            offsets, min_offset, max(n_system, start - history_turns), start
        )
        end = (
            bisect_right(offsets, offsets[history_start] + available_tokens, start + 2)
            - 1
        )
        repeated_turns = turns[:n_system] + turns[history_start:start]
        n_tokens = budget - available_tokens + offsets[end] - offsets[history_start]
        content = len(repeated_turns), *_render_window(repeated_turns, turns[start:end])
        yield start - n_context, end - start, n_tokens, n_tokens > budget, *content
        start = end


def _render_window(
    repeated_turns: list[dict], new_turns: list[dict]
) -> tuple[str, list[tuple[int, int]]]:
    text, loss_spans = START, []
    for index, turn in enumerate(repeated_turns + new_turns):
        prefix, content, suffix = turn["parts"]
        if turn["role"] == "assistant" and index >= len(repeated_turns):
            loss_spans.append(
                (len(text) + len(prefix), len(text) + len(prefix) + len(content))
            )
        text += prefix + content + suffix
    return text, loss_spans
