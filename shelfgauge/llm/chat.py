"""Format conversations as training windows that fit a token budget."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate, chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfgauge.llm import chat_template as template
from shelfgauge.llm.piece_model import PieceType
from shelfgauge.llm.piece_transducer import PieceTransducer
from shelfgauge.llm.tokenization import Tokenizer
from shelfgauge.llm.workers import prepare_workers, text_slices

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "repeated_turns": pa.int32(),
        "over_budget": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class WindowLimits:
    """Limits a window to ``tokens`` tokens and ``history_turns`` repeated earlier turns.

    A new window also starts at every multiple of ``section_turns``, so that the sections of a
    very long conversation can be formatted by different tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(f"out of range: {self}")


class _TurnUsage(IntEnum):
    """How a turn is used in a section. The values define the sort order within the section."""

    SYSTEM = 0
    HISTORY = 1
    NEW = 2


class _Turn(NamedTuple):
    """A templated, tokenized turn. ``chars`` and ``tokens`` are its loss spans, if any."""

    section: tuple[int | None, int | None]
    use: int
    number: int | None
    role: str
    text: str
    ids: np.ndarray
    chars: tuple[int, int] | None
    tokens: tuple[int, int] | None


def format_chats(
    turns: DataFrame, tokenizer: Tokenizer, limits: WindowLimits = WindowLimits()
) -> DataFrame:
    """Pack the rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into windows.

    Every turn is new in exactly one window and is never truncated. Later windows begin with the
    conversation's initial system turn, if it has one, and as much of the allowed history as fits.
    These ``repeated_turns`` are excluded from the loss: ``loss_spans`` (in code points of
    ``text``) and ``loss_mask`` (over ``token_ids``) cover each assistant text once. A turn that
    does not fit even without history gets its own window, flagged as ``over_budget``.

    Windows are ordered by ``section`` (nulls last) and ``window``. A null text or role is treated
    as empty. Turns with a null number sort last, with ties broken by role and text. Duplicate rows
    count as separate turns. Rows with a null ``conv_id`` form one conversation.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TurnEncoder(tokenizer.transducer)
        sections = groupby(encoder.turns(batches), lambda turn: turn.section)
        rows = (
            (
                *section_key,
                window_index,
                *_render_window(encoder.begin, repeated_turns, new_turns, limits),
            )
            for section_key, section_turns in sections
            for window_index, (repeated_turns, new_turns) in enumerate(
                _build_windows(section_turns, len(encoder.begin), limits)
            )
        )
        return _to_record_batches(rows, _WINDOW_SCHEMA)

    return (
        _assign_sections(turns, limits)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", "use", asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to verify that formatting was lossless.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline per
    turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans),
    ``formatted_chars`` and ``n_windows``. SHA-256 cannot be parallelized, so each conversation
    streams through a single task, one window at a time.
    """
    prepare_workers(windows.sparkSession)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        conversations = groupby(rows, lambda row: row["conv_id"])
        return _to_record_batches(
            (
                (conv_id, *_digest_conversation(group))
                for conv_id, group in conversations
            ),
            _DIGEST_SCHEMA,
        )

    return (
        windows.select(
            "conv_id", "section", "window", "text", "loss_spans", "repeated_turns"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "window")
        .mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _assign_sections(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Assign turns to sections, and copy system and history turns into later ones as context."""
    section_offset = pmod("turn", lit(limits.section_turns))
    turns = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        floor(col("turn").cast("decimal(20)") / limits.section_turns)
        .cast("long")
        .alias("section"),
    )
    history = turns.where(section_offset >= limits.section_turns - limits.history_turns)
    history = history.withColumn("section", col("section") + 1)

    system_text = when(col("role") == template.SYSTEM, col("text")).otherwise("")
    sort_key = struct(
        isnull("turn"), "turn", "role", system_text.alias("text"), "section"
    )
    spans_sections = (F.min("section") < F.max("section")) | bool_or(isnull("section"))
    first_turns = (
        turns.groupBy(col("conv_id").alias("opened"))
        .agg(F.min(sort_key).alias("opening"), spans_sections.alias("spans_sections"))
        .where("spans_sections")
    )
    # Copy the first turn even if it is not a system turn: its presence signals that the section is
    # not the conversation's first.
    system_turns = (
        turns.select("conv_id", "section")
        .distinct()
        .join(first_turns, col("conv_id").eqNullSafe(col("opened")))
        .where(~col("section").eqNullSafe(col("opening.section")))
        .select("conv_id", "opening.turn", "opening.role", "opening.text", "section")
    )
    return (
        system_turns.withColumn("use", lit(_TurnUsage.SYSTEM.value))
        .unionByName(history.withColumn("use", lit(_TurnUsage.HISTORY.value)))
        .unionByName(turns.withColumn("use", lit(_TurnUsage.NEW.value)))
    )


class _TurnEncoder:
    """Applies the chat template to turns, tokenizing role markers and text separately."""

    def __init__(self, transducer: PieceTransducer) -> None:
        self._transducer = transducer
        pieces = enumerate(transducer.model.pieces)
        self._controls = {
            p.text: np.int32([i]) for i, p in pieces if p.kind == PieceType.CONTROL
        }
        self.begin = self._marker_ids([template.BEGIN])[template.BEGIN]

    def turns(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Turn]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield from self._mark(batch[row_slice].to_pylist())

    def _mark(self, rows: list[dict]) -> Iterator[_Turn]:
        markers = {
            role: template.get_role_markers(role)
            for role in {row["role"] for row in rows}
        }
        marker_ids = self._marker_ids(list(chain.from_iterable(markers.values())))
        bodies = [template.escape(row["text"]) for row in rows]
        for row, body, body_ids in zip(rows, bodies, self._encode(bodies), strict=True):
            prefix, suffix = markers[row["role"]]
            prefix_ids = marker_ids[prefix]
            is_assistant = row["role"] == template.ASSISTANT
            yield _Turn(
                section=(row["conv_id"], row["section"]),
                use=row["use"],
                number=row["turn"],
                role=row["role"],
                text=prefix + body + suffix,
                ids=np.concatenate([prefix_ids, body_ids, marker_ids[suffix]]),
                chars=(len(prefix), len(prefix) + len(body)) if is_assistant else None,
                tokens=(
                    (len(prefix_ids), len(prefix_ids) + len(body_ids))
                    if is_assistant
                    else None
                ),
            )

    def _marker_ids(self, markers: list[str]) -> dict[str, np.ndarray]:
        return dict(zip(markers, self._encode(markers), strict=True)) | self._controls

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        token_ids = self._transducer.encode(pa.array(texts, pa.string()))
        return np.split(token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:])[
            :-1
        ]


def _build_windows(
    section_turns: Iterable[_Turn], n_bos_tokens: int, limits: WindowLimits
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield ``(repeated_turns, new_turns)`` for each window of a section."""
    first_turn, history = None, []
    for usage, turns in groupby(section_turns, lambda turn: turn.use):
        if usage == _TurnUsage.SYSTEM:
            first_turn = next(turns)
        elif usage == _TurnUsage.HISTORY:
            history = list(deque(turns, limits.history_turns))
            if first_turn and (history[0].number, history[0].text) == (
                first_turn.number,
                first_turn.text,
            ):
                history[0] = first_turn
        else:
            # Duplicate turn numbers can make a section arbitrarily large, so process it in chunks.
            while new_turns := list(islice(turns, limits.section_turns)):
                first_turn = first_turn or new_turns[0]
                system_turn = first_turn if first_turn.role == template.SYSTEM else None
                buffered_turns = history + new_turns
                yield from _split_turns(
                    system_turn,
                    buffered_turns,
                    len(history),
                    limits.tokens - n_bos_tokens,
                    limits,
                )
                history = list(deque(buffered_turns, limits.history_turns))


def _split_turns(
    system_turn: _Turn | None,
    turns: list[_Turn],
    new_start: int,
    max_tokens: int,
    limits: WindowLimits,
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Split ``turns[new_start:]`` into windows by binary search on prefix sums of token counts."""
    prefix_sums = [0, *accumulate(len(turn.ids) for turn in turns)]
    # The system turn is always retained, so exclude it from the history.
    min_history_index = int(turns[0] is system_turn)
    while new_start < len(turns):
        system_prefix = (
            [system_turn] if system_turn and turns[new_start] is not system_turn else []
        )
        available_tokens = max_tokens - sum(len(turn.ids) for turn in system_prefix)
        min_start = max(
            new_start - limits.history_turns, min(min_history_index, new_start)
        )
        start = bisect_left(
            prefix_sums,
            prefix_sums[new_start + 1] - available_tokens,
            min_start,
            new_start,
        )
        stop = max(
            new_start + 1,
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
        )
        yield system_prefix + turns[start:new_start], turns[new_start:stop]
        new_start = stop


def _render_window(
    bos_ids: np.ndarray,
    repeated_turns: list[_Turn],
    new_turns: list[_Turn],
    limits: WindowLimits,
) -> tuple:
    turns = repeated_turns + new_turns
    token_ids = np.concatenate([bos_ids, *(turn.ids for turn in turns)])
    loss_spans = []
    loss_mask = np.zeros(len(token_ids), bool)
    char_offset = len(template.BEGIN)
    token_offset = len(bos_ids)
    for i, turn in enumerate(turns):
        if turn.chars and i >= len(repeated_turns):
            loss_spans.append(
                (char_offset + turn.chars[0], char_offset + turn.chars[1])
            )
            loss_mask[token_offset + turn.tokens[0] : token_offset + turn.tokens[1]] = (
                True
            )
        char_offset = char_offset + len(turn.text)
        token_offset = token_offset + len(turn.ids)
    text = template.BEGIN + "".join(turn.text for turn in turns)
    return (
        text,
        loss_spans,
        token_ids,
        loss_mask,
        len(repeated_turns),
        len(token_ids) > limits.tokens,
    )


def _digest_conversation(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        n_windows += 1
        formatted_chars += len(window["text"])
        for role, text in islice(
            template.parse(window["text"]), window["repeated_turns"], None
        ):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["stop"]])
            loss_chars += len(target)
            loss_hash.update(target.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows, strict=True)], schema=schema
        )
