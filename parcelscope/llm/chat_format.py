r"""Format conversations for training, with a loss mask over the target responses.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. Roles and texts are escaped by
inserting a backslash after every `<` followed by `|` or `\`. This prevents content from being
parsed as a marker, and removing those backslashes restores the original.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.batches import (
    lengths_to_offsets,
    pack_lists,
    pack_texts,
    concat_ranges,
    run_bounds,
    slice_batches,
    unpack_texts,
    rebatch_by_key,
)
from parcelscope.llm.documents import key_to_id, id_to_key, null_to_empty
from parcelscope.llm.staging import with_tie_safe_running_totals, stage_to_storage
from parcelscope.operators.joins import with_join_hint, with_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Placeholder for a newline inside a role, where a literal newline would end the header.
_ROLE_BREAK = "<|nl|>"

_MARKER_BYTES = len(TURN_START) + len("\n") + len(TURN_END)
_AUDIT_ROWS = 1024


def _escape(texts: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.replace_substring(
        pc.replace_substring(texts, "<\\", "<\\\\"), "<|", "<\\|"
    )


def unescape(content: str) -> str:
    """Restore escaped text to its original form."""
    return content.replace("<\\", "<")


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one unescaped (role, text) pair per turn."""
    turns = [
        turn.removeprefix(TURN_START).split("\n", 1)
        for turn in formatted.split(TURN_END)
    ]
    return [
        (unescape(role.replace(_ROLE_BREAK, "\n")), unescape(text))
        for role, text in turns[:-1]
    ]


def _format_batch(turns: pa.Table, loss_roles: Sequence[str]) -> pa.RecordBatch:
    """Format turns by scattering their five segments into one buffer backing the output column."""

    def repeat_marker(marker: str) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(marker.encode(), np.uint8)
        return np.tile(data, len(turns)), np.arange(len(turns) + 1) * len(data)

    roles = unpack_texts(
        pc.replace_substring(_escape(turns["role"]), "\n", _ROLE_BREAK)
    )
    contents = unpack_texts(_escape(turns["text"]))
    segments = [
        repeat_marker(TURN_START),
        roles,
        repeat_marker("\n"),
        contents,
        repeat_marker(TURN_END),
    ]
    lengths = np.column_stack([np.diff(bounds) for _, bounds in segments])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for segment_idx, (data, _) in enumerate(segments):
        buffer_view[concat_ranges(starts[:, segment_idx], lengths[:, segment_idx])] = (
            data
        )

    conv_keys = turns["conv_key"].to_numpy()
    parts = turns["part"].to_numpy()
    bounds = run_bounds(conv_keys, parts)
    has_loss = pc.is_in(turns["role"], pa.array(loss_roles, pa.string())).to_numpy()
    relative_starts = starts - np.repeat(
        starts[bounds[:-1], :1], np.diff(bounds), axis=0
    )
    *_, content_starts, content_stops = relative_starts[has_loss].T
    spans = pa.StructArray.from_arrays(
        [content_starts, content_stops], ["start", "stop"]
    )
    return pa.record_batch(
        {
            "conv_key": conv_keys[bounds[:-1]],
            "part": parts[bounds[:-1]],
            "text": pack_texts(buffer, offsets[bounds * len(segments)]),
            "loss_spans": pack_lists(spans, lengths_to_offsets(has_loss)[bounds]),
        }
    )


def _format_batches(batches, loss_roles: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for turns in rebatch_by_key(slice_batches(batches, "text"), ["conv_key", "part"]):
        yield _format_batch(turns, loss_roles)


def _with_parts(turns: DataFrame, sort_cols: list, part_bytes: int) -> DataFrame:
    """Add a `part` index based on each turn's starting byte offset within its conversation."""
    turn_bytes = (
        F.octet_length("role").cast("long") + F.octet_length("text") + _MARKER_BYTES
    )
    conv_sizes = turns.groupBy("conv_key").agg(F.sum(turn_bytes).alias("size"))
    oversized = stage_to_storage(
        conv_sizes.filter(F.col("size") > part_bytes).select("conv_key")
    )
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if oversized.isEmpty():
        return unsplit_turns

    oversized = with_join_hint(oversized)
    turns_with_offsets = with_tie_safe_running_totals(
        turns.join(oversized, "conv_key", "left_semi"),
        ["conv_key", *sort_cols],
        {"stop": turn_bytes},
    ).withColumn("start", F.col("stop") - turn_bytes)
    split_turns = with_totals(
        turns_with_offsets, {"origin": F.min("start")}, ["conv_key"]
    ).select(*turns.columns, F.expr(f"(start - origin) div {part_bytes}").alias("part"))
    return unsplit_turns.join(oversized, "conv_key", "left_anti").unionByName(
        split_turns
    )


def format_chats(
    conversations: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Combine rows of `conv_id`, `turn`, `role` and `text` into a formatted text per conversation.

    Returns `conv_id`, `part`, `text` and `loss_spans`, the UTF-8 byte ranges in `text` containing
    messages from `loss_roles`. Each conversation produces one row with `part` 0 unless it exceeds
    `part_bytes`. Larger ones are split at turn boundaries into rows of about that size, built by
    different tasks. Concatenating their texts in `part` order gives the full conversation.

    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    Turns are sorted by `turn` (nulls last), then role, then text. Duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces an empty result.
    """
    turns = conversations.select(
        id_to_key("conv_id").alias("conv_key"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
    schema = "conv_key long, part long, text string, loss_spans array<struct<start:long,stop:long>>"
    return (
        _with_parts(turns, sort_cols, part_bytes)
        .repartition("conv_key", "part")
        .sortWithinPartitions("conv_key", "part", *sort_cols)
        .mapInArrow(partial(_format_batches, loss_roles=list(loss_roles)), schema)
        .select(key_to_id("conv_key").alias("conv_id"), "part", "text", "loss_spans")
    )


def _audit_conversation(conv_key: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chat(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        data = part["text"].encode()
        for span in part["loss_spans"]:
            loss_text = unescape(data[span["start"] : span["stop"]].decode())
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_key,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _audit_batches(batches) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in slice_batches(batches, "text") for part in batch.to_pylist()
    )
    audits = (
        _audit_conversation(key, group)
        for key, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(audits, _AUDIT_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of `format_chats` output for reconciliation with the source.

    Returns per `conv_id`: `n_turns`, `turns_sha256` (of role, newline, text, newline per turn),
    `loss_chars` and `loss_sha256` (of the unescaped text in the loss spans) and `formatted_chars`.
    SHA-256 is sequential, so all parts of a long conversation stream through one task in order.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return (
        formatted.select(
            id_to_key("conv_id").alias("conv_id"), "part", "text", "loss_spans"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_audit_batches, schema)
        .withColumn("conv_id", key_to_id("conv_id"))
    )
