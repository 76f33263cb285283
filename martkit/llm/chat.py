"""Format conversations for training by applying a chat template at the token level.

Roles and texts are encoded separately with control token ids inserted between them, so no token
spans a boundary and no text can produce a reserved id. Control strings inside texts are also
escaped to keep the decoded text unambiguous. The loss mask is computed from the prefix sums of the
segment lengths.

Long conversations are never collected into one row. Turns are partitioned into buckets by turn
number (``stretch``), and each task streams its sorted turns into rows with a bounded turn count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    transform,
    when,
)

from martkit.llm.batches import map_partition_rows
from martkit.llm.bpe import Encoder, Vocabulary

# Segments of a turn: start token, role, separator token, text, end token.
SEGMENTS_PER_TURN = 5
TEXT_SEGMENT_INDEX = 3

# Columns that identify a formatted row's conversation and its position within it.
POSITION_COLUMNS = ("conv_id", "stretch", "part", "whole")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for formatting a turn, ``<turn>role<text>text</turn>`` by default.

    The control strings use three consecutive ids starting at ``first_reserved_id``. The loss mask
    covers the texts of ``trained_roles``, plus their end-of-turn tokens with ``learn_to_stop``.
    """

    open_turn: str = "<turn>"
    open_text: str = "<text>"
    close_turn: str = "</turn>"
    first_reserved_id: int = 50_257
    trained_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings, ordered by token id."""
        return self.open_turn, self.open_text, self.close_turn

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after each control string's first character."""
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 256,
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation with turns numbered in ``[0, turns_per_row)`` produces one row, flagged ``whole``.
    Longer ones span multiple rows, ordered by ``stretch`` (nulls last) and ``part``. A null role or
    text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    if template.first_reserved_id <= max(vocabulary.ranks.values()):
        raise ValueError("the reserved ids must lie beyond the vocabulary")
    cleaned_df = turns_df.select(
        "conv_id",
        call_function("div", col("turn"), lit(turns_per_row)).alias("stretch"),
        "turn",
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # A null-role marker row sorts first in bucket 0 and signals that other buckets exist.
    other_buckets_df = cleaned_df.filter(~col("stretch").eqNullSafe(0))
    markers_df = other_buckets_df.select("conv_id", lit(0).alias("stretch")).distinct()
    sorted_df = (
        cleaned_df.unionByName(markers_df, allowMissingColumns=True)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )

    def format_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        encoder = Encoder(vocabulary)
        pretokenized = (
            (row[:-1], encoder.split(template.escape(row[-1] or ""))) for row in rows
        )
        for (conv_id, bucket), group in groupby(
            encoder.encode_all(pretokenized), lambda turn: turn[0][:2]
        ):
            encoded_turns = ((role, text_ids) for (*_, role), text_ids in group)
            for part, (part_turns, is_only_part) in enumerate(
                _split_into_parts(encoded_turns, turns_per_row)
            ):
                is_whole = is_only_part and bucket == 0
                yield conv_id, bucket, part, is_whole, *assemble_turns(
                    part_turns, encoder, template
                )

    output_schema = f"{_position_schema(cleaned_df)}, input_ids array<int>, loss_mask array<boolean>"
    return map_partition_rows(format_partition, output_schema, sorted_df)


def _position_schema(df: DataFrame) -> str:
    return (
        f"conv_id {dict(df.dtypes)['conv_id']}, stretch bigint, part int, whole boolean"
    )


def _split_into_parts(
    turns: Iterator[tuple], max_turns: int
) -> Iterator[tuple[list[tuple], bool]]:
    """Split a bucket into parts of at most ``max_turns`` turns.

    Yield each part with a flag that is true if the bucket has no other part and no marker row.
    """
    first_turn = next(turns)
    if is_only_part := first_turn[0] is not None:
        turns = chain([first_turn], turns)
    parts = iter(lambda: list(islice(turns, max_turns)), [])
    for part, next_part in pairwise(chain(parts, [None])):
        is_only_part = is_only_part and next_part is None
        yield part, is_only_part


def assemble_turns(
    turns: Sequence[tuple[str, np.ndarray]], encoder: Encoder, template: ChatTemplate
) -> tuple[np.ndarray, np.ndarray]:
    """Build the input ids and loss mask from (role, token ids of escaped text) pairs."""
    start_id, sep_id, end_id = np.int32([[0], [1], [2]]) + template.first_reserved_id
    segments = []
    for role, text_ids in turns:
        segments += [
            start_id,
            encoder.encode(template.escape(role)),
            sep_id,
            text_ids,
            end_id,
        ]
    offsets = np.cumsum([0, *map(len, segments)])
    trained_turns = np.flatnonzero(
        [role in template.trained_roles for role, _ in turns]
    )
    text_indices = SEGMENTS_PER_TURN * trained_turns + TEXT_SEGMENT_INDEX
    mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
    mask_deltas[offsets[text_indices]] += 1
    mask_deltas[offsets[text_indices + 1 + template.learn_to_stop]] -= 1
    return np.concatenate(segments), mask_deltas[:-1].cumsum(dtype=np.int8) > 0


def decode_conversations(
    formatted_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode formatted rows to their ``formatted_text``, original ``turns`` and ``loss_text``.

    ``loss_text`` is all text selected by the loss mask, unescaped and without control tokens.
    """

    def decode_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        decode_bytes = vocabulary.decoder()
        first_reserved_id = template.first_reserved_id

        def decode_text(ids: np.ndarray) -> str:
            return decode_bytes(ids[ids < first_reserved_id]).decode()

        for *position, ids, mask in rows:
            control_offsets = np.flatnonzero(ids >= first_reserved_id).tolist()
            texts = [
                decode_text(ids[start:end])
                for start, end in pairwise([*control_offsets, len(ids)])
            ]
            controls = (
                template.controls[ids[i] - first_reserved_id] for i in control_offsets
            )
            unescaped = list(map(template.unescape, texts))
            yield (
                *position,
                "".join(control + text for control, text in zip(controls, texts)),
                list(zip(unescaped[::3], unescaped[1::3])),
                template.unescape(decode_text(ids[mask])),
            )

    input_df = formatted_df.select(*POSITION_COLUMNS, "input_ids", "loss_mask")
    output_schema = (
        f"{_position_schema(input_df)}, formatted_text string, turns array<struct<role: string, text: string>>,"
        " loss_text string"
    )
    return map_partition_rows(decode_partition, output_schema, input_df)


def conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to audit ``decode_conversations`` output.

    ``turns_sha256`` hashes every role and text, each followed by a newline. ``whole`` rows are
    hashed before the shuffle to avoid moving their text. Partial SHA-256 digests cannot be combined,
    so the rows of a longer conversation go to a single task that hashes them incrementally.
    """

    def digest_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, is_whole), group in groupby(rows, lambda row: (row[0], row[3])):
            part_values = (row[len(POSITION_COLUMNS) :] for row in group)
            yield conv_id, *(
                next(part_values) if is_whole else _digest_parts(part_values)
            )

    def digest_if_whole(text: Column) -> Column:
        return when(col("whole"), sha2(text, 256)).otherwise(text)

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = decoded_df.select(
        *POSITION_COLUMNS,
        size("turns").alias("n_turns"),
        digest_if_whole(array_join(lines, "")).alias("spoken"),
        length("loss_text").alias("loss_chars"),
        digest_if_whole(col("loss_text")).alias("trained"),
        length("formatted_text").alias("formatted_chars"),
    )
    sort_keys = ("conv_id", asc_nulls_last("stretch"), "part")
    output_schema = (
        f"conv_id {parts_df.dtypes[0][1]}, n_turns bigint, turns_sha256 string, loss_chars bigint,"
        " loss_sha256 string, formatted_chars bigint"
    )
    return map_partition_rows(
        digest_partition,
        output_schema,
        parts_df.repartition("conv_id").sortWithinPartitions(*sort_keys),
    )


def _digest_parts(
    parts: Iterable[tuple[int, str, int, str, int]],
) -> tuple[int, str, int, str, int]:
    """Sum the counts across a conversation's parts and hash their texts in order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for (
        part_n_turns,
        turns_text,
        part_loss_chars,
        loss_text,
        part_formatted_chars,
    ) in parts:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        n_turns += part_n_turns
        loss_chars += part_loss_chars
        formatted_chars += part_formatted_chars
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_formatting(turns_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Format conversations with the default template, decode them and return their digests."""
    return conversation_digests(
        decode_conversations(format_conversations(turns_df, vocabulary), vocabulary)
    )
