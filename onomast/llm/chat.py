"""Tokenize conversations and build loss masks from character offsets.

Each conversation is rendered in full and encoded once, so its ids match what the model sees at inference time.
The assistant's text spans are then mapped to token spans by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.frames import empty_if_null, add_prefix_sum
from onomast.llm.offsets import offset_tokenizer
from onomast.llm.tasks import map_batches, map_columns
from onomast.operators.frames import broadcast_if_small
from onomast.session import materialize

PART_CHARS = 1_000_000
_FORMATTED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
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
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation format: `begin`, then for each turn `role_start`, the role, `role_end`, the text and `turn_end`.

    Each marker is encoded as a single token. Markers must have at least two characters, contain no backslash and
    not start inside one another. The loss mask covers the text of `loss_role` turns, plus their `turn_end` if
    `loss_on_turn_end` is set.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    loss_role: str = "assistant"
    loss_on_turn_end: bool = False

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash")

    @property
    def markers(self) -> tuple[str, ...]:
        return self.begin, self.role_start, self.role_end, self.turn_end


class ChatCodec:
    """Convert between turns, rendered text and token ids for a given template and tokenizer.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every marker
    and tokenizer special token. This prevents content from injecting a turn and is always reversible.
    """

    def __init__(self, template: ChatTemplate, definition: str):
        self.template = template
        self.tokenizer = offset_tokenizer(definition, template.markers)
        control_tokens = self.tokenizer.controls
        self._unsafe = re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(c[0])}(?={re.escape(c[1:])})"
                        for c in control_tokens
                    ),
                ]
            )
        )
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, template.markers[1:])), re.DOTALL
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def encode(
        self, turns: Iterable[tuple[str, str]], opens: bool = True
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the text, ids and loss mask for (role, text) turns. Pass `opens=False` for a continuation part."""
        template = self.template
        segments = [template.begin * opens]
        loss_spans = []
        length = len(segments[0])
        for role, text in turns:
            header = template.role_start + self.escape(role) + template.role_end
            body = self.escape(text)
            segments += [header, body, template.turn_end]
            start = length + len(header)
            length = start + len(body) + len(template.turn_end)
            if role == template.loss_role:
                loss_spans.append(
                    (start, length if template.loss_on_turn_end else start + len(body))
                )
        rendered = "".join(segments)
        ids, offsets = self.tokenizer.encode_with_offsets(rendered)
        return rendered, ids, overlap_mask(offsets, loss_spans)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids)

    def turns(self, rendered: str) -> list[tuple[str, str]]:
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(rendered)
        ]


def overlap_mask(
    token_spans: Sequence[tuple[int, int]], spans: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the sorted `token_spans` that overlap any of `spans`."""
    starts, ends = np.array(token_spans, dtype=np.int64).reshape(-1, 2).T.copy()
    mask = np.zeros(len(starts), dtype=bool)
    for start, end in spans:
        if start < end:
            mask[
                np.searchsorted(ends, start, side="right") : np.searchsorted(
                    starts, end, side="left"
                )
            ] = True
    return mask


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `whole`, `part`, `text`, `input_ids` and `loss_mask`.

    Every row is a turn, including duplicates. Turns are ordered by `turn` (nulls last), then by role and text. A
    null role or text is treated as empty, rows with a null `conv_id` form one conversation, and empty input gives
    an empty result.

    A conversation longer than `part_chars` characters is split at turn boundaries, with `whole` set to false, so
    that no task has to hold it in memory. Concatenating its rows in `part` order gives exactly the unsplit text,
    ids and mask.

    `tokenizer_path` points to a `tokenizers` JSON file or a tiktoken ranks file.
    """
    encode = partial(
        _encode_parts,
        template=template,
        definition=_broadcast_tokenizer(turns, tokenizer_path),
    )
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    parts = (
        _assign_parts(turns, template, part_chars)
        .groupBy("conv_id", "whole", "part")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    formatted = map_columns(encode, _FORMATTED_TYPE, "part", "turns.role", "turns.text")
    return parts.withColumn("formatted", formatted).select(
        "conv_id", "whole", "part", "formatted.*"
    )


def digest_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the output of `format_conversations` and compute checksums and counts to compare with the source.

    Returns, per `conv_id`: `n_turns`; `turns_sha256`, over each turn's role, newline, text, newline; `loss_chars`
    and `loss_sha256`, for the unescaped text under the loss mask; `formatted_chars` and `n_tokens`. The tokenizer
    must decode losslessly. Hashing is sequential, so a single task streams all parts of a split conversation.
    """
    digest = partial(
        _digest_batches,
        template=template,
        definition=_broadcast_tokenizer(formatted, tokenizer_path),
    )
    split_parts = (
        formatted.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_digests, split_digests = (
        map_batches(
            df.select("conv_id", "input_ids", "loss_mask"), digest, _DIGEST_SCHEMA
        )
        for df in (formatted.where("whole"), split_parts)
    )
    return unsplit_digests.unionByName(split_digests)


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    sized_turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    ).withColumns(
        {
            "key": F.struct("conv_id"),
            "chars": F.length("role")
            + F.length("text")
            + len("".join(template.markers)),
        }
    )
    oversized_keys = materialize(
        sized_turns.groupBy("key")
        .agg(F.sum("chars").alias("total"))
        .where(F.col("total") > part_chars)
    )
    unsplit_columns = {"whole": F.lit(True), "part": F.lit(0).cast("long")}
    if oversized_keys.isEmpty():
        return sized_turns.withColumns(unsplit_columns)
    sort_order = [F.asc_nulls_last("turn"), "role", "text"]
    with_offsets = add_prefix_sum(
        sized_turns.join(broadcast_if_small(oversized_keys), "key", "left_semi"),
        ["key"],
        sort_order,
        "chars",
    )
    split_turns = with_offsets.withColumns(
        {"whole": F.lit(False), "part": F.floor(F.col("before") / part_chars)}
    )
    unsplit_turns = sized_turns.join(
        broadcast_if_small(oversized_keys), "key", "left_anti"
    )
    return unsplit_turns.withColumns(unsplit_columns).unionByName(
        split_turns.drop("before")
    )


def _encode_parts(
    parts: pa.Array,
    roles: pa.Array,
    texts: pa.Array,
    template: ChatTemplate,
    definition: Broadcast,
) -> pa.Array:
    codec = ChatCodec(template, definition.value)
    encoded = [
        codec.encode(zip(part_roles.as_py(), part_texts.as_py()), opens=part == 0)
        for part, part_roles, part_texts in zip(parts.to_pylist(), roles, texts)
    ]
    return pa.array(encoded, _FORMATTED_TYPE)


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = ChatCodec(template, definition.value)
    digests = []
    rows = (row for batch in batches for row in zip(*batch.columns))
    for conv_id, parts in groupby(rows, key=lambda row: row[0].as_py()):
        digests.append(
            {"conv_id": conv_id}
            | _digest_conversation(
                codec, ((ids.values, mask.values) for _, ids, mask in parts)
            )
        )
        if len(digests) == 1000:
            yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)
            digests = []
    yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)


def _digest_conversation(
    codec: ChatCodec, parts: Iterable[tuple[pa.Array, pa.Array]]
) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for ids, mask in parts:
        rendered = codec.decode(ids.to_numpy())
        turns, loss_text = codec.turns(rendered), codec.unescape(
            codec.decode(ids.filter(mask).to_numpy())
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, values in zip(counts, (turns, loss_text, rendered, ids)):
            counts[name] += len(values)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
