"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

For each tokenizer, the cumulative byte end offsets of its tokens are mapped to token indexes. The offsets common
to both split the two id sequences into groups. Within a group, each pair of tokens with overlapping bytes is a link.

When both tokenizers are guaranteed to start a token at the space after a word, texts are aligned word by word
and each worker caches its word alignments.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from onomast.llm.tasks import map_batches, lengths_to_offsets, slice_texts
from onomast.llm.tokenizing import new_tokenizer
from onomast.session import materialize

# Maximum number of id pairs to broadcast. Only the most frequent pairs qualify.
COMMON_PAIRS = 500_000

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_SLICE_BYTES = 256 * 1024
_WORD_SEPARATOR = re.compile(r" (?<=\S )(?!\Z)")
_SENTENCEPIECE_SPACE = "▁"
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTE_MAP = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

_LINK_TYPE = pa.struct({"a": pa.int32(), "b": pa.int32(), "times": pa.int32()})
_ALIGNMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "n_a", "n_b", "n_groups", "n_links"), pa.int64()),
        "groups": pa.string(),
        "links": pa.list_(_LINK_TYPE),
    }
)


class Alignment(NamedTuple):
    """Token alignment of a byte string. `groups` has the form `a1,a2|b1;a3|b2,b3`; `links` packs int32 id pairs."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: bytes = b""


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Align each row and return `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `n_links`, `groups` and `links`.

    Tokenizer A is a byte-level `tokenizers` definition whose input is prefixed with a space; B is a SentencePiece
    model that adds that space itself. Special tokens are treated as plain text. `groups` serializes all ids in
    order (see `parse_group_ids`), and `links` holds each linked id pair `a`, `b` with its frequency `times`.

    A text has no tokens if it is null, empty or does not round-trip exactly through both tokenizers. Long texts
    are not truncated, rows are processed independently regardless of id, and empty input gives an empty result.
    """
    tokenizer_files = (
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.try_validate_utf8("text").alias("text")
    )
    return map_batches(
        texts,
        partial(
            _align_batches,
            files=docs.sparkSession.sparkContext.broadcast(tokenizer_files),
        ),
        _ALIGNMENT_SCHEMA,
    )


def parse_group_ids(groups: Column | str) -> Column:
    """Parse the `groups` column of `align_tokens` into an array of structs with the id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a"), b_ids.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` containing each id pair `a`, `b`. `is_best` flags the top pair per `a`, including ties.

    Each window partition holds the pairs of a single `a`, so its size is bounded by B's vocabulary size.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("documents"))
    )
    return counts.withColumn(
        "is_best", F.expr("documents = max(documents) OVER (PARTITION BY a)")
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Add `n_best`, the number of links that `count_links` flags as best, and `count_sum`, their total document count.

    `count_sum` covers all of a row's links, not just the best ones. Every row counts as a document, and rows
    without links get zeros. Pairs with more than 1 / `COMMON_PAIRS` of the total count are broadcast; only the
    rest are shuffled, which avoids hot keys.
    """
    other_columns = F.struct(
        *(aligned[name] for name in aligned.columns if name != "links")
    ).alias("rest")
    with_row_ids = materialize(
        aligned.select(
            F.monotonically_increasing_id().alias("row"), other_columns, "links"
        )
    )
    counts = materialize(count_links(with_row_ids))
    is_common = (
        F.col("documents")
        > (counts.agg(F.sum("documents")).first()[0] or 0) // COMMON_PAIRS
    )
    common_counts = F.broadcast(counts.where(is_common))
    join_keys = ["a", "b"]
    links = with_row_ids.select("row", F.inline("links"))
    rare_links = links.join(common_counts, join_keys, "left_anti").join(
        counts.where(~is_common), join_keys
    )
    scores = (
        links.join(common_counts, join_keys)
        .unionByName(rare_links)
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
    )
    scored = with_row_ids.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])
    return scored.select("rest.*", "links", "n_best", "count_sum")


def align(
    a_ids: Sequence[int],
    a_ends: Sequence[int],
    b_ids: Sequence[int],
    b_ends: Sequence[int],
) -> Alignment:
    """Group and link two id sequences that encode the same bytes, given the end byte offset of each token."""
    a_index = dict(zip(a_ends, count(1)))
    b_index = dict(zip(b_ends, count(1)))
    groups, links, a_pos, b_pos = [], [], 0, 0
    for end in sorted(a_index.keys() & b_index.keys()):
        a_stop, b_stop = a_index[end], b_index[end]
        groups.append(
            f"{_format_ids(a_ids[a_pos:a_stop])}|{_format_ids(b_ids[b_pos:b_stop])}"
        )
        # Only the last pair in a group shares an end offset, so advance the side whose token ends first.
        while a_pos < a_stop:
            links += a_ids[a_pos], b_ids[b_pos]
            a_pos, b_pos = a_pos + (a_ends[a_pos] <= b_ends[b_pos]), b_pos + (
                b_ends[b_pos] <= a_ends[a_pos]
            )
    return Alignment(
        a_pos, b_pos, len(groups), ";".join(groups), array("i", links).tobytes()
    )


class Aligner:
    """Per-worker aligner that holds both tokenizers, their token-to-bytes tables and a word alignment cache."""

    def __init__(self, byte_level_json: str, sentencepiece_proto: bytes):
        self._a = new_tokenizer(byte_level_json)
        self._b = SentencePieceProcessor(model_proto=sentencepiece_proto)
        self._a.encode_special_tokens = True
        vocab = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        self._a_bytes = [
            token.translate(_UNPRINTABLE_BYTE_MAP).encode("latin-1", "replace")
            for token in vocab
        ]
        self._b_bytes = list(map(self._piece_bytes, range(len(self._b))))
        self.by_word = _splits_before_spaces(json.loads(byte_level_json)) and not any(
            b" " in piece.lstrip(b" ") for piece in self._b_bytes
        )
        self._known: dict[str, tuple] = {}

    def align_texts(self, texts: Sequence[str | None]) -> list[Alignment]:
        """Return the alignment of each text. A full cache evicts its newest words, which tend to be the rare ones."""
        cache = self._known
        words_per_text = [
            [] if not text else _WORD_SEPARATOR.split(text) if self.by_word else [text]
            for text in texts
        ]
        uncached_words = sorted(
            set(chain.from_iterable(words_per_text)).difference(cache), key=len
        )
        # Cache plain tuples, which the garbage collector can untrack instead of scanning repeatedly.
        cache.update(zip(uncached_words, map(tuple, self._align_words(uncached_words))))
        alignments = [
            _concat_alignments(list(map(cache.__getitem__, words)))
            for words in words_per_text
        ]
        while (
            len(cache) > _MAX_CACHED_WORDS
            or len(next(reversed(cache), "")) > _MAX_CACHED_WORD_LENGTH
        ):
            cache.popitem()
        return alignments

    def _align_words(self, words: list[str]) -> Iterator[Alignment]:
        prefixed_words = [" " + word for word in words]
        a_encodings = self._a.encode_batch_fast(
            prefixed_words, add_special_tokens=False
        )
        b_encodings = self._b.encode(words, num_threads=1)
        for word, a_ids, b_ids in zip(
            prefixed_words, (encoding.ids for encoding in a_encodings), b_encodings
        ):
            a_bytes = [self._a_bytes[token_id] for token_id in a_ids]
            b_bytes = [self._b_bytes[token_id] for token_id in b_ids]
            if b"".join(a_bytes) == word.encode() == b"".join(b_bytes):
                yield align(
                    a_ids,
                    [*accumulate(map(len, a_bytes))],
                    b_ids,
                    [*accumulate(map(len, b_bytes))],
                )
            else:
                yield Alignment()

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer is guaranteed to encode segments split by `_WORD_SEPARATOR` independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


def _format_ids(ids: Sequence[int]) -> str:
    return str(ids[0]) if len(ids) == 1 else ",".join(map(str, ids))


def _concat_alignments(word_alignments: list[tuple]) -> Alignment:
    n_a, n_b, n_groups, groups, links = zip(*word_alignments or [Alignment()])
    if 0 in n_groups:
        return Alignment()
    return Alignment(
        sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)
    )


_get_cached_aligner = lru_cache(maxsize=1)(Aligner)


def _align_batches(
    batches: Iterator[pa.RecordBatch], files: Broadcast
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], _SLICE_BYTES)
    ):
        n_a, n_b, n_groups, groups, packed_links = zip(
            *_get_cached_aligner(*files.value).align_texts(docs["text"].to_pylist())
        )
        links_per_doc = [np.frombuffer(links, np.int64) for links in packed_links]
        unique_pairs, pair_counts = zip(
            *(np.unique(links, return_counts=True) for links in links_per_doc)
        )
        a_ids, b_ids = np.concatenate(unique_pairs).view(np.int32).reshape(-1, 2).T
        link_structs = pa.StructArray.from_arrays(
            [a_ids, b_ids, np.concatenate(pair_counts).astype(np.int32)],
            fields=list(_LINK_TYPE),
        )
        links = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, unique_pairs))).astype(np.int32),
            link_structs,
        )
        n_links = list(map(len, links_per_doc))
        yield pa.record_batch(
            [docs["doc_id"], n_a, n_b, n_groups, n_links, groups, links],
            schema=_ALIGNMENT_SCHEMA,
        )
