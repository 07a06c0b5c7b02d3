"""Shingle sets and token-combination prefix filtering (Wang et al., 2016) for the Jaccard similarity join.

Shingles are ordered by ascending document frequency across the corpus. Similar sets can differ in only a bounded
number of shingles, so their prefixes in that order must overlap. A rare shingle in the prefix is a signature on its
own. Frequent shingles would generate many false candidates, so they are partitioned into classes in which only
combinations of two or three form signatures, and the prefix is extended to compensate.

Frequencies are counted without exploding to one row per shingle. Texts are hash-partitioned into blocks, each block
sends one packet of partial counts to each bucket, and each bucket returns the shingles that occur more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.tasks import (
    map_cogroups,
    map_groups,
    lengths_to_offsets,
    slice_texts,
    utf8_values,
)
from onomast.operators.frames import get_shuffle_partitions

_PACKET_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "cells": pa.binary(),
        "values": pa.binary(),
    }
)
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "commonness": pa.float64(),
        "signatures": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)
_EMPTY_HASHES = np.empty(0, np.uint64)


@dataclass(frozen=True)
class JaccardConfig:
    """Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent` percent.

    The other settings only affect performance. `frequent` holds document frequency thresholds, rounded to powers of
    two: shingles are indexed in pairs from the first threshold, in triples from the second, and so on.
    """

    shingle_words: int = 5
    percent: int = 80
    frequent: tuple[int, ...] = (64, 4096)
    block_bytes: int = 8 * 1024 * 1024
    tile_shingles: int = 512 * 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word or more, and the percentage must lie above 0 and up to 100"
            )

    def least_shared(self, size: int) -> int:
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-self.percent * size // 100)

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def summarize_shingle_sets(docs: DataFrame, resemblance: JaccardConfig) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `set_key`, a 128-bit digest of its shingle set (null if empty).

    Rows that may have a match also get `signatures`, `shared` (shingles that may occur in other rows) and
    `commonness` (mean log frequency of the row's shingles), which is highest for texts with many edited copies.
    """
    spark = docs.sparkSession
    text_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    num_blocks = max(
        math.ceil(text_bytes / resemblance.block_bytes),
        4 * spark.sparkContext.defaultParallelism,
    )
    # Shingles are counted by hash prefix (a "cell"): the bucket id followed by 32 more bits.
    dropped_bits = np.uint64(32 - (num_blocks // 2).bit_length())
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias("block")
    texts = docs.select(block, F.col("doc_id").cast("long"), "text").repartition(
        get_shuffle_partitions(docs), "block"
    )

    def count_shingles(texts: pa.Table) -> pa.Table:
        cells = (
            np.concatenate(list(shingle_sets(texts["text"], resemblance.shingle_words)))
            >> dropped_bits
        )
        return _build_packets(
            texts["block"][0].as_py(), *np.unique(cells, return_counts=True)
        )

    def summarize(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _summarize_block(texts, frequencies, dropped_bits, resemblance)

    packets = map_groups(
        texts.groupBy("block"), count_shingles, _PACKET_SCHEMA
    ).repartition(get_shuffle_partitions(docs), "bucket")
    frequencies = map_groups(
        packets.groupBy("bucket"), _aggregate_packet_counts, _PACKET_SCHEMA
    )
    return map_cogroups(
        texts.groupBy("block"), frequencies.groupBy("block"), summarize, _SET_SCHEMA
    )


def shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-empty text with fewer than `shingle_words` words
    produces a single shingle.
    """
    for batch_slice in slice_texts(texts):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts[batch_slice].combine_chunks().fill_null(""))
        )
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)[
            encoded.indices.to_numpy()
        ]
        # Hashes of all unigrams, bigrams, and so on.
        ngram_hashes = [word_hashes]
        for length in range(1, shingle_words):
            ngram_hashes.append(
                _splitmix64(ngram_hashes[-1][:-1]) + word_hashes[length:]
            )
        word_counts = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(tokens),
        )
        for start, end in pairwise(lengths_to_offsets(word_counts).tolist()):
            extra_words = min(shingle_words, end - start) - 1
            hashes = (
                np.sort(ngram_hashes[extra_words][start : end - extra_words])
                if end > start
                else _EMPTY_HASHES
            )
            yield hashes[_run_start_mask(hashes)]


def compute_signatures(
    shingles: np.ndarray, levels: np.ndarray, resemblance: JaccardConfig
) -> np.ndarray:
    """Return signature hashes such that every matching set shares at least one of them.

    `levels` holds floor(log2(count)) for each of the sorted `shingles`. The number of classes grows with set size to
    limit the number of combinations for large sets. Sizes are therefore grouped into power-of-two bands. A pair is
    found in the band of its smaller set, so each set also emits signatures for the bands of smaller possible matches.
    """
    size = len(shingles)
    min_overlap = resemblance.least_shared(len(shingles))
    # Shingles unique to this set sort first. They count toward the prefix but need no signature.
    prefix_len = np.count_nonzero(levels) - min_overlap + 1
    if prefix_len < 1 or not size:
        return _EMPTY_HASHES
    order = np.argsort(levels, kind="stable")[size - np.count_nonzero(levels) :]
    arities = 1 + np.searchsorted(
        np.round(np.log2(resemblance.frequent)), levels[order], side="right"
    )
    bands = range(min_overlap.bit_length() - 1, size.bit_length())
    return np.concatenate(
        [
            _band_signatures(shingles[order], arities, prefix_len, band, resemblance)
            for band in bands
        ]
    )


def _band_signatures(
    shingles: np.ndarray,
    arities: np.ndarray,
    prefix_len: int,
    band: int,
    resemblance: JaccardConfig,
) -> np.ndarray:
    """Hash the shingle combinations in the extended prefix for one size band.

    The extended prefix is the shortest one in which another set must lack `prefix_len` shingles to share no
    combination. A set can share k - 1 shingles of a class of arity k without sharing a combination, so those do not
    count. The number of classes is capped so that every set in the band can extend its prefix far enough, and the
    smallest sets use single shingles only.
    """
    min_overlap = resemblance.least_shared(1 << band)
    max_arity = len(resemblance.frequent) + 1
    classes_per_arity = min(
        ((1 << band) - min_overlap) // 2 + 1,
        (min_overlap - 1) // max(math.comb(max_arity, 2), 1),
    )
    if not classes_per_arity:
        return _splitmix64(shingles[:prefix_len]) + np.uint64(band)
    classes = arities * classes_per_arity + (
        shingles % np.uint64(classes_per_arity)
    ).astype(np.int64)
    by_class = np.argsort(classes, kind="stable")
    rank_in_class = np.arange(len(classes)) - np.searchsorted(
        classes[by_class], classes[by_class]
    )
    last_idx = np.sort(by_class[rank_in_class >= arities[by_class] - 1])[prefix_len - 1]
    prefix = by_class[by_class <= last_idx]
    shingles = shingles[prefix]
    arities = arities[prefix]
    class_ends = np.searchsorted(*[classes[prefix]] * 2, "right")

    # Extend each incomplete combination with every later member of its class.
    signatures = []
    hashes = _splitmix64(shingles) + np.uint64(band)
    members = np.arange(len(prefix))
    for length in range(1, arities[-1] + 1):
        is_complete = arities[members] == length
        signatures.append(hashes[is_complete])
        fanout = np.where(is_complete, 0, class_ends[members] - members - 1)
        members = np.arange(fanout.sum()) + (
            members + 1 - lengths_to_offsets(fanout)[:-1]
        ).repeat(fanout)
        hashes = _splitmix64(hashes).repeat(fanout) + shingles[members]
    return np.concatenate(signatures)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), dtype=bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _build_packets(block: int, cells: np.ndarray, counts: np.ndarray) -> pa.Table:
    buckets = (cells >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(_run_start_mask(buckets))
    packed = [
        _pack(values.astype(np.uint32), np.append(starts, len(cells)))
        for values in (cells, counts)
    ]
    return pa.table(
        [np.full(len(starts), block), buckets[starts], *packed], schema=_PACKET_SCHEMA
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(utf8_values(packed)), dtype)


def _packet_lengths(packets: pa.Table) -> np.ndarray:
    return pc.binary_length(packets["cells"]).to_numpy() // 4


def _aggregate_packet_counts(packets: pa.Table) -> pa.Table:
    """Filter a bucket's packets to cells with a total count of at least two, replacing counts with log2 levels."""
    cells = _unpack(packets["cells"], np.uint32)
    _, inverse = np.unique(cells, return_inverse=True)
    levels = np.log2(
        np.bincount(inverse, _unpack(packets["values"], np.uint32))
    ).astype(np.uint8)[inverse]
    repeated = np.flatnonzero(levels)
    offsets = np.searchsorted(repeated, lengths_to_offsets(_packet_lengths(packets)))
    columns = [
        packets["block"],
        packets["bucket"],
        _pack(cells[repeated], offsets),
        _pack(levels[repeated], offsets),
    ]
    return pa.table(columns, schema=_PACKET_SCHEMA).filter(np.diff(offsets) > 0)


def _summarize_block(
    texts: pa.Table,
    frequencies: pa.Table,
    dropped_bits: np.uint64,
    resemblance: JaccardConfig,
) -> pa.Table:
    frequencies = frequencies.sort_by("bucket")
    buckets = (
        frequencies["bucket"]
        .to_numpy()
        .astype(np.uint64)
        .repeat(_packet_lengths(frequencies))
    )
    # Append a sentinel so that searchsorted always returns a valid index.
    lookup_cells = np.append(
        buckets << np.uint64(32) | _unpack(frequencies["cells"], np.uint32),
        ~np.uint64(0),
    )
    lookup_levels = np.append(_unpack(frequencies["values"], np.uint8), np.uint8(0))
    rows = []
    for shingles in shingle_sets(texts["text"], resemblance.shingle_words):
        cells = shingles >> dropped_bits
        positions = lookup_cells.searchsorted(cells)
        levels = lookup_levels[positions] * (lookup_cells[positions] == cells)
        signatures = compute_signatures(shingles, levels, resemblance).view(np.int64)
        index_fields = (
            (levels.mean(), signatures, shingles[levels > 0].view(np.int64))
            if signatures.size
            else (None,) * 3
        )
        rows.append(
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles) if shingles.size else None,
                *index_fields,
            )
        )
    return pa.table([texts["doc_id"], *map(list, zip(*rows))], schema=_SET_SCHEMA)
