"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparison.

Distinct fingerprints are grouped into tiles by popcount (the number of set bits). Pairs of tiles are compared
exhaustively with XOR and popcount. Tiles whose popcounts differ by more than the Hamming radius are skipped,
because no pair of their fingerprints can match.

To avoid quadratic cost on a large corpus, fingerprints are first blocked into overlapping regions of a few dozen
tiles, such that every matching pair shares a region. Neither step introduces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.components import connected_components
from onomast.llm.frames import identity, without
from onomast.llm.tasks import map_batches, map_columns, utf8_values
from onomast.operators.frames import broadcast_if_small, get_shuffle_partitions
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize, materialize_result

HASH_SEED = 42
# Small enough for the XOR results of one step to fit in the CPU cache.
_PAIRS_PER_STEP = 1 << 16
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: `shingle_words` is the shingle size in words, `radius` the maximum Hamming distance to match.

    `tile_rows` and `region_rows` only tune performance and do not affect the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 4096
    region_rows: int = 65_536


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `identity`, the 64-bit `fingerprint`, `component_id` and `is_first` for each row.

    `component_id` is the smallest id in the row's connected component, and `is_first` flags that document. Ties on
    id are broken by text hash, and null ids sort last. Null, empty and blank texts have fingerprint 0 and are
    matched like any other; long texts are not truncated. Duplicate rows get the same result, and empty input gives
    an empty result.
    """
    fingerprint_col = map_columns(
        partial(_compute_fingerprints, shingle_words=config.shingle_words),
        pa.int64(),
        docs["text"],
    )
    fingerprints = materialize(
        docs.select(
            "doc_id",
            identity(docs).alias("identity"),
            fingerprint_col.alias("fingerprint"),
        )
    )
    doc_key = F.struct("identity", "doc_id")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("first"), F.count("*").alias("rows")
        )
    )
    components = materialize_result(
        docs.sparkSession,
        lambda: connected_components(find_spanning_links(distinct, config)),
    )
    roots = components.withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame, spread_by: str) -> DataFrame:
        return skew_safe_lookup(df, roots, "fingerprint", spread_by).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    groups = (
        with_root(distinct, "first")
        .groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("n"))
    )
    canonical_docs = materialize(groups.where(F.col("n") > 1).drop("n"))
    canonical = F.coalesce("first", doc_key)
    return skew_safe_lookup(
        with_root(fingerprints, "identity"),
        canonical_docs,
        "root",
        spread_by="identity",
    ).select(
        *fingerprints.columns,
        canonical.doc_id.alias("component_id"),
        (canonical.identity == F.col("identity")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one copy of the first document in each group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, config)
    duplicates = materialize(
        groups.groupBy("identity", "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    unique_docs = without(docs, duplicates)
    repeated_keys = broadcast_if_small(duplicates.where("is_first"))
    if repeated_keys.isEmpty():
        return unique_docs
    copies = docs.select(
        identity(docs).alias("identity"), F.struct("*").alias("row")
    ).join(repeated_keys, "identity", "semi")
    deduplicated = copies.groupBy("identity").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Fewer than `shingle_words` words form a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), dtype=np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def find_spanning_links(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints with the same connected components as all matching pairs.

    Each tile pair emits a spanning forest instead of every match, so the edge count is linear in a group's size.
    """
    tiles = _build_tiles(fingerprints, config)
    tile_key = ["region", "ones", "part"]
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + config.radius))
    probes = tiles.select(
        "region",
        candidate_popcount.alias("ones"),
        F.struct("ones", "part").alias("own"),
        F.col("tile").alias("other"),
    )
    candidates = probes.join(tiles.select(*tile_key), ["region", "ones"]).where(
        F.col("own") <= F.struct("ones", "part")
    )
    tile_pairs = candidates.repartition(
        get_shuffle_partitions(fingerprints), *tile_key
    ).join(tiles, tile_key)
    return map_batches(
        tile_pairs.select("tile", "other"),
        partial(_compare_tiles, radius=config.radius),
        _LINK_SCHEMA,
    )


def region_masks(n_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Choose blocking bit masks that yield about `region_rows` fingerprints per masked value.

    Any matching pair agrees on at least one mask: by the pigeonhole principle, at least k of `radius + k` disjoint
    bit fields are equal. The option with the fewest comparisons is chosen, which for small inputs is a single
    zero mask.
    """
    target_bits = max(n_fingerprints // config.region_rows, 1).bit_length() - 1
    options = [(1.0, [0])]
    for n_matching in (1, 2, 3):
        n_fields = config.radius + n_matching
        width = min(math.ceil(target_bits / n_matching), 63 // n_fields)
        field_masks = [((1 << width) - 1) << (width * i) for i in range(n_fields)]
        masks = [sum(subset) for subset in combinations(field_masks, n_matching)]
        options.append((len(masks) / 2 ** min(target_bits, width * n_matching), masks))
    return min(options, key=lambda option: option[0])[1]


def _build_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Group fingerprints by `region` and popcount, hash-partitioning large groups into tiles of about `tile_rows`."""
    value = F.col("fingerprint")
    regions = [
        F.struct(F.lit(mask_index).alias("mask"), value.bitwiseAND(mask).alias("bits"))
        for mask_index, mask in enumerate(region_masks(fingerprints.count(), config))
    ]
    bucketed = fingerprints.select(
        value,
        F.explode(F.array(*regions)).alias("region"),
        F.bit_count(value).alias("ones"),
    )
    part_counts = bucketed.groupBy("region", "ones").agg(
        F.ceil(F.count("*") / config.tile_rows).alias("parts")
    )
    cell = F.struct("region", "ones").alias("cell")
    oversized_cells = materialize(
        part_counts.where(F.col("parts") > 1).select(cell, "parts")
    )
    part = F.pmod(F.xxhash64(value), F.coalesce("parts", F.lit(1))).alias("part")
    with_part_counts = skew_safe_lookup(
        bucketed.select(value, cell), oversized_cells, "cell", spread_by="fingerprint"
    )
    return materialize(
        with_part_counts.groupBy("cell.region", "cell.ones", part).agg(
            F.collect_list(value).alias("tile")
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in utf8_values(texts)], pa.int64()
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["tile"], batch["other"]):
            values = np.concatenate(
                [left_tile.values.to_numpy(), right_tile.values.to_numpy()]
            )
            left, right = np.split(values.view(np.uint64), [len(left_tile)])
            roots = np.arange(len(values))
            step = max(_PAIRS_PER_STEP // len(right), 1)
            for offset in range(0, len(left), step):
                is_match = (
                    np.bitwise_count(left[offset : offset + step, None] ^ right)
                    <= radius
                )
                if is_match.any():
                    left_idx, right_idx = np.divmod(
                        np.flatnonzero(is_match), len(right)
                    )
                    _union_sets(roots, offset + left_idx, len(left) + right_idx)
            has_edge = values != values[roots]
            if has_edge.any():
                yield pa.record_batch(
                    [values[has_edge], values[roots][has_edge]], schema=_LINK_SCHEMA
                )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (`left`, `right`) pair in place, compressing paths so every element points to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
