"""Mix sources to target weights, producing shards that each approximate a slice of a global shuffle.

Each source's documents are randomly ordered and repeated for as many epochs as its target requires. The resulting
word sequence is split into blocks, and each source gets an exact block quota. A binary tree over the shards splits
the quotas at every node with a multivariate hypergeometric draw, matching the distribution of a true block shuffle.
Each shard therefore gets a disjoint range of every source's permuted blocks and shuffles their documents locally.

Each node's draw is seeded by its position in the tree, so shards traverse from the root without coordination.
One row per source is collected to the driver to convert weights into quotas.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.llm.frames import WORD_PATTERN, window_prefix_sum, identity, empty_if_null
from onomast.llm.tasks import map_batches, lengths_to_offsets
from onomast.operators.frames import get_shuffle_partitions
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize

SourceWeights = (
    Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
)

SHARD_WORDS = 16_000_000
MIN_SHARDS = 16
# Largest population size supported by NumPy's hypergeometric sampler.
MOST_BLOCKS = 999_999_999
_BLOCKS = pa.schema(
    {"source_number": pa.int64(), "block": pa.int64(), "shard": pa.int32()}
)
_SOURCES = pa.schema(
    {
        "source": pa.struct({"name": pa.string()}),
        "source_number": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "slices": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps sources to weights (0 if missing), or is a function of the sorted source names (nulls last).
    The total budget is `scale` times the corpus word count. No source is used for more than `max_epochs` epochs; any
    shortfall is redistributed by weight. `shards` defaults to one per 16 million words, with a minimum of 16.

    Words are assigned to shards in blocks of `block_words`, which affects where a document goes but not how often it
    is sampled. A mix of over `MOST_BLOCKS` blocks (two trillion words by default) is rejected and needs larger blocks.
    """

    weights: SourceWeights
    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shards: int | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, its source's `source_size` and `target`, `taken` and `shards`.

    `shards` lists the shard of each sampled copy, and `taken` is their total word count. Documents are never split,
    so a source can miss its target by up to half a document. Null and empty texts have no words and are never sampled.
    A null source is treated like any other. Duplicate rows and rows with a null id each count as a document. The plan
    is independent of input order and partitioning, and empty input returns an empty plan.
    """
    copies, _ = _assign_copies_to_shards(docs, config)
    doc_cols = ["doc_id", "size", "source_size", "target"]
    plan = copies.groupBy("source_number", "slice", "ordinal", *doc_cols).agg(
        (F.count("shard") * F.col("size")).alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return plan.select(*doc_cols, "taken", "shards")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the rows of `docs` according to `plan_mix`. Each output partition is one shard, in shuffled order."""
    copies, shards = _assign_copies_to_shards(docs, config)
    sort_key = F.xxhash64("source_number", "middle", F.lit(config.seed)).alias("turn")
    sampled = copies.where(F.col("shard").isNotNull()).select(
        "identity", "shard", sort_key
    )
    rows = docs.select(
        _row_identity(docs).alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return (
        rows.join(sampled, "identity")
        .repartitionById(shards, "shard")
        .sortWithinPartitions("turn")
        .select("row.*")
    )


def allocate_by_weight(
    budget: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate `budget` in proportion to `weights`, capping each share at its limit and redistributing the excess."""
    exact_weights = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("A source's weight cannot be negative")
    shares = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: limits[i] / exact_weights[i],
    ):
        shares[i] = min(
            Fraction(limits[i]), budget * exact_weights[i] / remaining_weight
        )
        budget = budget - shares[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return shares


def shard_ranges(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the permuted blocks assigned to `shard`, per source.

    Total block counts differ by at most one between shards.
    """
    total, low, high = int(quotas.sum()), 0, shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        mid = (low + high) // 2
        left_total = total * mid // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_total)
        if shard < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    Uses a Feistel network over a power-of-four domain, with cycle walking until the result is in range.
    """
    values = indices.copy()
    half_widths = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    active = np.arange(len(values))
    while active.size:
        half_width = half_widths[active]
        mask = (1 << half_width) - 1
        left = values[active] >> half_width
        right = values[active] & mask
        for round_idx in range(4):
            mixed = (right + (keys[active] * 4 + round_idx << 32)).view(
                np.uint64
            ) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> 32) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> 32).view(np.int64) & mask)
        values[active] = left << half_width | right
        active = active[values[active] >= sizes[active]]
    return values


def _assign_copies_to_shards(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return one row per document and epoch with its `shard` (null if not sampled), and the number of shards."""
    spark = docs.sparkSession
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _row_identity(docs).alias("identity"),
            F.struct(F.col("source").cast("string").alias("name")).alias("source"),
            F.regexp_count(empty_if_null("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, config)
    targets = sources["target"].to_numpy()
    shards = config.shards or max(MIN_SHARDS, math.ceil(targets.sum() / SHARD_WORDS))
    quotas = np.ceil(targets / config.block_words).astype(np.int64)
    if quotas.sum() > MOST_BLOCKS:
        min_block_words = math.ceil(targets.sum() / (MOST_BLOCKS - len(quotas)))
        raise ValueError(
            f"This mix has too many blocks; set block_words to {min_block_words} or more"
        )
    assign = partial(
        _assign_blocks_to_shards, quotas=quotas, shards=shards, seed=config.seed
    )
    blocks = map_batches(
        spark.range(shards, numPartitions=min(shards, get_shuffle_partitions(docs))),
        assign,
        _BLOCKS,
    )

    shuffled = _shuffle_within_sources(
        skew_safe_lookup(
            doc_sizes, spark.createDataFrame(sources), "source", spread_by="identity"
        ),
        config.seed,
    )
    num_epochs = F.greatest(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("before")
        + F.shiftright("size", 1)
    )
    copies = shuffled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
    ).withColumn("middle", midpoint)
    # A copy belongs to the block containing its midpoint. Unsampled copies get negative ids, salted to avoid skew.
    in_quota = (F.col("size") > 0) & (F.col("middle") < F.col("target"))
    block = F.when(in_quota, F.floor(F.col("middle") / config.block_words)).otherwise(
        -1 - F.col("slice")
    )
    return (
        copies.withColumn("block", block).join(
            blocks.hint("merge"), ["source_number", "block"], "left"
        ),
        shards,
    )


def _row_identity(docs: DataFrame) -> Column:
    return identity(
        docs,
        [
            docs["text"],
            F.to_json(F.struct("*").withField("text", F.isnull(docs["text"]))),
        ],
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = (
        doc_sizes.groupBy("source.name")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .collect()
    )
    totals.sort(key=lambda source: (source.name is None, source.name))
    names = [source.name for source in totals]
    sizes = [source.size for source in totals]
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    limits = [config.max_epochs * size for size in sizes]
    targets = [
        float(share)
        for share in allocate_by_weight(
            Fraction(config.scale) * sum(sizes), weights, limits
        )
    ]
    slice_counts = [math.isqrt(source.rows) for source in totals]
    return pa.table(
        [[(name,) for name in names], range(len(names)), sizes, targets, slice_counts],
        schema=_SOURCES,
    )


def _shuffle_within_sources(rows: DataFrame, seed: int) -> DataFrame:
    """Randomly order the rows within each source and add each row's word offset as `before`.

    A source with n rows is split into sqrt(n) slices, so each window partition holds at most about sqrt(n) rows.
    """
    sliced = rows.withColumn("draw", F.xxhash64("identity", F.lit(seed))).withColumn(
        "slice", F.pmod("draw", "slices")
    )
    group_cols = ["source_number", "slice"]
    order_cols = ["draw", "identity"]
    totals = sliced.groupBy(*group_cols).agg(F.sum("size").alias("size"))
    slice_offsets = totals.select(
        *group_cols,
        window_prefix_sum("size", ["source_number"], ["slice"]).alias("before"),
    )
    word_offset = F.col("before") + window_prefix_sum("size", group_cols, order_cols)
    joined = sliced.join(slice_offsets, group_cols).withColumn("one", F.lit(1))
    return joined.withColumns(
        {
            "before": word_offset,
            "ordinal": window_prefix_sum("one", group_cols, order_cols),
        }
    )


def _assign_blocks_to_shards(
    batches: Iterator[pa.RecordBatch], quotas: np.ndarray, shards: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = shard_ranges(quotas, shards, shard, seed)
            source_ids = np.arange(len(quotas)).repeat(counts)
            ranks = (
                np.arange(len(source_ids))
                + (starts - lengths_to_offsets(counts)[:-1])[source_ids]
            )
            blocks = permute(ranks, quotas[source_ids], source_ids + seed * len(quotas))
            yield pa.record_batch(
                [source_ids, blocks, np.full(len(source_ids), shard, dtype=np.int32)],
                schema=_BLOCKS,
            )
