"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds word-level suffix arrays over its training documents, one shard of a few megabytes at a time,
and binary-searches each array for every suffix of every benchmark item. This yields the longest exact matches
and their positions. The corpus is never shuffled, and the benchmark is neither collected nor broadcast: tasks
stream it in blocks from shared storage and cache it across shards if it is small. The shard size scales with the
benchmark size, up to 16 MB, so that searching a shard costs about as much as indexing it.

A word is a run of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.folders import open_location
from onomast.llm.frames import empty_if_null
from onomast.llm.suffix_array import SuffixArray
from onomast.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    map_columns,
    lengths_to_offsets,
    slice_texts,
    utf8_values,
)
from onomast.session import materialize

# Translation table that lowercases ASCII letters and replaces non-word bytes with spaces.
_FOLD = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
).lower()
_ITEMS_PER_READ = 1024
# Largest benchmark that a task caches in memory. The cached form is about five times this size.
_KEPT_BYTES = 16 * 1024 * 1024
_LARGEST_SHARD_BYTES = 16 * 1024 * 1024

_SPAN = pa.struct({"start": pa.int64(), "words": pa.int64()})
_COUNTS = pa.struct({"n_words": pa.int64(), "n_hit": pa.int64()})
_FINDINGS = pa.struct(
    [
        *_COUNTS,
        ("spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
        ("longest_match", pa.int64()),
        ("longest_start", pa.int64()),
    ]
)
_LONGEST = pa.schema(
    {
        "item_id": pa.string(),
        "item_start": pa.int64(),
        "words": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination threshold: benchmark windows must cover at least `percent` percent of a document's words.

    A window is an n-gram of `window` words; a shorter, non-empty item counts as a single window. `shard_bytes`
    defaults to a value derived from the benchmark size and does not affect the result.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int | None = None

    def exceeded(self, counts: Column) -> Column:
        return (counts["n_hit"] > 0) & (
            100 * counts["n_hit"] >= self.percent * counts["n_words"]
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words in a matching window), match details and `contaminated` per row.

    `spans` lists the runs of matched words, each with a zero-based `start` and a length in `words`. `item_ids` holds
    the sorted string ids of the items with a matching window. `longest_match` is the length of the longest word
    sequence shared with any item, even if shorter than a window, and `longest_start` is its first position, if any.

    `benchmark` must have `item_id` and `text`. A null id is treated as the empty string, and rows with the same id
    form one item. Null and empty texts have no words, and long texts are not truncated. Rows are evaluated
    independently, including duplicates and rows with null ids. An empty benchmark flags nothing, and empty `docs`
    gives an empty result.
    """
    search_fn = partial(
        _search_texts,
        items=_BenchmarkStore(benchmark, config.shard_bytes),
        window=config.window,
    )
    matches_df = docs.select(
        "doc_id", map_columns(search_fn, _FINDINGS, docs["text"]).alias("found")
    )
    return matches_df.select(
        "doc_id", "found.*", config.exceeded(F.col("found")).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, computing only word counts and no match details."""
    count_fn = partial(
        _count_hits,
        items=_BenchmarkStore(benchmark, config.shard_bytes),
        window=config.window,
    )
    return docs.where(~config.exceeded(map_columns(count_fn, _COUNTS, docs["text"])))


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Return the longest exact match in the corpus for each item suffix (`item_id`, `item_start`).

    Each row has the match length in `words` (at least `min_words`) and one occurrence: a nullable `doc_id` and
    `start`. Ties are broken arbitrarily, and benchmark rows that share an item id are aggregated together.
    Null and empty texts match nothing, duplicate rows have no effect, and empty input gives an empty result.
    """
    search_fn = partial(
        _find_longest_in_batches,
        items=_BenchmarkStore(benchmark, shard_bytes),
        min_words=max(min_words, 1),
    )
    shard_matches_df = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), search_fn, _LONGEST
    )
    longest_df = shard_matches_df.groupBy("item_id", "item_start").agg(
        F.max(F.struct("words", "doc_id", "start")).alias("best")
    )
    return longest_df.select("item_id", "item_start", "best.*")


class _TokenizedTexts:
    """Dictionary-encoded words of several texts in one flat sequence, with a terminator slot after each text."""

    def __init__(self, texts: pa.Array):
        normalized = pa.array(
            [text.translate(_FOLD) for text in utf8_values(texts)], pa.large_binary()
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.text_of_word = tokens.value_parent_indices().filter(is_word).to_numpy()
        self.counts = np.bincount(self.text_of_word, minlength=len(texts))
        self.starts = lengths_to_offsets(self.counts + 1)
        self.places = np.arange(len(self.codes)) + self.text_of_word

    def symbols(self, codes: np.ndarray, terminators: np.ndarray | int) -> np.ndarray:
        sequence = np.empty(self.starts[-1], dtype=np.int32)
        sequence[self.places], sequence[self.starts[1:] - 1] = codes, terminators
        return sequence

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]


class _IndexedShard:
    """Training texts and their suffix array. Terminators are unique, so a match cannot cross a text boundary."""

    def __init__(self, texts: pa.Array):
        self.words = _TokenizedTexts(texts)
        terminators = len(self.words.vocabulary) + np.arange(len(texts))
        self.index = SuffixArray(self.words.symbols(self.words.codes, terminators))


class _SuffixSearch:
    """Suffix array lookup for a block of items, limited to suffixes whose first word occurs in the shard.

    `inserted` holds the insertion points of those suffixes among the shard's sorted suffixes.
    """

    def __init__(
        self, shard: _IndexedShard, item_ids: pa.Array, items: _TokenizedTexts
    ):
        self.shard = shard
        self.item_ids = item_ids
        self.items = items
        shard_codes = (
            pc.index_in(items.vocabulary, shard.words.vocabulary)
            .fill_null(-1)
            .to_numpy()[items.codes]
        )
        self.owners = items.text_of_word[shard_codes >= 0]
        self.starts = items.places[shard_codes >= 0]
        self.query, self.lengths = (
            items.symbols(shard_codes, -1),
            items.starts[self.owners + 1] - 1 - self.starts,
        )
        self.inserted = shard.index.insert(self.query, self.starts, self.lengths)

    def agreement(self) -> np.ndarray:
        """Return the length in words of the longest match with any item, starting at each shard position."""
        return self.shard.index.agreement(
            self.query, self.starts, self.lengths, self.inserted
        )


class _WindowMatches:
    """Benchmark windows found in a shard, stored as suffix array ranges. Identical windows have the same range."""

    def __init__(self, search: _SuffixSearch, window: int):
        widths = np.minimum(search.items.counts, window)[search.owners]
        is_match = search.inserted.longest >= widths
        self.search = search
        self.owners = search.owners[is_match]
        self.widths = widths[is_match]
        self.lows, self.highs = search.shard.index.ranges(
            search.query, search.starts[is_match], self.widths
        )

    def hit(self) -> np.ndarray:
        """Return a mask of the shard positions covered by a window. The cost is independent of window frequency."""
        order = self.search.shard.index.order
        positions = np.arange(len(order))
        ends = np.zeros(len(order), dtype=np.int64)
        for width in np.unique(self.widths):
            highs = np.zeros(len(order), dtype=np.int64)
            highs[self.lows[self.widths == width]] = self.highs[self.widths == width]
            match_starts = order[np.maximum.accumulate(highs) > positions]
            ends[match_starts] = match_starts + width
        return np.maximum.accumulate(ends) > positions

    def quoted(self) -> Iterable[tuple[tuple[int, ...], set[str]]]:
        """Return (text indices, item ids) pairs, where each item has a window found in exactly those texts."""
        shard = self.search.shard
        ids_by_range = defaultdict(set)
        ids_by_texts = defaultdict(set)
        item_ids = self.search.item_ids.take(self.owners).to_pylist()
        for low, high, item_id in zip(
            self.lows.tolist(), self.highs.tolist(), item_ids
        ):
            ids_by_range[low, high].add(item_id)
        for (low, high), matched_ids in ids_by_range.items():
            text_indices, _ = shard.words.locate(shard.index.order[low:high])
            ids_by_texts[tuple(np.unique(text_indices).tolist())] |= matched_ids
        return ids_by_texts.items()


class _BenchmarkStore:
    """A benchmark materialized to shared storage and read in shard-sized blocks. Tasks receive only its paths."""

    def __init__(self, benchmark: DataFrame, shard_bytes: int | None):
        items = benchmark.select(
            empty_if_null(F.col("item_id").cast("string")).alias("item_id"), "text"
        )
        stored_df = materialize(items.where(F.col("text").isNotNull()).distinct())
        total_bytes = (
            stored_df.agg(
                F.sum(F.octet_length("item_id") + F.octet_length("text"))
            ).first()[0]
            or 0
        )
        self.files = sorted(map(unquote, stored_df.inputFiles()))
        self.small = total_bytes <= _KEPT_BYTES
        self.shard_bytes = shard_bytes or min(
            max(total_bytes, SLICE_BYTES), _LARGEST_SHARD_BYTES
        )

    def search(self, shard: _IndexedShard) -> Iterator[_SuffixSearch]:
        return (
            _SuffixSearch(shard, *block)
            for block in (self._kept if self.small else self._read())
        )

    @cached_property
    def _kept(self) -> Iterable[tuple[pa.Array, _TokenizedTexts]]:
        return list(self._read())

    def _read(self) -> Iterator[tuple[pa.Array, _TokenizedTexts]]:
        buffer, buffer_bytes = [], 0
        for batch in chain(self._stored_pieces(), [None]):
            if buffer and (
                batch is None or buffer_bytes + batch.nbytes > self.shard_bytes
            ):
                block = pa.concat_batches(buffer)
                buffer = []
                buffer_bytes = 0
                yield block["item_id"], _TokenizedTexts(block["text"])
            if batch is not None:
                buffer = [*buffer, batch]
                buffer_bytes = buffer_bytes + batch.nbytes

    def _stored_pieces(self) -> Iterator[pa.RecordBatch]:
        for uri in self.files:
            filesystem, path = open_location(uri)
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for batch in file.iter_batches(_ITEMS_PER_READ, use_threads=False):
                    yield from (
                        batch[chunk]
                        for chunk in slice_texts(batch["text"], self.shard_bytes)
                    )


def _count_hits(texts: pa.Array, items: _BenchmarkStore, window: int) -> pa.Array:
    results = [pa.array([], _COUNTS)]
    for shard in (
        _IndexedShard(texts[chunk]) for chunk in slice_texts(texts, items.shard_bytes)
    ):
        hit_mask = np.zeros(shard.words.starts[-1], dtype=bool)
        for search in items.search(shard):
            hit_mask |= _WindowMatches(search, window).hit()
        results.append(
            pa.StructArray.from_arrays(
                _counts(shard.words, hit_mask), fields=list(_COUNTS)
            )
        )
    return pa.concat_arrays(results)


def _search_texts(texts: pa.Array, items: _BenchmarkStore, window: int) -> pa.Array:
    results = [pa.array([], _FINDINGS)]
    for shard in (
        _IndexedShard(texts[chunk]) for chunk in slice_texts(texts, items.shard_bytes)
    ):
        words = shard.words
        ids_per_text = [set() for _ in shard.words.counts]
        hit_mask = np.zeros(words.starts[-1], dtype=bool)
        match_lengths = np.zeros(words.starts[-1], dtype=np.int64)
        for search in items.search(shard):
            matches = _WindowMatches(search, window)
            hit_mask = hit_mask | matches.hit()
            match_lengths = np.maximum(match_lengths, search.agreement())
            for text_indices, item_ids in matches.quoted():
                for text_index in text_indices:
                    ids_per_text[text_index] |= item_ids
        item_ids = pa.array(map(sorted, ids_per_text), _FINDINGS.field("item_ids").type)
        columns = [
            *_counts(words, hit_mask),
            _build_hit_spans(words, hit_mask),
            item_ids,
            *_longest_match_per_text(words, match_lengths),
        ]
        results.append(pa.StructArray.from_arrays(columns, fields=list(_FINDINGS)))
    return pa.concat_arrays(results)


def _counts(words: _TokenizedTexts, hit_mask: np.ndarray) -> list[np.ndarray]:
    return [words.counts, np.add.reduceat(hit_mask, words.starts[:-1], dtype=np.int64)]


def _build_hit_spans(words: _TokenizedTexts, hit_mask: np.ndarray) -> pa.ListArray:
    starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    spans = pa.StructArray.from_arrays(
        [words.locate(starts)[1], ends - starts], fields=list(_SPAN)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.starts).astype(np.int32), spans
    )


def _longest_match_per_text(
    words: _TokenizedTexts, match_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    text_starts = words.starts[:-1]
    longest = np.maximum.reduceat(match_lengths, text_starts)
    max_positions = np.flatnonzero(match_lengths == longest.repeat(words.counts + 1))
    return longest, pa.array(
        max_positions[np.searchsorted(max_positions, text_starts)] - text_starts,
        mask=longest == 0,
    )


def _find_longest_in_batches(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkStore, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"], items.shard_bytes):
            shard = _IndexedShard(batch["text"][chunk])
            for search in items.search(shard):
                is_match = search.inserted.longest >= min_words
                item_indices, item_starts = search.items.locate(search.starts[is_match])
                text_indices, starts = shard.words.locate(
                    shard.index.found_at(search.inserted)[is_match]
                )
                doc_ids = batch["doc_id"][chunk].take(text_indices)
                columns = [
                    search.item_ids.take(item_indices),
                    item_starts,
                    search.inserted.longest[is_match],
                    doc_ids,
                    starts,
                ]
                yield pa.record_batch(columns, schema=_LONGEST)
