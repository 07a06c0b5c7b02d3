"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text, and chunks end at its local maxima. Boundaries depend
only on nearby bytes, so a passage yields the same chunks regardless of its offset or the text inserted before it.
Chunks are compared by 128-bit digest, and every occurrence after the first is treated as a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onomast.llm.frames import identity
from onomast.llm.tasks import map_batches, map_columns, slice_texts, utf8_values

GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) >> 16 for value in range(256)],
    dtype=np.uint16,
)
# Ranks boundaries after whitespace above all others, so chunks align with word boundaries where possible.
_SPACE_BONUS = np.array(
    [0x8000 * bytes([value]).isspace() for value in range(256)], dtype=np.uint16
)

# Number of chunks (about 64 MB of text) that a task buffers for map-side deduplication before the shuffle.
_MAX_BUFFERED_CHUNKS = 2_000_000

_IDENTITY_TYPE = pa.struct({"id": pa.int64(), "hash": pa.int64()})
_CHUNK_DTYPE = np.dtype(
    [
        ("high", "i8"),
        ("low", "i8"),
        ("id", "i8"),
        ("hash", "i8"),
        ("start", "i4"),
        ("end", "i4"),
    ]
)
_CHUNK_SCHEMA = pa.schema(
    {
        "identity": _IDENTITY_TYPE,
        "start": pa.int32(),
        "end": pa.int32(),
        "digest_high": pa.int64(),
        "digest_low": pa.int64(),
        "seen": pa.bool_(),
    }
)
_CHUNKS_PER_BATCH = 65_536
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CLEANED_TYPE = pa.struct(
    {"removed_bytes": pa.int64(), "removed_spans": _SPANS_TYPE, "text": pa.string()}
)


def remove_repeated_passages(
    docs: DataFrame, reach: int = 16, min_bytes: int = 160, min_words: int = 20
) -> DataFrame:
    """Return `doc_id`, `has_repeats`, `removed_bytes`, `removed_spans` and the deduplicated `text` for each row.

    A run of duplicate chunks is removed only if it reaches `min_bytes` or `min_words`, which preserves common
    phrases. Spans are UTF-8 byte offsets into the original text. Chunks average `2 * reach` bytes, and one or two
    remain at each end of a removed passage; the defaults detect passages of about 45 words or more.

    The first occurrence is kept, ordered by id (nulls last) and then by offset. Rows with the same id and text are
    treated as one document and get the same result. Null and empty texts are returned unchanged, long texts are
    not truncated, and empty input gives an empty result.
    """
    texts = docs.select("doc_id", identity(docs).alias("identity"), "text")
    chunks = map_batches(
        texts.drop("doc_id"), partial(_chunk_batches, reach=reach), _CHUNK_SCHEMA
    )
    # Duplicates flagged map-side need no further comparison, so salt them to keep common chunks from becoming hot keys.
    digest_window = Window.partitionBy(
        "digest_high", "digest_low", F.when(F.col("seen"), F.xxhash64("identity"))
    )
    is_duplicate = F.rank().over(digest_window.orderBy("identity", "start")) > 1
    repeats = chunks.withColumn("later", is_duplicate).where(
        F.col("seen") | F.col("later")
    )
    spans = repeats.groupBy("identity").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    cleaned = map_columns(
        partial(_remove_spans, min_bytes=min_bytes, min_words=min_words),
        _CLEANED_TYPE,
        "text",
        "spans",
    )
    result = texts.join(spans, "identity", "left").select(
        "doc_id", cleaned.alias("cleaned")
    )
    return result.select(
        "doc_id", (F.col("cleaned.removed_bytes") > 0).alias("has_repeats"), "cleaned.*"
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash `h = 2 * h + GEAR_TABLE[byte]` at each byte, in four window-doubling passes."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(text: bytes, reach: int) -> list[int]:
    """Return the chunk boundary offsets of `text`, including 0 and its length.

    A boundary follows each byte whose score is a local maximum within `reach` bytes, which gives more uniform chunk
    sizes than testing the hash against a mask. When scores tie, as with a single repeated word, boundaries stay at
    least that far apart. Multi-byte UTF-8 characters are never split.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    scores = (gear_hashes(data) >> 1) | _SPACE_BONUS.take(data)
    scores[:-1] *= (data[1:] & 0xC0) != 0x80
    window_max = np.zeros(len(data) + 2 * reach, dtype=np.uint16)
    window_max[reach:-reach] = scores
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        window_max = np.maximum(window_max[:-step], window_max[step:])
        window_size += step
    bounds = [0]
    for peak in np.flatnonzero(
        (scores >= window_max[: len(data)]) & (scores >= window_max[reach + 1 :])
    ).tolist():
        if peak - bounds[-1] >= reach:
            bounds.append(peak + 1)
    return bounds if bounds[-1] == len(data) else [*bounds, len(data)]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of all texts, setting `seen` on those for which this task found an earlier occurrence.

    Within each buffer of `_MAX_BUFFERED_CHUNKS` chunks, only the earliest occurrence of each digest stays unflagged,
    regardless of row order or how sparsely a chunk occurs. This is equivalent to a map-side partial aggregation.
    """
    buffer = []
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        buffer.append(_chunk_texts(texts, reach))
        if sum(map(len, buffer)) > _MAX_BUFFERED_CHUNKS:
            chunks, buffer = np.concatenate(buffer), []
            yield from _deduplicate_chunks(chunks)
    yield from _deduplicate_chunks(np.concatenate(buffer)) if buffer else ()


def _chunk_texts(texts: pa.RecordBatch, reach: int) -> np.ndarray:
    starts = []
    ends = []
    digests = []
    chunk_counts = []
    for text in utf8_values(texts["text"]):
        bounds = find_chunk_boundaries(text, reach)
        starts += bounds[:-1]
        ends += bounds[1:]
        digests += [
            xxhash.xxh3_128_digest(text[start:end]) for start, end in pairwise(bounds)
        ]
        chunk_counts.append(len(bounds) - 1)
    identity_fields = (
        field.to_numpy().repeat(chunk_counts) for field in texts["identity"].flatten()
    )
    digest_halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2).T
    return np.rec.fromarrays(
        [*digest_halves, *identity_fields, starts, ends], dtype=_CHUNK_DTYPE
    )


def _deduplicate_chunks(chunks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the distinct `chunks` as batches. `seen` chunks no longer need a digest, so it is zeroed for the shuffle."""
    digest_order = np.argsort(chunks["high"])
    tied = np.diff(chunks["high"][digest_order]) == 0
    candidates = np.union1d(digest_order[:-1][tied], digest_order[1:][tied])
    candidates = candidates[
        np.lexsort([chunks[name][candidates] for name in reversed(_CHUNK_DTYPE.names)])
    ]
    previous = chunks[candidates[:-1]]
    current = chunks[candidates[1:]]
    seen, is_duplicate_row = np.zeros((2, len(chunks)), dtype=bool)
    seen[candidates[1:]] = (previous["high"] == current["high"]) & (
        previous["low"] == current["low"]
    )
    is_duplicate_row[candidates[1:]] = previous == current
    for offset in range(0, len(chunks), _CHUNKS_PER_BATCH):
        batch_slice = slice(offset, offset + _CHUNKS_PER_BATCH)
        high, low, *identity_fields, start, end = (
            chunks[name][batch_slice] for name in _CHUNK_DTYPE.names
        )
        digest = (half * ~seen[batch_slice] for half in (high, low))
        columns = [
            pa.StructArray.from_arrays(identity_fields, fields=list(_IDENTITY_TYPE)),
            start,
            end,
            *digest,
            seen[batch_slice],
        ]
        yield pa.record_batch(columns, schema=_CHUNK_SCHEMA).filter(
            ~is_duplicate_row[batch_slice]
        )


def _remove_spans(
    texts: pa.Array, repeats: pa.Array, min_bytes: int, min_words: int
) -> pa.Array:
    results = []
    for text, is_valid, chunks in zip(
        utf8_values(texts), texts.is_valid().to_pylist(), repeats
    ):
        spans = [
            (start, end)
            for start, end in (
                _merge_adjacent_chunks(chunks.values) if chunks.is_valid else ()
            )
            if end - start >= min_bytes or len(text[start:end].split()) >= min_words
        ]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append(
            (len(text) - len(cleaned_text), spans, cleaned_text if is_valid else None)
        )
    return pa.array(results, _CLEANED_TYPE)


def _merge_adjacent_chunks(chunks: pa.StructArray) -> Iterator[tuple[int, int]]:
    """Merge adjacent chunks into contiguous (start, end) spans. The chunks must be sorted."""
    starts, ends = (field.to_numpy() for field in chunks.flatten())
    gaps = starts[1:] != ends[:-1]
    return zip(
        starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
    )
