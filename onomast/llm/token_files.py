"""Read and write token ids as Arrow stream files of fixed-length sequences, ready for a training loop.

Documents are concatenated in id order or storage order, each terminated by an end-of-document id, and packed
into sequences without gaps. A file has these columns:

    input_ids        fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask   fixed-size list of bool; false only for the padding of the file's last sequence
    documents        `doc_id` and `n_tokens` of the documents that end in this sequence

The ids and masks of a batch are contiguous buffers, so a memory-mapped file allows zero-copy access to any sequence.
Each task attempt writes uniquely named files, and only those listed in the folder's `index` table are valid.
A lost executor can therefore leave an orphan file, but no sequence is lost or duplicated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onomast.folders import Folder, open_location
from onomast.llm.frames import window_prefix_sum, empty_if_null
from onomast.llm.tasks import map_batches, lengths_to_offsets, slice_texts
from onomast.llm.tokenizing import load_tokenizer, text_encoder
from onomast.operators.frames import get_shuffle_partitions

_DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "place": pa.struct(
            {"origin": pa.string(), "task": pa.int32(), "number": pa.int32()}
        ),
        "file": pa.string(),
        "n_sequences": pa.int64(),
        "n_tokens": pa.int64(),
        "batch_offsets": pa.list_(pa.int64()),
    }
)
_TOKEN_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenLayout:
    """The end-of-document id, also used for padding, and the sizes of sequences, batches and files.

    A file is closed after the document that brings it to `file_tokens`, or at the end of its partition.
    """

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 512
    file_tokens: int = 128 * 1024 * 1024


class TokenFile:
    """Random-access reader for one token file, a batch at a time. On a mounted disk, only accessed pages are read.

    `batch_offsets` come from the index. If omitted, the file is scanned once to find them.
    """

    def __init__(self, uri: str, batch_offsets: Sequence[int] | None = None):
        fs, path = open_location(uri)
        self._source = fs.open_input_file(path)
        stream = pa.ipc.open_stream(self._source)
        self._schema = stream.schema
        self._offsets = (
            batch_offsets
            or [self._source.tell(), *(self._source.tell() for _ in stream)][:-1]
        )
        self._last: tuple[int, pa.RecordBatch | None] = (-1, None)
        self._batch_sequences = len(self._batch(0))

    def __len__(self) -> int:
        return self._batch_sequences * (len(self._offsets) - 1) + len(
            self._batch(len(self._offsets) - 1)
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at a zero-based index, as zero-copy views."""
        if number < 0:
            raise IndexError(number)
        batch_index, row_index = divmod(number, self._batch_sequences)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def _batch(self, number: int) -> pa.RecordBatch:
        if self._last[0] != number:
            self._source.seek(self._offsets[number])
            self._last = number, pa.ipc.read_record_batch(
                pa.ipc.read_message(self._source), self._schema
            )
        return self._last[1]


class _EncodedDocuments(NamedTuple):
    """The token ids of consecutive documents, with the origin and number of their output file."""

    file: tuple[str, int]
    ids: np.ndarray
    documents: pa.StructArray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: TokenLayout,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize `docs` into a new `folder` and return its index: one row per file, numbered in order by `part`.

    The index has the `file` name, `n_sequences`, `n_tokens`, `batch_offsets` and `start`, the number of tokens in
    preceding files. Padding is not counted. A null or empty text is encoded as just the end id, and a long one spans
    as many sequences as it needs. Rows are not deduplicated, and empty input produces an empty index.

    Rows are sorted by id, nulls last, with ties broken by text hash. With `keep_order` there is no shuffle: the
    rows of each input file or partition keep their order and are written to separate token files.
    The tokenizer is read from `tokenizer_path` on the driver and broadcast to executors.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.has("index"):
        raise FileExistsError(f"{target.uri} already holds token files")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        empty_if_null("text").alias("text"),
        F.lit("").alias("origin"),
    )
    write = partial(
        _write_partition, folder=target.uri, definition=definition, layout=layout
    )
    files = map_batches(
        _with_origin(texts) if keep_order else _sort_by_id(texts), write, _INDEX_SCHEMA
    )
    part = F.row_number().over(Window.orderBy("place")) - 1
    start = window_prefix_sum("n_tokens", [], ["place"])
    files.select(
        part.alias("part"), *_INDEX_SCHEMA.names[1:], start.alias("start")
    ).write.parquet(f"{target.uri}/index")
    return spark.read.parquet(f"{target.uri}/index")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (token offset), `n_tokens` and `ids` as little-endian uint32."""
    uri = Folder(spark, folder).uri
    index = spark.read.parquet(f"{uri}/index")
    files = index.repartitionById(get_shuffle_partitions(index), "part").select(
        "file", "start"
    )
    return map_batches(files, partial(_read_parts, folder=uri), _TOKEN_DOCUMENT_SCHEMA)


def _sort_by_id(texts: DataFrame) -> DataFrame:
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _with_origin(texts: DataFrame) -> DataFrame:
    """Set `origin` to each row's input file split. Spark cannot resolve it for joined rows, which do not need it."""
    try:
        return texts.withColumn(
            "origin",
            F.format_string(
                "%s %020d", F.input_file_name(), F.input_file_block_start()
            ),
        )
    except AnalysisException:
        return texts


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    layout: TokenLayout,
) -> Iterator[pa.RecordBatch]:
    partition_id, (fs, path) = TaskContext.get().partitionId(), open_location(folder)
    for (origin, file_number), chunks in groupby(
        _encode_batches(batches, definition, layout), key=lambda chunk: chunk.file
    ):
        packed_batches = _pack_sequences(chunks, layout)
        first_batch = next(packed_batches)
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        n_sequences = 0
        n_tokens = 0
        offsets = [first_batch.schema.serialize().size]
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed_batches):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].values.true_count
                offsets.append(sink.tell())
        index_row = (
            (origin, partition_id, file_number),
            file_name,
            n_sequences,
            n_tokens,
            offsets[:-1],
        )
        yield pa.record_batch([[value] for value in index_row], schema=_INDEX_SCHEMA)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, layout: TokenLayout
) -> Iterator[_EncodedDocuments]:
    """Encode documents in chunks of a few megabytes, splitting where the origin changes or a file is full."""
    origin, file_number, remaining_tokens = None, 0, 0
    for texts in _slice_by_origin(batches):
        vocab_size = max(
            load_tokenizer(definition.value).get_vocab_size(), layout.end_id + 1
        )
        ids, counts = text_encoder(definition.value).encode(texts["text"])
        ids = np.insert(
            ids.astype(np.uint16 if vocab_size <= 1 << 16 else np.uint32),
            np.cumsum(counts),
            layout.end_id,
        )
        documents = pa.StructArray.from_arrays(
            [texts["doc_id"], counts + 1], fields=list(_DOCUMENT_TYPE)
        )
        offsets, start = lengths_to_offsets(counts + 1), 0
        while start < len(texts):
            if remaining_tokens <= 0 or origin != texts["origin"][0].as_py():
                origin = texts["origin"][0].as_py()
                file_number = file_number + 1
                remaining_tokens = layout.file_tokens
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_tokens), len(texts)
            )
            yield _EncodedDocuments(
                (origin, file_number),
                ids[offsets[start] : offsets[end]],
                documents[start:end],
            )
            remaining_tokens = remaining_tokens - (offsets[end] - offsets[start])
            start = end


def _slice_by_origin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["origin"]).run_ends.to_pylist()]
        ):
            yield from (
                batch[start:end][row_slice]
                for row_slice in slice_texts(batch["text"][start:end])
            )


def _pack_sequences(
    chunks: Iterable[_EncodedDocuments], layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Yield full sequence batches, then the remainder. `doc_ends` holds buffered documents' exclusive end offsets."""
    batch_tokens = layout.sequence_length * layout.batch_sequences
    ids = np.empty(0, np.uint16)
    documents = pa.array([], _DOCUMENT_TYPE)
    doc_ends = np.empty(0, np.int64)
    for _, chunk_ids, chunk_documents in chunks:
        doc_ends = np.append(
            doc_ends, len(ids) + np.cumsum(chunk_documents.field("n_tokens").to_numpy())
        )
        ids = np.append(ids, chunk_ids)
        documents = pa.concat_arrays([documents, chunk_documents])
        while len(ids) >= batch_tokens:
            n_complete = np.searchsorted(doc_ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                ids[:batch_tokens],
                documents[:n_complete],
                doc_ends[:n_complete],
                layout,
            )
            ids = ids[batch_tokens:]
            documents = documents[n_complete:]
            doc_ends = doc_ends[n_complete:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(ids, documents, doc_ends, layout)


def _build_sequence_batch(
    ids: np.ndarray,
    documents: pa.StructArray,
    doc_ends: np.ndarray,
    layout: TokenLayout,
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "documents": pa.ListArray.from_arrays(
                list_offsets.astype(np.int32), documents
            ),
        }
    )


def _read_batches(uri: str) -> Iterator[pa.RecordBatch]:
    fs, path = open_location(uri)
    with fs.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


def _read_parts(
    files: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for index_row in chain.from_iterable(batch.to_pylist() for batch in files):
        start, ids = index_row["start"], np.empty(0, "<u4")
        for batch in _read_batches(f"{folder}/{index_row['file']}"):
            ids = np.append(
                ids,
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten()),
            )
            doc_ids, counts = batch["documents"].flatten().flatten()
            offsets = lengths_to_offsets(counts.to_numpy())
            packed_ids = [
                ids[doc_start:doc_end].tobytes()
                for doc_start, doc_end in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                [doc_ids, start + offsets[:-1], counts, packed_ids],
                schema=_TOKEN_DOCUMENT_SCHEMA,
            )
            start, ids = start + offsets[-1], ids[offsets[-1] :]
