"""Executor-side tokenizers, loaded once per worker, with per-word caching where it gives identical results."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from onomast.llm.tasks import lengths_to_offsets, slice_texts, utf8_values

# Enough for about half a million words and their token ids.
_CACHE_BYTES = 24 * 1024 * 1024
_TEXTS_PER_CALL = 256
_TEXT_BYTES_PER_CALL = 256 * 1024

# A full stop or comma that follows a letter. Splitting it from its word improves the cache hit rate.
_MARK_AFTER_WORD = [
    (re.compile(rb"\%b(?<=[a-z].)" % mark), b" " + mark) for mark in (b".", b",")
]

# Pre-tokenizers that drop whitespace and split letters from punctuation, and normalizers that respect both boundaries.
_DROPS_SPACE = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_KEEPS_WORDS_APART = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def new_tokenizer(definition: str, special_tokens: tuple[str, ...] = ()) -> Tokenizer:
    """Build a tokenizer from a JSON `definition`, without truncation or padding, single-threaded to suit one task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer


# Cached `new_tokenizer`. The instance is shared by all callers in a worker and must not be mutated.
load_tokenizer = lru_cache(maxsize=2)(new_tokenizer)


def supports_word_caching(definition: str) -> bool:
    """Check that words and punctuation can safely be encoded separately, and that a-z reach the model unchanged."""
    config = json.loads(definition)

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _KEEPS_WORDS_APART
            for step in get_steps("normalizer", "normalizers")
        )
        and first_step in _DROPS_SPACE
        and all(
            step["type"] in ("ByteLevel", "Digits") and not step.get("add_prefix_space")
            for step in remaining_steps
        )
        and all(
            re.fullmatch(r"[<\[][^\s.,]*", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class TextEncoder:
    """Produces the same ids as the tokenizer, without adding special tokens. Caches ids per word where supported."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._model_only = Tokenizer(self._tokenizer.model)
        self._by_word = supports_word_caching(definition)
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each. Texts must not be null."""
        if self._by_word:
            word_lists = pc.ascii_split_whitespace(
                pa.array(
                    map(_separate_punctuation, utf8_values(texts)), pa.large_string()
                )
            )
            packed = self._recall(word_lists.flatten())
            text_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        else:
            chunks = (
                texts[row_slice].to_pylist()
                for row_slice in slice_texts(texts, _TEXT_BYTES_PER_CALL)
            )
            packed = pa.array(
                [
                    ids
                    for chunk in chunks
                    for ids in _encode_to_bytes(self._tokenizer, chunk)
                ],
                pa.large_binary(),
            )
            text_offsets = np.arange(len(texts) + 1)
        id_offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy()) // 4
        return np.frombuffer(
            packed.buffers()[2], dtype=np.uint32, count=id_offsets[-1]
        ), np.diff(id_offsets[text_offsets])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, encoding cache misses. A full cache evicts its newest quarter (rare words)."""
        dict_encoded = words.dictionary_encode()
        cache = self._known
        if cache.nbytes > _CACHE_BYTES:
            cache = cache[: len(cache) * 3 // 4]
        hits = pc.index_in(cache["word"], dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[hits.drop_null()] = pc.indices_nonzero(hits.is_valid())
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [
                cache,
                pa.record_batch({"word": misses, "ids": self._encode_words(misses)}),
            ]
        )
        return self._known["ids"].take(cache_indices).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lower_mask = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        other_ids = _encode_to_bytes(
            self._tokenizer,
            words.filter(~lower_mask).to_numpy(zero_copy_only=False).tolist(),
        )
        lower_ids = _encode_to_bytes(
            self._model_only,
            words.filter(lower_mask).to_numpy(zero_copy_only=False).tolist(),
        )
        return pa.array(
            [
                next(lower_ids if is_lower else other_ids)
                for is_lower in lower_mask.tolist()
            ],
            pa.large_binary(),
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the worker's shared encoder, whose word cache persists across tasks."""
    return TextEncoder(definition)


def _separate_punctuation(text: bytes) -> bytes:
    for pattern, replacement in _MARK_AFTER_WORD:
        text = pattern.sub(replacement, text)
    return text


def _encode_to_bytes(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield array("I", encoding.ids).tobytes()
