"""Tokenizers that return the character offsets of each token."""

from __future__ import annotations

from base64 import b64decode
from functools import lru_cache

import numpy as np
import tiktoken

from onomast.llm.tokenizing import load_tokenizer

END_OF_TEXT = "<|endoftext|>"
# Standard byte-level BPE split pattern. Long whitespace runs are matched in chunks to avoid a regex stack overflow.
TIKTOKEN_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512}(?=\s\s))*+\s+(?!\S)|\s+"


class JsonTokenizer:
    """Tokenizer for any Hugging Face `tokenizers` JSON definition. `controls` maps special tokens to their ids."""

    def __init__(self, definition: str, special_tokens: tuple[str, ...]):
        self._tokenizer = load_tokenizer(definition, special_tokens)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.controls = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `text` and one row of (start, end) character offsets per token."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, dtype=np.int32), np.array(
            encoding.offsets, dtype=np.int64
        ).reshape(-1, 2)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class TiktokenTokenizer:
    """Faster counterpart of `JsonTokenizer` for tiktoken rank files. Special token ids start after the last rank."""

    def __init__(self, definition: str, special_tokens: tuple[str, ...]):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, definition.splitlines())
        }
        specials = dict.fromkeys((END_OF_TEXT, *special_tokens))
        self.controls = {
            token: token_id for token_id, token in enumerate(specials, start=len(ranks))
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=TIKTOKEN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.controls,
        )
        tokens = [*sorted(ranks, key=ranks.get), *map(str.encode, specials)]
        # Per token: how many characters start in it, and whether its first byte is a UTF-8 continuation byte.
        self._begun = np.array(
            [sum(byte & 0xC0 != 0x80 for byte in token) for token in tokens]
        )
        self._continues = np.array([b"\x80" <= token < b"\xc0" for token in tokens])

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of `text` and one row of (start, end) character offsets per token."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._begun[ids]
        ends = np.cumsum(char_counts)
        return ids, np.stack([ends - char_counts - self._continues[ids], ends]).T

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


@lru_cache(maxsize=2)
def offset_tokenizer(
    definition: str, special_tokens: tuple[str, ...]
) -> JsonTokenizer | TiktokenTokenizer:
    """Build a tokenizer from the contents of a JSON or tiktoken vocabulary file, cached per worker."""
    return (
        JsonTokenizer if definition.lstrip().startswith("{") else TiktokenTokenizer
    )(definition, special_tokens)
