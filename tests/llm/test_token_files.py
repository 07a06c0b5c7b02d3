import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from onomast.llm import queries, tokenizing
from onomast.llm.token_files import (
    TokenLayout,
    TokenFile,
    read_token_documents,
    write_token_files,
)
from onomast.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, documents, make_edge_case_documents, prose

BY_WORDS = queries.CORPUS_TOKENIZER
BY_BYTES = "byte_bpe_50k.json"
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        ["<|endoftext|>", "'s", *" \t\n\x0b\x1c\x85\u00a0\u0301\u2000aΣİ1.😀"]
    )
).map("".join)


def sort_by_id(docs):
    return sorted(
        (doc[:2] for doc in docs), key=lambda doc: brute_force.nulls_last(doc[0])
    )


@pytest.fixture(scope="module")
def tokenizers():
    return {
        name: Tokenizer.from_file(resolve_tokenizer_path(name))
        for name in (BY_WORDS, BY_BYTES)
    }


@pytest.fixture(scope="module")
def definitions():
    return {
        name: Path(resolve_tokenizer_path(name)).read_text()
        for name in (BY_WORDS, BY_BYTES)
    }


@pytest.fixture(scope="module")
def encoders(definitions):
    return {
        name: tokenizing.TextEncoder(definition)
        for name, definition in definitions.items()
    }


@pytest.mark.parametrize("name", [BY_WORDS, BY_BYTES])
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=5))
@settings(max_examples=200)
def test_encoder_ids_match_tokenizer(tokenizers, encoders, name, texts):
    expected = [
        tokenizers[name].encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoders[name].encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_caching_requires_tokenizer_that_drops_whitespace(definitions):
    assert [
        tokenizing.supports_word_caching(definitions[name])
        for name in (BY_WORDS, BY_BYTES)
    ] == [True, False]


def test_full_word_cache_does_not_change_token_ids(tokenizers, encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    for text in map(prose, range(5)):
        assert (
            encoders[BY_WORDS].encode(pa.array([text]))[0].tolist()
            == tokenizers[BY_WORDS].encode(text).ids
        )


def test_sample_round_trips_across_multiple_files(
    spark, sample_dir, sample_docs, tokenizers, tmp_path, like_a_cluster
):
    result = queries.tokenized_documents(
        spark, sample_dir, out=str(tmp_path / "with space")
    ).collect()
    assert len(list(tmp_path.glob("*/*.arrows"))) > 1
    assert sorted(result) == brute_force.compute_token_digests(
        sort_by_id(sample_docs), tokenizers[BY_WORDS]
    )


@pytest.mark.parametrize("with_offsets", [True, False])
def test_sequences_are_fixed_length_zero_copy_views(
    spark, tokenizers, tmp_path, with_offsets
):
    texts = [prose(seed, seed) for seed in range(30)]
    layout = TokenLayout(50256, 16, 3)
    (index_row,) = write_token_files(
        documents(spark, texts), str(tmp_path), resolve_tokenizer_path(BY_BYTES), layout
    ).collect()
    expected = [
        token
        for text in texts
        for token in (*tokenizers[BY_BYTES].encode(text).ids, 50256)
    ]
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(
        f"file:{tmp_path}/{index_row.file}",
        index_row.batch_offsets if with_offsets else None,
    )
    assert (len(token_file), index_row.n_tokens) == (
        index_row.n_sequences,
        len(expected),
    )
    for i in reversed(range(len(token_file))):
        ids, mask = token_file[i]
        assert len(ids) == len(mask) == 16 and not ids.flags.owndata
        assert ids[mask.to_pylist()].tolist() == expected[16 * i : 16 * i + 16]
    assert pa.total_allocated_bytes() <= allocated_before
    stored_rows = sorted(read_token_documents(spark, str(tmp_path)).collect())
    assert (
        np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist()
        == expected
    )


def test_files_roll_over_at_document_boundaries_and_preserve_order_after_join(
    spark, tmp_path
):
    documents(spark, ["a b c"] * 10).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    joined_df = (
        docs_df.join(docs_df.select("doc_id"), "doc_id")
        .coalesce(1)
        .sortWithinPartitions("doc_id", ascending=False)
    )
    layout = TokenLayout(end_id=1, file_tokens=10)
    index_df = write_token_files(
        joined_df,
        str(tmp_path),
        resolve_tokenizer_path(BY_WORDS),
        layout,
        keep_order=True,
    )
    assert [row.n_tokens for row in sorted(index_df.collect())] == [12, 12, 12, 4]
    stored_df = read_token_documents(spark, str(tmp_path)).select("start", "doc_id")
    assert sorted(stored_df.collect()) == [(4 * i, 9 - i) for i in range(10)]


def test_orphan_file_is_ignored_and_existing_output_is_not_overwritten(spark, tmp_path):
    docs_df = documents(spark, ["one", "two"])
    tokenizer_path = resolve_tokenizer_path(BY_WORDS)
    (index_row,) = write_token_files(
        docs_df, str(tmp_path), tokenizer_path, TokenLayout(end_id=70_000)
    ).collect()
    shutil.copy(tmp_path / index_row.file, tmp_path / "tokens-000000-lost.arrows")
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, TokenLayout(end_id=1))
    stored_rows = sorted(read_token_documents(spark, str(tmp_path)).collect())
    assert [(row.start, np.frombuffer(row.ids, "<u4")[-1]) for row in stored_rows] == [
        (0, 70_000),
        (2, 70_000),
    ]


def test_edge_case_rows(odd_docs, tokenizers, like_a_cluster):
    rows = queries.token_digests(odd_docs).orderBy("start").collect()
    expected = brute_force.compute_token_digests(
        sort_by_id(make_edge_case_documents()), tokenizers[BY_WORDS]
    )
    assert [row.doc_id for row in rows] == [row[0] for row in expected]
    assert to_multiset((row[0], *row[2:]) for row in rows) == to_multiset(
        (row[0], *row[2:]) for row in expected
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


def test_empty_input(no_docs):
    assert queries.token_digests(no_docs).collect() == []
