from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from onomast.llm import mixing, queries
from onomast.llm.tokenizing import resolve_tokenizer_path
from onomast.session import materialize
from tests.llm import brute_force
from tests.llm.made_up import DOCUMENT_SCHEMA, to_multiset, prose


def run_pipeline_stages(spark, docs, data_dir):
    dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], data_dir)))
    assert all(df.dtypes == docs.dtypes for df in dfs[:-1])
    return dfs[1:]


def test_each_stage_produces_expected_output(spark, sample_dir):
    stage_outputs = run_pipeline_stages(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )
    filtered, deduplicated, decontaminated, mixed = (
        [doc[:2] for doc in df.collect()] for df in stage_outputs[:-1]
    )
    assert set(dict(filtered)) == {
        row.doc_id
        for row in queries.document_quality(spark, sample_dir).collect()
        if row.kept
    }

    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in filtered}
    assert set(dict(deduplicated)) == set(
        brute_force.find_connected_components(
            fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 4)
        ).values()
    )

    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    assert set(dict(decontaminated)) == {
        row[0]
        for row in brute_force.detect_contamination(deduplicated, items)
        if not row[-1]
    }
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    planned = mixing.plan_mix(stage_outputs[2], queries.MIX_CONFIG).collect()
    assert to_multiset(mixed) == to_multiset(
        (row.doc_id, dict(decontaminated)[row.doc_id])
        for row in planned
        for _ in row.shards
    )

    shards = (
        pq.read_table(file).to_pylist()
        for file in sorted(stage_outputs[3].inputFiles())
    )
    ordered_docs = [(row["doc_id"], row["text"]) for shard in shards for row in shard]
    expected = brute_force.compute_token_digests(
        ordered_docs,
        Tokenizer.from_file(resolve_tokenizer_path(queries.CORPUS_TOKENIZER)),
    )
    assert (
        sorted(stage_outputs[-1].collect())
        == sorted(corpus_pipeline.run_pipeline(spark, sample_dir).collect())
        == sorted(expected)
    )


def test_every_token_file_is_a_shuffled_shard_of_the_mix(spark, sample_dir, tmp_path):
    rows = [(i, prose(i, 500), "aa", "abc"[i // 1200]) for i in range(3600)]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(
            spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), sample_dir
        )
    )
    written_rows = (
        corpus_pipeline.write_tokens(spark, mixed_df, sample_dir, str(tmp_path))
        .orderBy("start")
        .collect()
    )
    index = spark.read.parquet(str(tmp_path / "index")).collect()
    assert len(index) == mixing.MIN_SHARDS
    for file in index:
        source_counts = Counter(
            row.doc_id // 1200
            for row in written_rows
            if 0 <= row.start - file.start < file.n_tokens
        )
        assert [
            source_counts[i] / source_counts.total() for i in range(3)
        ] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.16)
    ids = [row.doc_id for row in written_rows]
    assert (
        len(ids) - len(set(ids)) == 600
        and sum(doc_id == next_id for doc_id, next_id in pairwise(ids)) < 6
    )
    assert (
        sum(doc_id // 1200 != next_id // 1200 for doc_id, next_id in pairwise(ids))
        > len(ids) / 2
    )


def test_edge_case_rows(spark, odd_docs, sample_dir):
    *_, tokens_df = run_pipeline_stages(spark, odd_docs, sample_dir)
    assert {row.doc_id for row in tokens_df.collect()} == {
        4,
        7,
        8,
        9,
        *range(11, 30),
        None,
    }


def test_empty_input(spark, no_docs, sample_dir):
    assert all(df.isEmpty() for df in run_pipeline_stages(spark, no_docs, sample_dir))
