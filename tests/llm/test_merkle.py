import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from onomast.llm import merkle, queries
from tests.llm import brute_force
from tests.llm.made_up import DOCUMENT_SCHEMA, to_multiset


def with_char_count(docs):
    return docs.withColumn("n_chars", F.length("text"))


def assert_verification_matches_reference(docs, text_expr):
    rows = docs.collect()
    received_df = docs.withColumn("text", text_expr)
    expected = list(brute_force.verify_merkle_rows(rows, received_df.collect()))
    assert to_multiset(
        queries.manifest_digests(docs, received_df).collect()
    ) == to_multiset(expected)
    return [row[-1] for row in expected]


def test_sample_matches_brute_force_and_tampered_texts_fail_verification(
    spark, sample_dir
):
    tampered_text = F.when(
        F.col("doc_id") % 5 == 0, F.concat("text", F.lit(" "))
    ).otherwise(F.col("text"))
    verified = assert_verification_matches_reference(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), tampered_text
    )
    assert verified.count(False) == len(verified) // 5


def test_verifies_varied_subtree_sizes_with_two_levels_above_subroots(
    spark, nothing_is_small
):
    sizes = {None: 1, "": 8, "Z": 9, "a": 65, "é": 2, "￮": 1, "😀": 3, "b": 1, "c": 64}
    rows = [
        (i * len(sizes) - lang_index, "x", lang, None)
        for lang_index, lang in enumerate(sizes)
        for i in range(sizes[lang])
    ]
    assert all(
        assert_verification_matches_reference(
            with_char_count(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), F.col("text")
        )
    )


def test_single_leaf_is_root_and_unknown_document_fails_verification(spark, tmp_path):
    docs = with_char_count(
        spark.createDataFrame(
            [(12, "né", None, ""), (13, "other", None, "")], DOCUMENT_SCHEMA
        )
    )
    manifest = merkle.write_manifest(docs.where("doc_id = 12"), str(tmp_path))
    root = brute_force.sha256("2:120:-1:23:né")
    assert sorted(merkle.verify_documents(manifest, docs).collect()) == [
        (12, root, root, root, [], root, True),
        (13, None, None, root, None, None, False),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        merkle.write_manifest(docs, str(tmp_path))


def test_stored_manifest_is_content_addressed_and_supports_inclusion_proofs(
    spark, tmp_path
):
    # Repeat one row 40 times so that identical nodes appear at multiple positions in the tree.
    rows = [(min(i, 30), "x", "aa", None) for i in range(70)]
    merkle.write_manifest(
        with_char_count(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), str(tmp_path)
    )
    manifest = merkle.MerkleManifest(spark, str(tmp_path))
    nodes = manifest.read("nodes").collect()
    assert all(
        node.digest == brute_force.sha256("".join(node.children)) for node in nodes
    )
    assert len(nodes) == len({node.digest for node in nodes}) == 6 + 2 + 1
    proofs_df = merkle.build_inclusion_proofs(
        manifest,
        manifest.read("leaves").where("rank IN (43, 69)").select("tree", "rank"),
    )
    roots_df = proofs_df.select(
        "rank", "proof.position", merkle.compute_root_from_proof("leaf", "proof")
    )
    assert sorted(roots_df.collect()) == [
        (43, [3, 5, 0], manifest.root),
        (69, [5, 0, 1], manifest.root),
    ]


def test_edge_case_rows(odd_docs):
    verified = assert_verification_matches_reference(
        with_char_count(odd_docs), F.nullif("text", F.lit(""))
    )
    assert verified.count(False) == 1


def test_empty_input(no_docs):
    assert (
        queries.manifest_digests(
            with_char_count(no_docs), with_char_count(no_docs)
        ).collect()
        == []
    )
