"""Entry points that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.llm import (
    alignment,
    chat,
    decontamination,
    jaccard,
    language,
    merkle,
    mixing,
    quality,
    sharding,
    simhash,
    substrings,
    urls,
)
from onomast.llm.prefixes import JaccardConfig
from onomast.llm.token_files import TokenLayout, read_token_documents, write_token_files
from onomast.llm.tokenizing import resolve_tokenizer_path
from onomast.operators.frames import estimate_input_bytes
from onomast.session import scratch_path

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
CORPUS_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOKEN_LAYOUT = TokenLayout(end_id=1)
JACCARD_CONFIG = JaccardConfig(shingle_words=4, percent=85)
NUM_SHARDS = 24
# Static allowlist and blocklist rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [i % 3 + 1 for i in range(len(sources))]


MIX_CONFIG = mixing.MixConfig(cycling_weights)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning it if it is too small to yield a split per core."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability derived from rule votes, and `kept` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = quality.score_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    return substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations for training and compute digests of the content decoded from their ids and loss masks."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    return chat.digest_conversations(
        chat.format_conversations(turns, tokenizer_path), tokenizer_path
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, matched items, contamination flag and longest match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_start",
    )


def token_digests(
    docs: DataFrame,
    out: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write `docs` as token files (to shared scratch space by default), then read back and checksum each document."""
    output_dir = out or scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(CORPUS_TOKENIZER, tokenizer_dir),
        TOKEN_LAYOUT,
        keep_order,
    )
    token_docs = read_token_documents(docs.sparkSession, output_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize the corpus and return each document's offset, length and checksum in the token files."""
    return token_digests(read_table(spark, data_dir, "documents"), out, tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict under `URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    ).coalesce(1)
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 size-balanced shards, clustered by language and length.

    Duplicate texts match on both dimensions, so they share a shard unless balancing forces a split. The k-d tree
    is built for a fixed shard count, so `grown_shard` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, ("lang", "size"), shards=NUM_SHARDS, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, flagged `held_out`, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix and return each document's sampled word count and its source's target."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "shards"
    )


def manifest_digests(
    docs: DataFrame, received: DataFrame, out: str | None = None
) -> DataFrame:
    """Write the manifest of `docs` (to shared scratch space by default) and verify each `received` row against it."""
    manifest = merkle.write_manifest(
        docs, out or scratch_path(docs.sparkSession, "manifest")
    )
    digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    results = merkle.verify_documents(manifest, received)
    return results.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    paths = (resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    aligned = alignment.align_tokens(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of similar documents."""
    join_result = jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), JACCARD_CONFIG
    )
    return join_result.documents.select("doc_id", "n_shingles", "component_id")
