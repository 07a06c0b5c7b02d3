import random
import zlib
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from onomast.llm import queries, sharding
from tests.llm.made_up import to_multiset, documents, make_edge_case_documents


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_sample_produces_24_balanced_shards(spark, sample_dir, sample_docs):
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 8, zlib.crc32(doc.text.encode()), "bytes")
        for doc in sample_docs
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    shards = group_by_shard(rows)
    sizes = [row.size for row in rows]
    assert sorted(shards) == list(range(24))
    assert all(
        abs(sum(row.size for row in shard_rows) - sum(sizes) / 24) <= max(sizes)
        for shard_rows in shards.values()
    )


def test_splits_grid_on_widest_dimension_until_target_size(spark):
    grid_df = spark.range(64).selectExpr(
        "id AS doc_id", "'xx' AS text", "id % 8 AS x", "1e6 * (id DIV 8) AS y"
    )
    rows = sharding.assign_shards(grid_df, ("x", "y"), target_bytes=160).collect()
    assert {row.doc_id: row.shard for row in rows} == {
        i: 2 * (i % 8 >= 4) + (i >= 32) for i in range(64)
    }


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(8)
    rows = [
        (i, "x" * rng.randrange(300), rng.gauss(0, 1), rng.expovariate(0.01))
        for i in range(400)
    ]

    def axis_range(points, axis):
        return max(point[axis] for point in points) - min(
            point[axis] for point in points
        )

    def assign_leaves(points, first_shard, num_shards):
        if num_shards == 1:
            return {point[0]: first_shard for point in points}
        axis = max(
            (2, 3), key=lambda axis: axis_range(points, axis) / axis_range(rows, axis)
        )
        points, num_left = (
            sorted(points, key=lambda point: point[axis]),
            num_shards // 2,
        )
        offsets = [0, *accumulate(len(point[1]) + 8 for point in points)]
        split = min(
            range(len(offsets)),
            key=lambda i: (abs(offsets[i] - offsets[-1] * num_left // num_shards), -i),
        )
        return assign_leaves(points[:split], first_shard, num_left) | assign_leaves(
            points[split:], first_shard + num_left, num_shards - num_left
        )

    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, x double, y double"
    )
    result_df = sharding.assign_shards(docs_df, ("x", "y"), shards=7).select(
        "doc_id", "shard"
    )
    assert dict(result_df.collect()) == assign_leaves(rows, 0, 7)


def test_splits_at_byte_weighted_median(spark):
    rows = sharding.assign_shards(
        documents(spark, ["xx"] * 4 + ["x" * 32]), ["doc_id"], shards=2
    ).collect()
    assert [row.shard for row in sorted(rows)] == [0, 0, 0, 0, 1]


def test_duplicate_texts_are_balanced_and_written_to_assigned_shards(
    spark, tmp_path, like_a_cluster
):
    text = F.when(F.col("id") % 3 > 0, "a copy").otherwise(
        F.expr("repeat('x', int(id % 11))")
    )
    docs_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("own").alias("shard")
    )
    rows = sharding.assign_shards(docs_df, ["size"], shards=5).collect()
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 5 and max(shard_sizes) - min(shard_sizes) <= 3 * 18
    sharding.write_shards(
        docs_df.repartition(3), str(tmp_path / "shards"), ["size"], shards=5
    )
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert to_multiset(written_df.collect()) == to_multiset(
        (row.doc_id, row.shard) for row in rows
    )


def test_edge_case_rows(odd_docs):
    score = F.expr(
        "array(double('nan'), double('inf'), double('-inf'), NULL, 1e0)[int(pmod(doc_id, 5))]"
    )
    docs_df = odd_docs.withColumn("score", score)
    rows = sharding.assign_shards(
        docs_df, ("score", *sharding.DIMENSIONS), shards=7
    ).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 8)
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        expected_sizes
    )
    assert set(group_by_shard(rows)) <= set(range(7))


def test_write_preserves_edge_case_rows(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), shards=2)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "lang", "source", "size"
    )
    assert to_multiset(written_df.collect()) == to_multiset(
        (*doc, "given") for doc in make_edge_case_documents()
    )


def test_empty_input(no_docs, tmp_path):
    assert sharding.assign_shards(no_docs).collect() == []
    sharding.write_shards(no_docs, str(tmp_path / "shards"))
    assert not list(tmp_path.glob("shards/shard=*"))
