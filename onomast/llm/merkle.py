"""Build a Merkle manifest of a corpus: a single root digest and an inclusion proof for each document.

Each language has its own tree with one leaf per document. The roots of those trees (subroots) are the leaves of
the corpus tree. Nodes are content-addressed: a record stores its digest and its children's digests, but no position.
A leaf is located by traversing from the root, with each digit of its rank selecting a child. The siblings along
that path, ordered bottom-up, form its proof. Requests with a common rank prefix are deduplicated at each level, so
the root is looked up once rather than once per document.

Digests are lowercase hex SHA-256. A node's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.folders import Folder
from onomast.operators.frames import with_row_number, union_all
from onomast.operators.joins import skew_safe_lookup
from onomast.session import run_in_parallel, materialize, scratch_scope

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Each node has up to eight children, so each digit of a rank is three bits.
DIGIT_BITS = 3
PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"

_LANGUAGES, _CORPUS = "languages", "corpus"
_SCHEMAS = {
    "leaves": "doc_id bigint, tree struct<lang: string>, rank bigint, digest string",
    "subroots": "tree struct<lang: string>, rank bigint, digest string, height int",
    "nodes": "digest string, children array<string>",
    "root": "digest string, height int",
}


@dataclass(frozen=True)
class MerkleManifest:
    """The `leaves`, `subroots`, `nodes` and `root` tables under `folder`. Complete once `root` is written."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name.partition("/")[0]]).parquet(
            f"{self.folder}/{name}"
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    @property
    def root(self) -> str | None:
        """The root digest of the corpus, or None if the corpus is empty."""
        row = self.read("root").first()
        return row.digest if row else None


def leaf_digest(docs: DataFrame) -> Column:
    """Hash a row's `LEAF_FIELDS`, encoding each as `<byte length>:<value>`, or as `-` if null."""
    values = (docs[name].cast("string") for name in LEAF_FIELDS)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def write_manifest(docs: DataFrame, folder: str) -> MerkleManifest:
    """Write the manifest of `docs` to a new `folder`. Texts are hashed in full, map-side, and never shuffled.

    Within a language, leaves are sorted by id (nulls last), then by digest. Subroots are sorted bytewise by language
    (nulls first). Every row becomes a leaf, including duplicates, and null is distinct from the empty string. A tree
    with a single leaf or subroot uses that digest as its root. Empty input has no root.
    """
    manifest = MerkleManifest(docs.sparkSession, Folder(docs.sparkSession, folder).uri)
    with scratch_scope(docs.sparkSession):
        tree = F.struct(docs["lang"].cast("string").alias("lang")).alias("tree")
        hashed = materialize(
            docs.select(
                docs["doc_id"].cast("long"), tree, leaf_digest(docs).alias("digest")
            )
        )
        leaves = manifest.write(
            "leaves",
            _add_rank(hashed, ["tree"], [F.asc_nulls_last("doc_id"), "digest"]),
        )
        subroots = manifest.write(
            "subroots",
            _add_rank(_build_trees(manifest, _LANGUAGES, leaves), [], ["tree"]),
        )
        root = _build_trees(
            manifest, _CORPUS, materialize(subroots.withColumn("tree", F.lit(_CORPUS)))
        )
        manifest.write("root", root.select("digest", "height"))
    return manifest


def build_inclusion_proofs(manifest: MerkleManifest, requests: DataFrame) -> DataFrame:
    """Add `leaf`, `subroot` and `proof` columns to `requests`, which identify leaves by `tree` and `rank`.

    A proof has one step per level, from leaf to root, holding the node's zero-based `position` and its `siblings`.
    Duplicate requests get the same result. `requests` is scanned once per level.
    """
    requested = manifest.read("subroots").join(
        requests.select("tree").distinct(), "tree"
    )
    languages = requested.select(
        F.lit(_CORPUS).alias("tree"), "rank", F.struct("tree", "height").alias("below")
    )
    root = manifest.read("root").withColumns(
        {"tree": F.lit(_CORPUS), "path": F.array().cast(PROOF_SCHEMA)}
    )
    # Materialize both sides, or Spark would constant-fold the join key and fall back to a nested loop join.
    corpus_paths = _traverse_to_leaves(
        manifest, _CORPUS, materialize(root), materialize(languages)
    )
    subroots = materialize(corpus_paths.select("below.*", "digest", "path"))
    leaf_paths = _traverse_to_leaves(manifest, _LANGUAGES, subroots, requests)
    proof_cols = [
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.reverse("path").alias("proof"),
    ]
    return leaf_paths.select(*requests.columns, *proof_cols)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a `leaf` digest and its inclusion `proof`."""

    def compute_parent_digest(digest: Column, step: Column) -> Column:
        return _node_digest(F.array_insert(step.siblings, step.position + 1, digest))

    return F.aggregate(proof, leaf, compute_parent_digest)


def verify_documents(manifest: MerkleManifest, docs: DataFrame) -> DataFrame:
    """Verify each row of `docs` against the manifest.

    Returns `doc_id`, the manifest's `leaf`, `subroot`, `root` and `proof`, plus `folded_root` and `verified`.
    `folded_root` is recomputed from the row's current content, and `verified` is true if it equals `root`. Rows are
    matched to leaves by id (null-safe). If several leaves share the id, one with the same digest is preferred,
    otherwise the first. Rows whose id is not in the manifest get nulls and fail verification. Empty input returns
    an empty result.
    """
    leaves = manifest.read("leaves").withColumn("id", F.struct("doc_id"))
    first_leaf = F.min(F.struct("tree", "rank"))
    id_key = F.struct(docs["doc_id"].cast("long").alias("doc_id")).alias("id")
    by_id, doc_digests = run_in_parallel(
        manifest.spark,
        lambda: materialize(
            leaves.groupBy("id").agg(
                first_leaf.alias("of_id"), F.count("*").alias("leaves")
            )
        ),
        lambda: materialize(docs.select(id_key, leaf_digest(docs).alias("claimed"))),
    )
    duplicates = leaves.join(by_id.where(F.col("leaves") > 1), "id", "left_semi")
    by_digest = materialize(
        duplicates.groupBy(F.col("digest").alias("claimed")).agg(
            first_leaf.alias("of_digest")
        )
    )
    joined = skew_safe_lookup(
        doc_digests.join(by_id, "id", "left"), by_digest, "claimed", spread_by="id"
    )
    leaf = F.coalesce("of_digest", "of_id")
    requests = materialize(
        joined.select(
            "id.doc_id", "claimed", leaf.tree.alias("tree"), leaf.rank.alias("rank")
        )
    )

    has_leaf = F.col("rank").isNotNull()
    proofs = union_all(
        [
            build_inclusion_proofs(manifest, requests.where(has_leaf)),
            requests.where(~has_leaf),
        ]
    )
    root = F.lit(manifest.root).cast("string").alias("root")
    computed_root = compute_root_from_proof("claimed", "proof").alias("folded_root")
    result = proofs.select("doc_id", "leaf", "subroot", root, "proof", computed_root)
    return result.withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def _node_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _level_path(tier: str, height: int) -> str:
    return f"nodes/tier={tier}/level={height}"


def _add_rank(
    df: DataFrame, partition_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    return with_row_number(df, partition_by, order_by, "rank").withColumn(
        "rank", F.col("rank") - 1
    )


def _build_trees(manifest: MerkleManifest, tier: str, leaves: DataFrame) -> DataFrame:
    """Build and write the internal nodes level by level. Return the root `digest` and `height` of each `tree`."""
    max_rank = F.max("rank")
    num_digits = F.when(
        max_rank > 0, F.length(F.conv(max_rank, 10, 1 << DIGIT_BITS))
    ).otherwise(0)
    heights = materialize(leaves.groupBy("tree").agg(num_digits.alias("height")))
    levels = [leaves]
    for height in range(1, _max_tree_height(heights) + 1):
        by_parent = levels[-1].groupBy(
            "tree", F.shiftright("rank", DIGIT_BITS).alias("run")
        )
        parents = by_parent.agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).digest.alias(
                "children"
            )
        )
        nodes = skew_safe_lookup(parents, heights, "tree", spread_by="run").where(
            F.col("height") >= height
        )
        digest = _node_digest(F.col("children")).alias("digest")
        levels.append(
            materialize(
                nodes.select("tree", F.col("run").alias("rank"), digest, "children")
            )
        )

    def write_level(height: int) -> None:
        manifest.write(
            _level_path(tier, height),
            levels[height].select("digest", "children").distinct(),
        )

    run_in_parallel(
        manifest.spark,
        *(
            lambda height=height: write_level(height)
            for height in range(1, len(levels))
        ),
    )
    leftmost_nodes = union_all(
        level.where(F.col("rank") == 0).select(
            "tree", "digest", F.lit(height).alias("height")
        )
        for height, level in enumerate(levels)
    )
    return leftmost_nodes.join(heights, ["tree", "height"], "left_semi")


def _traverse_to_leaves(
    manifest: MerkleManifest, tier: str, roots: DataFrame, requests: DataFrame
) -> DataFrame:
    """Traverse from `roots` to each requested leaf, returning its `digest` and appending each step to `path`."""
    roots = roots.select(
        "tree",
        "height",
        "digest",
        "path",
        F.col("digest").alias("top"),
        F.lit(0).alias("parent"),
    )

    def get_roots(height: int) -> DataFrame:
        return roots.where(F.col("height") == height).drop("height")

    def descend(nodes: DataFrame, height: int, targets: DataFrame) -> DataFrame:
        expanded = nodes.join(manifest.read(_level_path(tier, height)), "digest")
        joined = targets.withColumn("parent", F.shiftright("rank", DIGIT_BITS)).join(
            expanded, ["tree", "parent"]
        )
        digit = (F.col("rank") % (1 << DIGIT_BITS)).cast("int")
        siblings = F.filter("children", lambda _, position: position != digit)
        path = F.concat(
            "path",
            F.array(F.struct(digit.alias("position"), siblings.alias("siblings"))),
        )
        return joined.select(
            *targets.columns,
            "top",
            F.get("children", digit).alias("digest"),
            path.alias("path"),
        )

    max_height = _max_tree_height(roots)
    singletons, nodes = requests.where(F.col("rank") == 0).join(
        get_roots(0).drop("parent"), "tree"
    ), get_roots(max_height)
    for height in range(max_height, 1, -1):
        prefixes = requests.select(
            "tree", F.shiftright("rank", DIGIT_BITS * (height - 1)).alias("rank")
        ).distinct()
        nodes = (
            descend(nodes, height, prefixes)
            .withColumnRenamed("rank", "parent")
            .unionByName(get_roots(height - 1))
        )
    return (
        descend(nodes, 1, requests).unionByName(singletons)
        if max_height
        else singletons
    )


def _max_tree_height(trees: DataFrame) -> int:
    return trees.agg(F.max("height")).first()[0] or 0
