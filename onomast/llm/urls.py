"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.frames import ascii_lower, empty_if_null, add_prefix_sum
from onomast.llm.tasks import map_columns
from onomast.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_BYTES = 256 * 1024 * 1024
# Conservative estimates of trie memory per rule, and per host label or path segment.
_RULE_BYTES, _STEP_BYTES = 500, 200
_URL_PATTERN = "://([^/?#]*)([^?#]*)"

# Fields are in precedence order, so the greater of two matches wins.
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
RuleMatch = tuple[int, int, str, str]


class RuleTrie:
    """A trie of (host, path, verdict) rules. A lookup takes one step per label and segment, regardless of rule count.

    Nodes are integer ids. From the root, edges follow a host's labels from right to left; the `None` edge leads
    to that host's paths, whose edges are whole segments. A rule's last segment is matched as a prefix, so it is
    stored on its node, indexed by length.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._edges: dict[tuple[int, str | None], int] = {}
        self._endings: dict[int, dict[int, dict[str, RuleMatch]]] = {}
        for host, path, verdict in rules:
            *segments, last_segment = path.split("/")
            node = 0
            for edge in (*reversed(host.split(".")), None, *segments):
                node = self._edges.setdefault((node, edge), len(self._edges) + 1)
            matches_by_prefix = self._endings.setdefault(node, {}).setdefault(
                len(last_segment), {}
            )
            match = (len(host + path), len(host), verdict, host + path)
            matches_by_prefix[last_segment] = max(
                match, matches_by_prefix.get(last_segment, match)
            )

    def best(self, host: str, path: str) -> RuleMatch | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        return max(self._fitting(host, path.split("/")), default=None)

    def _fitting(self, host: str, segments: list[str]) -> Iterator[RuleMatch]:
        host_node = 0
        for label in reversed(host.split(".")):
            if (host_node := self._edges.get((host_node, label))) is None:
                return
            path_node = self._edges.get((host_node, None))
            for segment in segments:
                if path_node is None:
                    break
                for length, matches_by_prefix in self._endings.get(
                    path_node, {}
                ).items():
                    if segment[:length] in matches_by_prefix:
                        yield matches_by_prefix[segment[:length]]
                path_node = self._edges.get((path_node, segment))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best `rule` and its `verdict` for each row of `pages` (`page_id`, `url`).

    The host follows the first `://`, up to `/`, `?` or `#`, and is ASCII-lowercased; the path follows it, up to
    `?` or `#`. Both are empty if the URL is null or has no `://`. Each row is evaluated independently, regardless
    of its id and length, and empty input produces an empty result.

    `rules` has `host`, `path` (null is treated as empty) and `verdict`; rules without a host or a known verdict are
    ignored. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    wins, then the longer host, then block. If no rule matches, `rule` is null and the verdict is `default`.

    The rules are broadcast as a trie. If it would exceed `trie_bytes`, they are applied in several passes
    with one trie each.
    """
    url = empty_if_null("url")
    urls_df = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    for block_index, block in enumerate(_split_rules_into_blocks(rules, trie_bytes)):
        trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(block.collect()))
        match = map_columns(
            partial(_find_best_matches, trie=trie), _MATCH_TYPE, "host", "path"
        )
        if block_index:
            urls_df = materialize(urls_df)
            match = F.greatest("match", match)
        urls_df = urls_df.withColumn("match", match)
    verdict = F.coalesce("match.verdict", F.lit(default))
    return urls_df.select(
        "page_id", "host", "path", "match.rule", verdict.alias("verdict")
    )


def _split_rules_into_blocks(rules: DataFrame, trie_bytes: int) -> list[DataFrame]:
    """Split the valid rules into blocks whose tries exceed `trie_bytes` by at most one rule."""
    valid_df = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("host"),
        empty_if_null("path").alias("path"),
        "verdict",
    )
    rule_text = F.concat("host", "path")
    rule_bytes = (
        _RULE_BYTES
        + _STEP_BYTES * F.size(F.split(rule_text, "[./]"))
        + 2 * F.octet_length(rule_text)
    )
    total_bytes = valid_df.agg(F.sum(rule_bytes)).first()[0] or 0
    if total_bytes <= trie_bytes:
        return [valid_df]
    with_offsets = add_prefix_sum(
        valid_df.withColumn("size", rule_bytes), [], valid_df.columns, "size"
    )
    return [
        with_offsets.where(
            F.col("before").between(start, start + trie_bytes - 1)
        ).select(*valid_df.columns)
        for start in range(0, total_bytes, trie_bytes)
    ]


def _find_best_matches(hosts: pa.Array, paths: pa.Array, trie: Broadcast) -> pa.Array:
    return pa.array(
        list(map(trie.value.best, hosts.to_pylist(), paths.to_pylist())), _MATCH_TYPE
    )
