"""Extract surname lists from stored wiki pages (rows of `url` and `html`). No network requests are made."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.text import fold_case, null_if_empty, strip
from onomast.manifest import Manifest
from onomast.operators.chains import traverse_chains
from onomast.operators.frames import broadcast_if_small, evaluate_once, union_all
from onomast.operators.joins import skew_safe_lookup
from onomast.session import materialize

# Readers for paginated category listings tagged by origin, and for single-page listings combined with ranked lists.
ORIGIN_PAGES = "origin_pages"
RANKED_PAGES = "ranked_pages"
PAGE_READERS = (ORIGIN_PAGES, RANKED_PAGES)

# Regular expressions for the wiki's HTML.
LISTING_PATTERN = r'(?sU)<div id="mw-pages".*?</div>\s*</div>\s*</div>'
LISTED_ENTRY_PATTERN = r"<li><a[^>]*>([^<]+)</a>"
RANKED_ENTRY_PATTERN = r"<dd>(\d+)\.\s*<a[^>]*>([^<]+)</a>\s*([\d,]*)"
NEXT_PAGE_PATTERN = r'<a[^>]*href="([^"]*)"[^>]*>next page</a>'

# Prefixes of category entries that are articles about names rather than actual names.
NON_NAME_PREFIXES = ("list of ", "clan ", "category:")


def category_links(pages: DataFrame) -> DataFrame:
    """Extract the `raw_name` and `position` of each entry in a page's category listing."""
    return _explode_with_position(pages, _extract_listed_entries(), "raw_name")


def ranked_entries(pages: DataFrame) -> DataFrame:
    """Extract the `position`, `name`, `rank` and `count` of each entry in a page's ranked list."""
    rank, name, count = (
        F.regexp_extract("entry", RANKED_ENTRY_PATTERN, group) for group in (1, 2, 3)
    )
    return _explode_with_position(
        pages, F.regexp_extract_all("html", F.lit(RANKED_ENTRY_PATTERN), 0), "entry"
    ).select(
        "url",
        "position",
        strip(name).alias("name"),
        rank.try_cast("bigint").alias("rank"),
        null_if_empty(F.translate(count, ",", "")).try_cast("bigint").alias("count"),
    )


def follow_pagination(pages: DataFrame, targets: DataFrame, base_url: str) -> DataFrame:
    """Return the stored pages reachable from each category target via "next page" links, numbered by `page_no`.

    Links starting with a slash are prefixed with `base_url`. Targets with the same start URL share one traversal.
    """
    href = F.replace(
        F.get(F.regexp_extract_all("html", F.lit(NEXT_PAGE_PATTERN)), 0),
        F.lit("&amp;"),
        F.lit("&"),
    )
    host = F.when(F.col("href").startswith("/"), base_url).otherwise("")
    next_hrefs = pages.select("url", href.alias("href"))
    links = materialize(
        next_hrefs.select(
            F.col("url").alias("node"), F.concat(host, "href").alias("successor")
        )
    )
    start_urls = targets.where("page_type = 'category'").selectExpr(
        "target_id", "url AS start"
    )
    visits = skew_safe_lookup(
        traverse_chains(start_urls.select("start"), links),
        links,
        "node",
        spread_by="start",
    ).join(start_urls, "start")
    return visits.selectExpr(
        "target_id", "steps + 1 AS page_no", "node AS url", "successor AS next_url"
    )


def listed_names(
    pages: DataFrame,
    targets: DataFrame,
    manifest: Manifest,
    base_url: str,
    revisits: bool = True,
) -> DataFrame:
    """Extract the surnames listed under all category targets, with their page, position and origin tag.

    Origin sources read every page of a category; ranked sources read only the first. If `revisits` is false,
    visits to a page with the same source, tag and stop name are deduplicated, keeping the first.
    """
    sources = manifest.read_by(*PAGE_READERS)
    is_paginated = F.col("reader") == ORIGIN_PAGES
    categories = sources.attach(targets.where("page_type = 'category'"), "reader")
    visits = categories.where(~is_paginated).withColumn("page_no", F.lit(1))
    if sources.read_by(ORIGIN_PAGES):
        paginated_visits = follow_pagination(
            pages, categories.where(is_paginated), base_url
        ).drop("next_url")
        visits = visits.unionByName(
            paginated_visits.join(categories.drop("url"), "target_id")
        )

    visits = materialize(
        visits if revisits else _deduplicate_visits(visits, "target_id", "page_no")
    )
    entries = evaluate_once(
        _decoded_links(_filter_pages(pages, visits)), decoded=strip(F.col("text"))
    )
    text = F.col("decoded")
    name = F.when(text.endswith(")"), strip(F.substring_index(text, "(", 1))).otherwise(
        text
    )
    page_names = evaluate_once(
        entries.select("url", "position", name.alias("name")),
        folded=fold_case(F.col("name")),
    )
    names = page_names.join(
        visits.withColumn("folded_stop", fold_case(F.col("stop_name"))), "url"
    )

    casefolded_name = F.col("folded")
    is_non_name = (F.col("name") == "") | casefolded_name.rlike(
        rf"\A(?:{'|'.join(NON_NAME_PREFIXES)})"
    )
    is_stop_name = casefolded_name.eqNullSafe(F.col("folded_stop"))
    valid_names = names.where(~is_stop_name & ~(is_paginated & is_non_name))
    return valid_names.select(
        "target_id", "page_no", "position", "source_id", "name", "origin_tag"
    )


def origin_surnames(
    pages: DataFrame, targets: DataFrame, manifest: Manifest, base_url: str
) -> DataFrame:
    """Return one row per origin source and case-insensitive name, with its first spelling and tags in first-seen order."""
    names = listed_names(
        pages, targets, manifest.read_by(ORIGIN_PAGES), base_url, revisits=False
    )
    occurrence = F.struct("target_id", "page_no", "position", "name", "origin_tag")
    first_per_tag = names.groupBy(
        "source_id", F.upper("name").alias("key"), "origin_tag"
    ).agg(F.min(occurrence).alias("first"))
    merged = first_per_tag.groupBy("source_id", "key").agg(
        F.sort_array(F.collect_list("first")).alias("firsts")
    )
    return merged.selectExpr(
        "source_id",
        "firsts[0].name AS name",
        "array_join(firsts.origin_tag, ',') AS origin",
    )


def ranked_surnames(
    pages: DataFrame, targets: DataFrame, manifest: Manifest, base_url: str
) -> DataFrame:
    """Return one row per ranked source and case-insensitive name.

    Uses the name's first ranked entry, falling back to its first category entry.
    """
    sources = manifest.read_by(RANKED_PAGES)
    ranking_targets = targets.where(
        sources.selected & (F.col("page_type") == "ranking")
    )
    occurrence_cols = ["target_id", "position", "name", "origin_tag"]
    listed = listed_names(pages, targets, sources, base_url, revisits=False).withColumn(
        "listed", F.struct(*occurrence_cols)
    )
    entries = ranked_entries(_filter_pages(pages, ranking_targets)).join(
        _deduplicate_visits(ranking_targets, "target_id"), "url"
    )
    ranked = entries.withColumn("ranked", F.struct(*occurrence_cols, "rank", "count"))
    first_occurrences = (
        union_all([listed, ranked])
        .groupBy("source_id", F.upper("name"))
        .agg(F.min("listed").alias("listed"), F.min("ranked").alias("ranked"))
    )
    return first_occurrences.selectExpr(
        "source_id",
        "coalesce(ranked.name, listed.name) AS name",
        "ranked.rank",
        "ranked.count",
        "concat_ws(',', listed.origin_tag, ranked.origin_tag) AS origin",
    )


def _deduplicate_visits(visits: DataFrame, *order_cols: str) -> DataFrame:
    """Keep the first of otherwise identical visits by `order_cols`, to avoid join fan-out on frequently visited pages."""
    key_cols = visits.drop(*order_cols).columns
    return (
        visits.groupBy(*key_cols)
        .agg(F.min(F.struct(*order_cols)).alias("first"))
        .select(*key_cols, "first.*")
    )


def _explode_with_position(
    pages: DataFrame, matches: Column, output_col: str
) -> DataFrame:
    return pages.select("url", F.posexplode(matches)).selectExpr(
        "url", "pos + 1 AS position", f"col AS {output_col}"
    )


def _filter_pages(pages: DataFrame, urls: DataFrame) -> DataFrame:
    return pages.join(broadcast_if_small(urls.select("url")), "url", "left_semi")


def _extract_listed_entries() -> Column:
    return F.regexp_extract_all(
        F.regexp_extract("html", LISTING_PATTERN, 0), F.lit(LISTED_ENTRY_PATTERN)
    )


def _decoded_links(pages: DataFrame) -> DataFrame:
    """Extract the same entries as `category_links` into `text`, with HTML entities decoded.

    The UDF receives one row per page, containing only the entries with an ampersand.
    """

    @F.pandas_udf("array<string>")
    def unescape(entry_lists: pd.Series) -> pd.Series:
        return entry_lists.map(
            lambda texts: [html.unescape(text) for text in texts], na_action="ignore"
        )

    entries = (
        pages.select("url", _extract_listed_entries().alias("entries"))
        .withColumn(
            "encoded",
            F.array_distinct(F.filter("entries", lambda entry: entry.contains("&"))),
        )
        .withColumn("decoded", F.map_from_arrays("encoded", unescape("encoded")))
        # With a non-outer explode, Spark would run the regexes twice more per page just to check for entries.
        .select("url", "decoded", F.posexplode_outer("entries"))
        .where("pos IS NOT NULL")
    )
    return entries.selectExpr(
        "url", "pos + 1 AS position", "coalesce(decoded[col], col) AS text"
    )
