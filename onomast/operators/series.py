"""Batch processing of name search requests.

Requests are deduplicated into distinct lookups, so a name that is requested many times is searched once.
A lookup is a `pattern` plus the optional filters `only_gender` and `only_country`, where null means no filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onomast.functions import patterns as like
from onomast.functions.text import fold_case, strip
from onomast.operators.dimensions import Dimensions
from onomast.operators.frames import broadcast_if_small, with_row_number
from onomast.operators.joins import fan_out_results, join_in_cells, skew_safe_lookup
from onomast.session import materialize
from onomast.tables import FORENAMES, NameKind


def match_names(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Join each row of `patterns` to the `names` that match its `pattern`. Both inputs must be distinct."""
    # Unlike `rlike`, `regexp_instr` reuses the compiled regex across consecutive rows with the same pattern.
    is_match = F.regexp_instr("folded", F.col("regex")) > 0
    return (
        find_candidate_pairs(patterns, names)
        .where(is_match)
        .select(*patterns.columns, "name")
    )


def find_candidate_pairs(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Return candidate pairs of a pattern, with its `regex`, and a case-`folded` name, using an n-gram index.

    The join key is a substring that every match must contain, plus the match length if the pattern fixes it. Each
    pattern is joined on its most selective key. A pattern with little literal text still has many candidates, so
    the pairs of a hot key are spread across many tasks.
    """
    pattern = F.col("pattern")
    size = F.col("size")
    length = F.col("length")
    text = F.col("text")

    def build_keys(substrings: Column, match_length: Column) -> Column:
        return F.transform(
            substrings,
            lambda gram: F.concat_ws(":", F.coalesce(match_length, F.lit(-1)), gram),
        )

    ngrams = F.flatten(
        F.transform("runs", lambda segment: like.char_ngrams(segment, size))
    )
    pattern_keys = F.array_distinct(
        build_keys(F.when(size.isNull(), F.col("runs")).otherwise(ngrams), length)
    )
    candidate_keys = materialize(
        patterns.withColumns(
            {
                "runs": like.extract_literal_segments(pattern),
                "length": like.fixed_match_length(pattern),
            }
        )
        .withColumn(
            "size",
            F.when(like.has_wildcard(pattern), like.choose_ngram_size(F.col("runs"))),
        )
        .select(
            *patterns.columns,
            "size",
            length.isNotNull().alias("fixed"),
            F.explode(pattern_keys).alias("key"),
        )
    )
    ngram_keys = [
        build_keys(
            like.char_ngrams(text, F.lit(spec.size)),
            length if spec.fixed else F.lit(None),
        )
        for spec in sorted(
            candidate_keys.select("size", "fixed").dropna().distinct().collect()
        )
    ]
    name_columns = {
        "text": like.add_boundary_markers(F.col("name")),
        "folded": fold_case(F.col("name")),
        "length": F.length("name"),
    }
    name_keys = F.array_distinct(
        F.concat(build_keys(F.array(text), length), *ngram_keys)
    )
    index = names.withColumns(name_columns).select(
        "name", "folded", F.explode(name_keys).alias("key")
    )
    required_keys = candidate_keys.select("key", F.lit(True).alias("wanted")).distinct()
    index = materialize(
        skew_safe_lookup(index, required_keys, "key", spread_by="name")
        .where("wanted")
        .drop("wanted")
    )

    key_counts = skew_safe_lookup(
        candidate_keys, index.groupBy("key").count(), "key", spread_by="pattern"
    )
    rarest_keys = materialize(
        key_counts.groupBy(*patterns.columns).agg(
            F.min(F.struct("count", "key")).key.alias("key")
        )
    )
    return join_in_cells(
        rarest_keys.withColumn("regex", like.pattern_to_regex(pattern)), index, "key"
    )


def name_series(
    requests: DataFrame, facts: DataFrame, kind: NameKind, dimensions: Dimensions
) -> DataFrame:
    """Return the facts matching each request for this `kind` of name, numbered by `position` (0 if none match)."""
    gender_columns = ["gender_code"] if kind.gendered else []
    queries = requests.where(F.col("endpoint") == kind.name).selectExpr(
        "request_id",
        "search_text AS pattern",
        f"{'gender_code' if kind.gendered else 'string(NULL)'} AS only_gender",
        "bigint(NULL) AS only_country",
    )
    order_by = ["country", "year", *gender_columns, "name"]
    return _match_facts(queries, facts, kind, dimensions, order_by).select(
        "request_id", "position", *order_by, "count"
    )


def compare_names(
    requests: DataFrame, facts: DataFrame, dimensions: Dimensions, default_country: str
) -> DataFrame:
    """Return the yearly data points for each comma-separated item of a compare request, in the request's country.

    An unknown or ambiguous country code is returned as given, with the corresponding `status`, and matches no facts.
    """
    country_code = F.explode(
        F.array_distinct(F.array("iso_alpha2", "subdivision_code"))
    ).alias("code")
    country_lookup = (
        dimensions.countries.select(country_code, "country_id", "name")
        .groupBy("code")
        .agg(
            F.count("*").alias("fits"),
            F.min("country_id").alias("country_id"),
            F.min("name").alias("label"),
        )
    )
    resolved = (
        requests.where("endpoint = 'compare'")
        .withColumn("code", F.coalesce("country_code", F.lit(default_country)))
        .join(broadcast_if_small(country_lookup), "code", "left")
    )
    is_resolved = F.col("fits") == 1
    item = strip(F.col("col"))
    queries = resolved.select("*", F.posexplode(F.split("search_text", ","))).select(
        "request_id",
        (F.col("pos") + 1).alias("item_no"),
        item.alias("item"),
        F.when(is_resolved, "ok")
        .when(F.col("fits") > 1, "ambiguous_country")
        .otherwise("unknown_country")
        .alias("status"),
        F.when(is_resolved, F.col("label")).otherwise(F.col("code")).alias("country"),
        F.when(is_resolved, item).alias("pattern"),
        F.lit(None).cast("string").alias("only_gender"),
        F.col("country_id").alias("only_country"),
    )
    results = _match_facts(
        queries, facts, FORENAMES, dimensions, ["year", "gender_code", "name"]
    )
    return results.selectExpr(
        "request_id",
        "item_no",
        "position AS point_no",
        "item",
        "status",
        "country",
        "year",
        "count",
    )


def _match_facts(
    queries: DataFrame,
    facts: DataFrame,
    kind: NameKind,
    dimensions: Dimensions,
    order_by: list[str],
) -> DataFrame:
    """Join each row of `queries` to its matching facts, adding the `order_by` columns, `count` and `position`."""
    lookup_columns = ["pattern", "only_gender", "only_country"]
    queries = queries.withColumn("pattern", fold_case(F.col("pattern")))
    queries = queries.withColumn(
        "lookup",
        F.to_json(
            F.array(*(F.col(column).cast("string") for column in lookup_columns))
        ),
    )
    lookups = queries.select("lookup", *lookup_columns).distinct()

    predicate = F.expr("only_country IS NULL OR only_country = country_id")
    if kind.gendered:
        predicate &= F.expr("only_gender IS NULL OR only_gender = gender_code")
    matched = match_names(
        lookups.where("pattern IS NOT NULL"), facts.select("name").distinct()
    )
    points = dimensions.label(facts.join(materialize(matched), "name")).where(predicate)
    numbered = with_row_number(
        points.select("lookup", *order_by, "count"), ["lookup"], order_by, "position"
    )
    results = fan_out_results(queries.drop(*lookup_columns), numbered, "lookup")
    return results.withColumn(
        "position", F.coalesce(F.col("position").cast("int"), F.lit(0))
    )


def series_documents(series: DataFrame) -> DataFrame:
    """Serialize `name_series` output as JSON: per request, a `series` that maps each country to its ordered points."""
    point_columns = [
        name
        for name in series.columns
        if name not in ("request_id", "position", "country")
    ]
    has_match = F.col("position") > 0
    document_prefix = _unclosed_json(
        F.struct("request_id", F.create_map().alias("series"))
    )
    country_prefix = F.when(
        has_match,
        F.substr(_unclosed_json(F.create_map("country", F.array())), F.lit(2)),
    )
    levels = [
        ("request_id", document_prefix, F.lit("}}")),
        ("country", country_prefix, F.when(has_match, "]")),
    ]
    return _json_fragments(
        series,
        ["position"],
        levels,
        F.when(has_match, F.to_json(F.struct(*point_columns))),
    )


def comparison_documents(comparisons: DataFrame) -> DataFrame:
    """Serialize `compare_names` output as JSON: per request, its `items` in order, each with its points."""
    document_prefix = _unclosed_json(
        F.struct("request_id", "status", "country", F.array().alias("items"))
    )
    item_prefix = _unclosed_json(F.struct("item_no", "item", F.array().alias("points")))
    levels = [
        ("request_id", document_prefix, F.lit("]}")),
        ("item_no", item_prefix, F.lit("]}")),
    ]
    point_json = F.when(F.col("point_no") > 0, F.to_json(F.struct("year", "count")))
    return _json_fragments(comparisons, ["item_no", "point_no"], levels, point_json)


def _unclosed_json(value: Column) -> Column:
    """Serialize an object whose last member is an empty collection, omitting the final two closing brackets."""
    return F.regexp_replace(F.to_json(value), r"..\z", "")


def _json_fragments(
    df: DataFrame,
    order_by: list[str],
    levels: list[tuple[str, Column, Column]],
    point_json: Column,
) -> DataFrame:
    """Return one JSON fragment (`piece`) per row. Concatenated, a partition's fragments form one line per request.

    The two nesting `levels`, document and section, are each a tuple of key column, prefix and suffix.
    Documents are never held in memory, so their size is unbounded.
    """
    window = Window.partitionBy("request_id").orderBy(*order_by)
    (request_key, document_prefix, document_suffix), (
        section_key,
        section_prefix,
        section_suffix,
    ) = levels
    is_first = F.lag(request_key).over(window).isNull()
    is_last = F.lead(request_key).over(window).isNull()
    is_section_start = is_first | (
        F.lag(section_key).over(window) != F.col(section_key)
    )
    is_section_end = is_last | (F.lead(section_key).over(window) != F.col(section_key))
    fragment = F.concat_ws(
        "",
        F.when(is_first, document_prefix).otherwise(","),
        F.when(is_section_start, section_prefix),
        point_json,
        F.when(is_section_end, section_suffix),
        F.when(is_last, document_suffix),
    )
    # The low 33 bits of this ID are the row index within the partition.
    has_previous_row = F.monotonically_increasing_id() % 2**33 > 0
    fragments = df.select(is_first.alias("first"), fragment.alias("piece")).withColumn(
        "after_another", has_previous_row
    )
    return fragments.select(
        F.concat_ws(
            "", F.expr(r"if(first AND after_another, '\n', NULL)"), "piece"
        ).alias("piece")
    )
