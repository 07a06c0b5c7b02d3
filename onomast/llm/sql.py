"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT DISTINCT doc.id, item.id::VARCHAR AS item_id, doc.start, doc.width
    FROM runs doc JOIN runs item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
), covered AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word FROM hits)
    GROUP BY id
), placed AS (
    SELECT is_item, id, row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM worded
), diagonals AS (
    SELECT doc.id, doc.place, item.row_no, doc.place - item.place AS shift,
        doc.place - row_number() OVER (PARTITION BY doc.id, item.row_no, shift ORDER BY doc.place) AS island
    FROM placed doc JOIN placed item ON doc.word = item.word AND item.is_item AND NOT doc.is_item
), longest AS (
    SELECT DISTINCT ON (id) id, count(*) AS longest_match, min(place) AS longest_start
    FROM diagonals
    GROUP BY id, row_no, shift, island
    ORDER BY longest_match DESC, longest_start
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce(longest_match, 0) AS longest_match, longest_start
FROM worded LEFT JOIN covered USING (id) LEFT JOIN longest USING (id)
WHERE NOT is_item
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
