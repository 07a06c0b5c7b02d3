-- The pages that each category reaches, one link at a time.
WITH RECURSIVE links AS (
    SELECT url, regexp_replace(
        replace(regexp_extract_all(html, '<a[^>]*href="([^"]*)"[^>]*>next page</a>', 1)[1], '&amp;', '&'),
        '^/', 'https://wiki.example/'
    ) AS next_url
    FROM wiki_pages
), visits AS (
    SELECT target_id, 1 AS page_no, url, next_url, [url] AS seen
    FROM scrape_targets JOIN links USING (url)
    WHERE page_type = 'category'
    UNION ALL
    SELECT target_id, page_no + 1, l.url, l.next_url, list_append(seen, l.url)
    FROM visits v JOIN links l ON l.url = v.next_url
    WHERE NOT list_contains(seen, l.url)
)
SELECT target_id, page_no, url, next_url FROM visits
