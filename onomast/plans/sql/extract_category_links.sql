-- The entries of each page's category listing.
WITH listings AS (
    SELECT url, regexp_extract_all(
        regexp_extract(html, '(?s)<div id="mw-pages".*?</div>\s*</div>\s*</div>'), '<li><a[^>]*>([^<]+)</a>', 1
    ) AS entries
    FROM wiki_pages
)
SELECT url, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS raw_name FROM listings
