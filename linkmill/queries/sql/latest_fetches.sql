-- One copy of each URL's newest fetch.
SELECT *, min(warc_date) OVER (PARTITION BY source_url) AS first_seen
FROM fetched_pages
QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY warc_date DESC, record_id DESC) = 1
