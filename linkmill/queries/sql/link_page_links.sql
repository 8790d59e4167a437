-- The external links of the fetches that are link pages.
SELECT * FROM outbound_links
WHERE has_keyword
QUALIFY count(*) OVER (PARTITION BY row_no) >= 5
