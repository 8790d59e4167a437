-- What extraction makes of each segment that has records.
SELECT segment_id,
       coalesce(n_anchor_lines, 0) AS n_anchor_lines, coalesce(n_links, 0)::BIGINT AS n_links,
       coalesce(n_link_pages, 0) AS n_link_pages, coalesce(n_urls, 0) AS n_urls,
       coalesce(n_bad, 0) AS n_bad
FROM (SELECT DISTINCT segment_id FROM wat_records)
LEFT JOIN (
    SELECT segment_id, count(*) AS n_anchor_lines, sum(n) AS n_links
    FROM extract_host_anchor_counts GROUP BY ALL
) USING (segment_id)
LEFT JOIN (
    SELECT segment_id, count(*) AS n_link_pages, count(DISTINCT url) AS n_urls
    FROM extract_link_pages GROUP BY ALL
) USING (segment_id)
LEFT JOIN (SELECT segment_id, count(*) AS n_bad FROM wat_bad_records GROUP BY ALL)
    USING (segment_id)
