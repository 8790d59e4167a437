SELECT ['segment', 'release', NULL, 'all'][grouping(release, segment) + 1] AS grain,
       coalesce(release, '*') AS release_id, coalesce(segment, '*') AS segment_id,
       count(DISTINCT row_no) AS n_records,
       count(DISTINCT row_no) FILTER (source_host IS NOT NULL) AS n_pages,
       count(link_pos) AS n_external,
       count(DISTINCT row_no) FILTER (is_link_page) AS n_link_pages,
       count(DISTINCT source_host) AS n_hosts,
       count(DISTINCT anchor) AS n_anchors
FROM (SELECT row_no, release_id AS release, segment_id AS segment FROM parsed_records)
LEFT JOIN (SELECT row_no, source_host FROM fetched_pages) USING (row_no)
LEFT JOIN (SELECT row_no, link_pos, anchor FROM outbound_links) USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, true AS is_link_page FROM link_page_links) USING (row_no)
GROUP BY ROLLUP (release, segment)
