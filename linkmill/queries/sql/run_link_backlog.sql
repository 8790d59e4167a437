SELECT segment_uri, segment_id, if(n_urls IS NULL, 'failed', 'done') AS status,
       coalesce(n_link_pages, 0) AS n_lines, coalesce(n_urls, 0) AS n_urls
FROM pending_entries
LEFT JOIN segment_yields USING (segment_id)
WHERE run_mode = 'link'
