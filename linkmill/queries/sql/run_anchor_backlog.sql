SELECT segment_uri, segment_id, if(n_links IS NULL, 'failed', 'done') AS status,
       coalesce(n_anchor_lines, 0) AS n_lines, coalesce(n_links, 0) AS n_links
FROM pending_entries
LEFT JOIN segment_yields USING (segment_id)
WHERE run_mode = 'anchor'
