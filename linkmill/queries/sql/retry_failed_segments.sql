SELECT segment_id, run_mode, n_failures, if(n_links IS NULL, 'failed', 'done') AS status,
       coalesce(if(run_mode = 'anchor', n_anchor_lines, n_link_pages), 0) AS n_lines
FROM (
    SELECT segment_id, run_mode, count(DISTINCT logged_at) FILTER (status = 'failed') AS n_failures
    FROM segment_status
    WHERE run_mode IN ('anchor', 'link')
    GROUP BY ALL
    HAVING n_failures > 0 AND NOT bool_or(status = 'done')
)
LEFT JOIN segment_yields USING (segment_id)
