SELECT segment_id, run_mode, count(*) FILTER (kind = 'line') AS n_lines,
       CASE WHEN n_lines = count(*) THEN 'unlogged'
            WHEN bool_or(kind = 'done') THEN if(n_lines > 0, 'ok', 'no_output')
            ELSE if(n_lines > 0, 'leftover', 'failed')
       END AS verdict
FROM (
    SELECT segment_id, run_mode, if(status = 'done', 'done', 'tried') AS kind FROM segment_status
    UNION ALL
    SELECT segment_id, 'anchor', 'line' FROM host_anchor_lines
    UNION ALL
    SELECT segment_id, 'link', 'line' FROM link_page_lines
)
GROUP BY segment_id, run_mode
