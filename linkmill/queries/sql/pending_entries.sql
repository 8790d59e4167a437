-- The entries of the segment list that a mode has not tried.
SELECT run_mode, segment_uri, segment_id, line_no
FROM (
    SELECT unnest(['anchor', 'link']) AS run_mode, line AS segment_uri, line_no,
           nullif(regexp_extract(line, 'segments/(.+)/', 1), '') AS segment_id
    FROM (SELECT line, max(line_no) AS line_no FROM segment_list WHERE line <> '' GROUP BY line)
)
ANTI JOIN segment_status USING (segment_id, run_mode)
