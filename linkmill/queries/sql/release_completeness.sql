SELECT release_id,
       count(DISTINCT segment_id) AS n_segments,
       count(DISTINCT line) FILTER (segment_id IS NOT NULL) AS n_files,
       count(segment_id) - n_files AS n_repeats,
       count(*) - count(segment_id) AS n_stray,
       n_segments = 100 AS is_complete
FROM manifest_entries
GROUP BY release_id
