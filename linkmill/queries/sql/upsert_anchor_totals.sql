SELECT key AS anchor, sum(n)::BIGINT AS n, count(DISTINCT segment_id) AS n_segments
FROM good_anchor_lines
GROUP BY key
