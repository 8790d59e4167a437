-- One row per key of the good lines that carry hosts.
SELECT key, host, anchor, sum(n)::BIGINT AS n
FROM count_lines
WHERE source_table = 'host_anchor_lines' AND n IS NOT NULL
GROUP BY ALL
