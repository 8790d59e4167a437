SELECT anchor, count(*) FILTER (was_stored) AS hosts_before,
       count(*) FILTER (NOT was_stored) AS hosts_added, count(*) AS n_hosts
FROM (
    SELECT host, anchor, bool_or(is_stored) AS was_stored
    FROM (
        SELECT host, anchor, true AS is_stored FROM host_anchor_totals
        UNION ALL
        SELECT host, anchor, false FROM extract_host_anchor_counts
    )
    GROUP BY ALL
)
GROUP BY anchor
HAVING count(*) > 5
