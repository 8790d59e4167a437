SELECT releases.release_id, anchor,
       coalesce(max(n_hosts) FILTER (used.release_id = predecessor), 0) AS hosts_before,
       coalesce(max(n_hosts) FILTER (used.release_id = releases.release_id), 0) AS hosts_now,
       hosts_now / nullif(hosts_before, 0) AS growth
FROM (
    SELECT release_id, lag(release_id) OVER (ORDER BY release_id) AS predecessor
    FROM (SELECT DISTINCT release_id FROM wat_records)
) AS releases
JOIN anchors_per_release AS used ON used.release_id IN (releases.release_id, predecessor)
WHERE predecessor IS NOT NULL
GROUP BY releases.release_id, anchor
HAVING max(n_hosts) >= 2
