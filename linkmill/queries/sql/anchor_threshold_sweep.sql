WITH weights AS (
    SELECT 'links' AS basis, sum(n) AS weight FROM host_anchor_totals GROUP BY anchor
    UNION ALL
    SELECT 'hosts', count(*) FROM host_anchor_totals GROUP BY anchor
)
SELECT basis, threshold, count(*) FILTER (weight > threshold) AS n_anchors,
       coalesce(sum(weight) FILTER (weight > threshold), 0)::BIGINT AS kept_weight,
       kept_weight / nullif(sum(weight), 0) AS kept_share
FROM (
    SELECT basis, unnest([0, 1, 2, 5, 10, 100, 1000])::BIGINT AS threshold
    FROM (SELECT unnest(['links', 'hosts']) AS basis)
)
LEFT JOIN weights USING (basis)
GROUP BY basis, threshold
