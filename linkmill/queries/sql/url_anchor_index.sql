WITH uses AS (
    SELECT DISTINCT split_part(target_url, '#', 1) AS url, anchor, source_host
    FROM outbound_links
    WHERE anchor <> ''
)
SELECT url, n_hosts, count(*) AS n_anchors, list(anchor ORDER BY n DESC, anchor)[1:20] AS anchors
FROM (SELECT url, anchor, count(*) AS n FROM uses GROUP BY ALL)
JOIN (SELECT url, count(DISTINCT source_host) AS n_hosts FROM uses GROUP BY ALL) USING (url)
GROUP BY url, n_hosts
