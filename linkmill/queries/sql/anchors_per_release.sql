SELECT release_id, anchor, count(DISTINCT source_host) AS n_hosts, count(*) AS n_links
FROM outbound_links
WHERE anchor <> ''
GROUP BY ALL
