SELECT source_host, target_domain, anchor, count(DISTINCT source_url) AS n_urls, host_urls
FROM outbound_links
JOIN (SELECT source_host, count(DISTINCT source_url) AS host_urls FROM fetched_pages GROUP BY ALL)
    USING (source_host)
WHERE anchor IS NOT NULL AND host_urls >= 5
GROUP BY source_host, target_domain, anchor, host_urls
HAVING 2 * n_urls >= host_urls
