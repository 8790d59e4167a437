SELECT final_url, anchor, count(*) AS n_links, count(DISTINCT source_host) AS n_hosts
FROM outbound_links
JOIN resolve_redirects ON url = target_url
WHERE anchor IS NOT NULL AND NOT is_loop
GROUP BY final_url, anchor
