SELECT anchor, count(*) AS n_links, count(DISTINCT source_host) AS n_hosts,
       count(DISTINCT source_domain) AS n_domains
FROM outbound_links
WHERE anchor IS NOT NULL
GROUP BY anchor
HAVING count(*) > 5
