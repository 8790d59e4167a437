SELECT source_domain, target_domain, count(*) AS n_links, count(DISTINCT source_url) AS n_urls,
       min(warc_date) AS first_seen, max(warc_date) AS last_seen
FROM outbound_links
GROUP BY ALL
