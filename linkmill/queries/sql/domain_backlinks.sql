SELECT target_domain, count(*) AS n_links, count(*) FILTER (nofollow) AS n_nofollow,
       count(DISTINCT source_url) AS n_urls, count(DISTINCT source_host) AS n_hosts,
       count(DISTINCT source_domain) AS n_domains,
       count(DISTINCT nullif(regexp_extract(ip_address, '^(\d+\.\d+\.\d+)\.\d+$', 1), ''))
           AS n_subnets
FROM outbound_links
GROUP BY target_domain
