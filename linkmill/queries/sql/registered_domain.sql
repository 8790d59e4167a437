SELECT host, domain_name FROM host_domains WHERE host IN (SELECT host FROM split_urls)
