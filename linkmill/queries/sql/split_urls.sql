SELECT url, is_valid, host, path_query
FROM url_parts
WHERE url IN (SELECT target_uri FROM wat_records UNION SELECT url FROM page_links)
