SELECT record_id, segment_id, warc_date, source_url, source_host, http_status,
       coalesce(len(links), 0) AS n_links
FROM fetched_pages
