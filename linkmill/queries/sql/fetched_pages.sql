-- The records that are pages, with all that is known about them.
SELECT row_no, record_id, release_id, segment_id, warc_date, source_url, ip_address, location,
       title, links, host AS source_host,
       contains(lower(path_query), 'resources') OR contains(lower(path_query), 'links')
           AS has_keyword,
       try_cast(regexp_extract(response ->> '$."Response-Message".Status', '^[0-9]{3}$') AS INT)
           AS http_status
FROM parsed_records
JOIN url_parts ON url = source_url
WHERE lower(fetch_type) = 'response' AND is_valid
