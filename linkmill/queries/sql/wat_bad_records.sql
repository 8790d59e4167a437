SELECT record_id, segment_id, file_path,
       CASE WHEN document_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN header_type IS DISTINCT FROM 'OBJECT' THEN 'no_header'
            WHEN source_url IS NULL OR regexp_full_match(source_url, '[\s\x0B]*') THEN NULL
            WHEN fetch_type IS NULL THEN 'no_type'
            WHEN lower(fetch_type) = 'response' AND NOT is_valid THEN 'bad_url'
       END AS reason
FROM parsed_records
LEFT JOIN url_parts ON url = source_url
WHERE record_type = 'metadata' AND reason IS NOT NULL
