SELECT coalesce(loaded.file_path, expected.file_path) AS file_path,
       CASE WHEN loaded.file_path IS NULL THEN 'missing'
            WHEN expected.file_path IS NULL THEN 'unlisted'
            ELSE 'loaded'
       END AS status,
       coalesce(n_ids, 0) AS n_records, coalesce(n_rows - n_ids, 0) AS n_copies
FROM (
    SELECT file_path, count(DISTINCT record_id) AS n_ids, count(*) AS n_rows
    FROM wat_records GROUP BY ALL
) AS loaded
FULL JOIN (
    SELECT DISTINCT regexp_replace(line, '/warc/([^/]+)\.gz$', '/wat/\1.wat.gz') AS file_path
    FROM manifest_entries
    WHERE segment_id IN (SELECT segment_id FROM wat_records)
) AS expected ON loaded.file_path = expected.file_path
