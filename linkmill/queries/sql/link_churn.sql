WITH fetches AS (
    SELECT *,
           lag(record_id) OVER (PARTITION BY source_url ORDER BY warc_date, record_id) AS before_id
    FROM (
        SELECT DISTINCT record_id, source_url, warc_date FROM fetched_pages WHERE http_status = 200
    )
), sides AS (
    SELECT *, unnest([record_id, before_id]) AS side_id, unnest(['gained', 'lost']) AS change_kind
    FROM fetches
    WHERE before_id IS NOT NULL
)
SELECT sides.record_id, target_url, sides.source_url, sides.warc_date,
       min(change_kind) AS change_kind
FROM sides
JOIN outbound_links AS link ON link.record_id = side_id
GROUP BY ALL
HAVING count(DISTINCT change_kind) = 1
