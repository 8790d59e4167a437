WITH wanted AS (
    SELECT split_part(regexp_replace(target_url, '[\x00-\x20]+$', ''), '#', 1) AS url,
           regexp_replace(lower(target_host), '\.$', '') AS host, source_domain
    FROM outbound_links
    WHERE NOT nofollow
), fetched AS (
    SELECT split_part(regexp_replace(source_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '#', 1)
               AS url
    FROM fetched_pages
), queued AS (
    SELECT url, min(host) AS host, count(DISTINCT source_domain) AS n_domains
    FROM wanted ANTI JOIN fetched USING (url)
    GROUP BY url
)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY n_domains DESC, url) AS queue_pos
FROM queued
