WITH RECURSIVE redirects AS (
    SELECT source_url AS url, location
    FROM latest_fetches
    JOIN url_parts ON url = location
    WHERE http_status BETWEEN 300 AND 399 AND is_valid
), ends AS (
    SELECT url, location AS final_url, 1 AS hops
    FROM redirects
    WHERE location NOT IN (SELECT url FROM redirects)
    UNION ALL
    SELECT redirects.url, final_url, hops + 1 FROM redirects JOIN ends ON location = ends.url
)
SELECT url, final_url, hops, hops IS NULL AS is_loop,
       (SELECT count(*) FROM outbound_links WHERE target_url = redirects.url) AS n_links
FROM redirects
LEFT JOIN ends USING (url)
