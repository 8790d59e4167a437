SELECT segment_id,
       replace(replace(replace(source_host, chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A')
           AS host,
       anchor, count(*) AS n
FROM outbound_links
WHERE anchor IS NOT NULL
GROUP BY ALL
