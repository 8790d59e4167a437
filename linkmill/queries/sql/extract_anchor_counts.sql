SELECT segment_id, anchor, count(*) AS n FROM outbound_links WHERE anchor IS NOT NULL GROUP BY ALL
