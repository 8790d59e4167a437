SELECT link.segment_id,
       CASE WHEN link.path IS DISTINCT FROM 'A@/href' THEN 'not_hyperlink'
            WHEN link.url IS NULL THEN 'no_url'
            WHEN NOT starts_with(link.url, 'http') THEN 'not_absolute'
            WHEN NOT is_valid THEN 'bad_url'
            WHEN target_domain IS NULL THEN 'internal'
            WHEN link.link_text IS NULL THEN 'no_text'
            ELSE 'counted'
       END AS outcome,
       count(*) AS n
FROM link_elements AS link
LEFT JOIN url_parts USING (url)
LEFT JOIN outbound_links USING (row_no, link_pos)
GROUP BY ALL
