SELECT record_id, source_url, link_pos, url, link_text
FROM link_elements
WHERE path = 'A@/href' AND url IS NOT NULL
