SELECT link_text, anchor, count(*) AS n
FROM link_elements
WHERE path = 'A@/href' AND url IS NOT NULL AND link_text IS NOT NULL
GROUP BY ALL
