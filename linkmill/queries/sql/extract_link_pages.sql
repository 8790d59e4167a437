SELECT segment_id, source_url AS url FROM link_page_links GROUP BY row_no, segment_id, source_url
