SELECT record_id, source_url,
       (SELECT count(*) FROM link_elements AS link
        WHERE link.row_no = page.row_no AND path = 'A@/href' AND url IS NOT NULL) AS n_hyperlinks,
       (SELECT count(*) FROM outbound_links AS link WHERE link.row_no = page.row_no) AS n_external,
       (SELECT count(DISTINCT target_domain) FROM outbound_links AS link
        WHERE link.row_no = page.row_no) AS n_domains,
       has_keyword
FROM fetched_pages AS page
