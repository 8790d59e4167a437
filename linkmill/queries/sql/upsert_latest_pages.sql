SELECT source_url, record_id, warc_date, http_status,
       (SELECT count(*) FROM outbound_links AS link WHERE link.row_no = page.row_no) AS n_external,
       first_seen
FROM latest_fetches AS page
