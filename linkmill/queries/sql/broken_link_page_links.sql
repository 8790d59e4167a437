SELECT DISTINCT link.source_url, target_url, target.http_status, target.warc_date AS checked_at
FROM link_page_links AS link
JOIN latest_fetches AS target ON target.source_url = target_url
WHERE link.row_no IN (SELECT row_no FROM latest_fetches) AND target.http_status >= 400
