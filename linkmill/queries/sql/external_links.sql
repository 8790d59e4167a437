SELECT record_id, segment_id, link_pos, source_url, source_host, source_domain,
       target_url, target_host, target_domain, anchor, nofollow
FROM outbound_links
