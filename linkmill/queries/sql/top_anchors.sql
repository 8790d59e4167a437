SELECT release_id,
       row_number() OVER (PARTITION BY release_id ORDER BY n_hosts DESC, n_links DESC, anchor)::INT
           AS rank_no,
       anchor, n_hosts, n_links
FROM anchors_per_release
QUALIFY rank_no <= 100
