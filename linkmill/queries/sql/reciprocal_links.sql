SELECT ab.source_domain AS domain_a, ab.target_domain AS domain_b,
       ab.n_links AS links_ab, ba.n_links AS links_ba,
       greatest(ab.first_seen, ba.first_seen) AS mutual_since
FROM domain_link_graph AS ab
JOIN domain_link_graph AS ba
    ON ab.source_domain = ba.target_domain AND ab.target_domain = ba.source_domain
WHERE ab.source_domain < ab.target_domain
