SELECT target_domain,
       row_number() OVER (PARTITION BY target_domain
                          ORDER BY n_domains DESC, n_links DESC, anchor)::INT AS rank_no,
       anchor, n_domains, n_links,
       n_links / sum(n_links) OVER (PARTITION BY target_domain) AS link_share
FROM (
    SELECT target_domain, anchor, count(DISTINCT source_domain) AS n_domains, count(*) AS n_links
    FROM outbound_links
    WHERE anchor IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
