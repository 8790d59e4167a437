SELECT anchor, sum(votes)::BIGINT AS n_votes, count(*) AS n_targets,
       first(target_domain ORDER BY votes DESC, target_domain) AS top_domain,
       max(share) AS top_share, sum(share * log2(1 / share)) AS entropy
FROM (
    SELECT anchor, target_domain, count(DISTINCT source_domain) AS votes,
           votes / sum(votes) OVER (PARTITION BY anchor) AS share
    FROM outbound_links
    WHERE anchor <> ''
    GROUP BY anchor, target_domain
)
GROUP BY anchor
HAVING sum(votes) > 5
