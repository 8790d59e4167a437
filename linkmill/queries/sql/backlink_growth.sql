WITH edges AS (SELECT DISTINCT target_domain, source_domain, release_id FROM outbound_links)
SELECT target_domain, seen.release_id,
       count(DISTINCT source_domain)
           - count(DISTINCT source_domain) FILTER (edges.release_id < seen.release_id) AS n_new,
       count(DISTINCT source_domain) AS n_so_far
FROM (SELECT DISTINCT target_domain, release_id FROM edges) AS seen
JOIN edges USING (target_domain)
WHERE edges.release_id <= seen.release_id
GROUP BY target_domain, seen.release_id
HAVING n_new > 0
