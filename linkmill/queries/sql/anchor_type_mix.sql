SELECT target_domain,
       count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'url') AS n_url,
       count(*) FILTER (kind = 'brand') AS n_brand, count(*) FILTER (kind = 'keyword') AS n_keyword,
       n_keyword / count(*) AS keyword_share
FROM (
    SELECT target_domain,
           CASE WHEN anchor = '' THEN 'empty'
                WHEN starts_with(anchor, 'http://') OR starts_with(anchor, 'https://')
                  OR starts_with(anchor, 'www.') OR contains(anchor, target_domain) THEN 'url'
                WHEN contains(anchor, split_part(target_domain, '.', 1)) THEN 'brand'
                ELSE 'keyword'
           END AS kind
    FROM outbound_links
    WHERE anchor IS NOT NULL
)
GROUP BY target_domain
