SELECT target_domain, count(DISTINCT source_url) AS n_pages,
       count(DISTINCT source_domain) AS n_domains,
       first(anchor ORDER BY n_using DESC, anchor) FILTER (anchor <> '') AS top_anchor
FROM (
    SELECT *, count(DISTINCT source_url) OVER (PARTITION BY target_domain, anchor) AS n_using
    FROM link_page_links
)
GROUP BY target_domain
