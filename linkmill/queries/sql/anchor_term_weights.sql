WITH terms AS (
    SELECT target_domain, word, count(DISTINCT source_domain) AS tf
    FROM (
        SELECT target_domain, source_domain, unnest(string_split(anchor, ' ')) AS word
        FROM outbound_links
    )
    WHERE word <> ''
    GROUP BY ALL
)
SELECT target_domain, word, tf, count(*) OVER (PARTITION BY word) AS df,
       tf * ln(count(DISTINCT target_domain) OVER () / df) AS weight
FROM terms
