WITH titled AS (
    SELECT source_url AS url,
           regexp_replace(regexp_replace(lower(title), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          '[ \t\n\x0B\f\r]+', ' ', 'g') AS title
    FROM latest_fetches
    WHERE http_status = 200 AND title IS NOT NULL
), votes AS (
    SELECT DISTINCT url, titled.title, source_domain, anchor
    FROM outbound_links JOIN titled ON url = split_part(target_url, '#', 1)
    WHERE anchor <> ''
), said AS (
    SELECT *, list_contains(string_split(title, ' '), word) AS in_title
    FROM (SELECT *, unnest(string_split(anchor, ' ')) AS word FROM votes)
), missing AS (
    SELECT url, list(word ORDER BY n_domains DESC, word) AS words
    FROM (SELECT url, word, count(DISTINCT source_domain) AS n_domains
          FROM said WHERE NOT in_title GROUP BY ALL)
    GROUP BY url
)
SELECT url, title, count(DISTINCT (source_domain, anchor)) AS n_votes,
       count(DISTINCT (source_domain, anchor)) FILTER (in_title) AS n_matching,
       coalesce(any_value(words), []) AS missing_words
FROM said LEFT JOIN missing USING (url)
GROUP BY url, title
