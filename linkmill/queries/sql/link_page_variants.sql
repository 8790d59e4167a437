SELECT regexp_replace(lower(parts.host), '^www\.', '') || rtrim(parts.path_query, '/') AS page_key,
       first(line ORDER BY n DESC, line) AS url, count(*) AS n_variants, sum(n)::BIGINT AS n_lines
FROM (
    SELECT line, count(*) AS n, regexp_extract(
        regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '(?s)^(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#@:\[]+)(?::[0-9]*)?'
            || '((?:[/?][^#]*)?)(?:#.*)?$',
        ['host', 'path_query']) AS parts
    FROM link_page_lines
    GROUP BY line
)
WHERE parts.host <> ''
GROUP BY page_key
