-- Every URL that occurs anywhere in the records, split up.
WITH urls AS (
    SELECT unnest([target_uri, source_url, location]) AS url FROM parsed_records
    UNION
    SELECT unnest(links) ->> '$.url' FROM parsed_records
), matched AS (
    SELECT url, regexp_extract(
        regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '(?s)^(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#@:\[]+)(?::[0-9]*)?'
            || '((?:[/?][^#]*)?)(?:#.*)?$',
        ['host', 'path_query']) AS parts
    FROM urls
    WHERE url IS NOT NULL
)
SELECT url,
       parts.host <> '' AS is_valid,
       CASE WHEN is_valid THEN parts.host END AS host,
       CASE WHEN is_valid THEN parts.path_query END AS path_query
FROM matched
