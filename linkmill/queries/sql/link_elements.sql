-- Every element of every page's link array.
SELECT * EXCLUDE (link),
       link ->> '$.path' AS path,
       link ->> '$.url' AS url,
       link ->> '$.text' AS link_text,
       link ->> '$.rel' AS rel,
       regexp_replace(regexp_replace(lower(link_text), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                      '[ \t\n\x0B\f\r]+', ' ', 'g') AS anchor
FROM (
    SELECT * EXCLUDE (links), unnest(links) AS link, generate_subscripts(links, 1) - 1 AS link_pos
    FROM fetched_pages
)
