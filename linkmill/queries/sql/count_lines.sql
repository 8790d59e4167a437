-- The lines of both count tables. n is null for a bad line.
SELECT *,
       regexp_replace(line, '\t[^\t]*$', '') AS key,
       try_cast(regexp_extract(line, '\t([+-]?[0-9]+)$', 1) AS INT) AS n,
       CASE WHEN contains(key, chr(9)) THEN split_part(key, chr(9), 1) END AS host,
       regexp_replace(key, '^[^\t]*\t', '') AS anchor
FROM (
    SELECT 'anchor_lines' AS source_table, segment_id, file_name, line FROM anchor_lines
    UNION ALL
    SELECT 'host_anchor_lines', segment_id, file_name, line FROM host_anchor_lines
)
