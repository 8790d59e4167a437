-- Manifest lines with their segment, which is null for a stray line.
SELECT release_id, line,
       nullif(regexp_extract(line, '^crawl-data/[^/]+/segments/([^/]+)/warc/[^/]+\.warc\.gz$', 1),
              '') AS segment_id
FROM manifest_lines
