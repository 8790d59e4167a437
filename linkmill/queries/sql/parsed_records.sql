-- Every row of wat_records under a number of its own, with the parts of its JSON body.
WITH documents AS (
    SELECT row_number() OVER () AS row_no, *,
           CASE WHEN record_type = 'metadata' AND json_valid(body) THEN body::JSON END AS document
    FROM wat_records
)
SELECT * EXCLUDE (body, document),
       json_type(document) AS document_type,
       json_type(document, '$.Envelope."WARC-Header-Metadata"') AS header_type,
       document ->> '$.Envelope."WARC-Header-Metadata"."WARC-Type"' AS fetch_type,
       document ->> '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"' AS source_url,
       document ->> '$.Envelope."WARC-Header-Metadata"."WARC-IP-Address"' AS ip_address,
       document -> '$.Envelope."Payload-Metadata"."HTTP-Response-Metadata"' AS response,
       json_extract(response, '$."HTML-Metadata".Links[*]') AS links,
       response ->> '$."HTML-Metadata".Head.Title' AS title,
       response ->> '$.Headers.Location' AS location
FROM documents
