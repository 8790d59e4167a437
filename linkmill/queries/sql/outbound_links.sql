-- The external links, with all that is known about them and their pages.
SELECT link.* EXCLUDE (url), link.url AS target_url, parts.host AS target_host,
       source.domain_name AS source_domain, target.domain_name AS target_domain,
       coalesce(list_contains(regexp_split_to_array(lower(rel), '[ \t\n\x0B\f\r]'), 'nofollow'),
                false) AS nofollow
FROM link_elements AS link
JOIN url_parts AS parts ON parts.url = link.url
JOIN host_domains AS source ON source.host = link.source_host
JOIN host_domains AS target ON target.host = parts.host
WHERE path = 'A@/href' AND starts_with(link.url, 'http')
  AND source.domain_name <> target.domain_name
