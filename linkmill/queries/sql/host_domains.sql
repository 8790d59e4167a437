-- The registered domain of every host, by comparing it with each rule label by label.
WITH rule_texts AS (
    SELECT DISTINCT lower(regexp_extract(line, '^\S*')) AS rule FROM suffix_rules
), rules AS (
    SELECT starts_with(rule, '!') AS is_exception,
           list_reverse(string_split(regexp_replace(rule, '^!', ''), '.')) AS pattern
    FROM rule_texts
    WHERE rule <> '' AND NOT starts_with(rule, '//')
), names AS (
    SELECT DISTINCT host, regexp_replace(lower(host), '\.$', '') AS name,
           list_reverse(string_split(name, '.')) AS labels
    FROM url_parts
    WHERE is_valid
), suffixes AS (
    SELECT host, name, labels,
           coalesce(max(len(pattern) - 1) FILTER (is_exception), max(len(pattern)), 1) AS n_labels
    FROM names
    LEFT JOIN rules ON len(pattern) <= len(labels) AND list_bool_and(
        list_transform(pattern, lambda label, i: label = '*' OR label = labels[i]))
    GROUP BY ALL
)
SELECT host,
       CASE WHEN starts_with(name, '[') OR regexp_full_match(name, '[0-9]+(\.[0-9]+){3}') THEN name
            ELSE array_to_string(list_reverse(labels[1:n_labels + 1]), '.')
       END AS domain_name
FROM suffixes
