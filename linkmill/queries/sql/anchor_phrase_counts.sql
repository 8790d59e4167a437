SELECT array_to_string(words[start:start + n_words - 1], ' ') AS phrase, n_words,
       sum(n)::BIGINT AS n
FROM (
    SELECT *, unnest(range(1, len(words) - n_words + 2)) AS start
    FROM (
        SELECT n, list_filter(string_split(key, ' '), lambda word: word <> '') AS words,
               unnest([1, 2, 3]) AS n_words
        FROM good_anchor_lines
    )
)
GROUP BY ALL
HAVING sum(n) > 5
