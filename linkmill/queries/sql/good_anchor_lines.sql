SELECT segment_id, key, n FROM count_lines WHERE source_table = 'anchor_lines' AND n IS NOT NULL
