SELECT source_table, segment_id, file_name, line,
       if(contains(line, chr(9)), 'bad_count', 'no_tab') AS reason
FROM count_lines
WHERE n IS NULL
