SELECT path, line_no,
  CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
       WHEN NOT coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT'), false) THEN 'malformed'
       ELSE 'not_reading' END AS reason
FROM archive_lines WHERE NOT coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT' AND list_contains(json_keys(line), 'rec_time')), false)
