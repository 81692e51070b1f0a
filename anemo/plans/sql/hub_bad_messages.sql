SELECT DISTINCT partition_id, sequence_number, device_id, enqueued_at,
  CASE WHEN regexp_full_match(body, '\s*') THEN 'empty'
       WHEN NOT coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT'), false) THEN 'malformed'
       ELSE 'not_reading' END AS reason
FROM hub_messages WHERE NOT coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'rec_time')), false)
