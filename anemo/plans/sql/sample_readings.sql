SELECT device_id, bucket_start, reading_id, idx FROM (
  SELECT device_id, to_timestamp(floor(epoch(idx) / 300) * 300) AS bucket_start, reading_id, idx,
         row_number() OVER (PARTITION BY device_id, floor(epoch(idx) / 300) ORDER BY idx, reading_id) AS rn
  FROM raw_readings) WHERE rn = 1
