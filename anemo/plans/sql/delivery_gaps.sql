WITH deliveries AS (
  SELECT DISTINCT device_id, boot_id, partition_id, sequence_number,
    coalesce(CASE WHEN regexp_full_match(string_split(message_id, '_')[2], '[0-9]+') THEN TRY_CAST(string_split(message_id, '_')[2] AS BIGINT) END,
             CASE WHEN regexp_full_match(string_split(correlation_id, '_')[2], '[0-9]+') THEN TRY_CAST(string_split(correlation_id, '_')[2] AS BIGINT) END) AS seq
  FROM delivery_log
)
SELECT device_id, boot_id, count(DISTINCT seq) AS received, count(*) FILTER (seq IS NULL) AS unnumbered,
       coalesce(max(seq) + 1, 0) AS expected, coalesce(max(seq) + 1, 0) - count(DISTINCT seq) AS missing
FROM deliveries GROUP BY device_id, boot_id
