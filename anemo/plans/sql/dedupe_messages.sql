SELECT device_id, message_id, body,
       min(enqueued_at) AS first_enqueued_at,
       arg_min(partition_id, (enqueued_at, partition_id, sequence_number)) AS first_partition_id,
       arg_min(sequence_number, (enqueued_at, partition_id, sequence_number)) AS first_sequence_number,
       count(*) AS deliveries, count(DISTINCT (partition_id, sequence_number)) AS distinct_deliveries
FROM hub_messages WHERE message_id IS NOT NULL GROUP BY device_id, message_id, body
