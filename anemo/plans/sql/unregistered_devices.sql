SELECT device_id, count(*) AS rows, min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM hub_messages WHERE device_id NOT IN (SELECT device_id FROM stations WHERE device_id IS NOT NULL) GROUP BY device_id
