SELECT DISTINCT enqueued_at, to_timestamp((floor(epoch(enqueued_at) / 3600) + 1) * 3600) AS hour_end FROM hub_messages
