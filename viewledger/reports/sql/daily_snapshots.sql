-- Each channel's greatest logged count for each day.
SELECT channel_id, snapshot_date, max(subscriber_count)::BIGINT AS subscriber_count
FROM subscriber_log WHERE subscriber_count IS NOT NULL GROUP BY ALL
