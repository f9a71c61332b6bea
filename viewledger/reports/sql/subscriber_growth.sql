WITH snapshots AS (${daily_snapshots})
SELECT s.*, s.subscriber_count - lag(s.subscriber_count) OVER in_time AS gained,
       (s.snapshot_date - lag(s.snapshot_date) OVER in_time)::INTEGER AS days_elapsed,
       (s.subscriber_count - w.subscriber_count) / w.subscriber_count AS growth_7d
FROM snapshots s
LEFT JOIN snapshots w
  ON w.channel_id = s.channel_id AND w.snapshot_date = s.snapshot_date - 7
  AND w.subscriber_count > 0
WINDOW in_time AS (PARTITION BY s.channel_id ORDER BY s.snapshot_date)
