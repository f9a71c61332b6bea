WITH snapshots AS (${daily_snapshots}), positive AS (FROM snapshots WHERE subscriber_count > 0)
SELECT s.*, b.subscriber_count AS previous_count, a.subscriber_count AS next_count,
       CASE WHEN 2 * s.subscriber_count < least(previous_count, next_count) THEN 'dip'
            WHEN s.subscriber_count > 2 * greatest(previous_count, next_count) THEN 'spike'
       END AS glitch
FROM snapshots s
ASOF JOIN positive b ON b.channel_id = s.channel_id AND s.snapshot_date > b.snapshot_date
ASOF JOIN positive a ON a.channel_id = s.channel_id AND s.snapshot_date < a.snapshot_date
WHERE glitch IS NOT NULL
