WITH snapshots AS (${daily_snapshots}), calendar AS (
    SELECT channel_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM snapshots GROUP BY channel_id
)
SELECT c.*, b.subscriber_count AS last_known,
       (c.snapshot_date - b.snapshot_date)::INTEGER AS days_stale,
       last_known + (a.subscriber_count - last_known) * days_stale
           / greatest(a.snapshot_date - b.snapshot_date, 1) AS estimate
FROM calendar c
ASOF JOIN snapshots b ON b.channel_id = c.channel_id AND c.snapshot_date >= b.snapshot_date
ASOF JOIN snapshots a ON a.channel_id = c.channel_id AND c.snapshot_date <= a.snapshot_date
