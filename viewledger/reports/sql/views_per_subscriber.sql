WITH videos AS (
    SELECT channel_id, video_id, max(published_at)::DATE AS published_on,
           max(view_count) AS view_count
    FROM video_stats GROUP BY ALL
)
SELECT v.*, snapshot_date, subscriber_count,
       CASE WHEN subscriber_count > 0 THEN view_count / subscriber_count END AS views_per_subscriber
FROM videos v
ASOF LEFT JOIN (${daily_snapshots}) s
  ON s.channel_id = v.channel_id AND published_on >= snapshot_date
