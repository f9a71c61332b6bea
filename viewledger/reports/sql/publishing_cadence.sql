WITH videos AS (
    SELECT channel_id, video_id, min(published_at) AS moment
    FROM video_stats WHERE published_at < DATE '2025-03-02' GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('microsecond', lag(moment) OVER (PARTITION BY channel_id ORDER BY moment),
                        moment) / 3600e6 AS gap
    FROM videos
)
SELECT channel_id, count(moment) AS videos, count(DISTINCT moment::DATE) AS active_days,
       median(gap) AS median_gap_hours, max(gap) AS longest_gap_hours,
       (DATE '2025-03-01' - max(moment)::DATE)::INTEGER AS days_silent
FROM (SELECT DISTINCT channel_id FROM tracked_channels) LEFT JOIN gaps USING (channel_id)
GROUP BY channel_id
