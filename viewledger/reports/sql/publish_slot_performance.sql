WITH lifted AS (
    SELECT *, view_count / median(view_count::DOUBLE) OVER (PARTITION BY channel_id) AS lift
    FROM video_stats WHERE published_at IS NOT NULL AND view_count > 0
)
SELECT isodow(published_at)::INTEGER AS weekday_no, hour(published_at)::INTEGER AS hour_no,
       count(*) AS videos, count(DISTINCT channel_id) AS channels,
       median(view_count::DOUBLE) AS median_views, median(lift) AS median_lift
FROM lifted GROUP BY ALL
