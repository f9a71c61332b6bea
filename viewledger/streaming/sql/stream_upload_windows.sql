WITH windowed AS (
    SELECT *, published_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM (${valid_readings})
)
SELECT channel_id, window_start, count(DISTINCT video_id) AS videos,
       max(published_at) AS last_published_at
FROM windowed GROUP BY ALL
