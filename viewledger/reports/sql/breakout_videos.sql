WITH videos AS (
    SELECT channel_id, video_id, max(published_at)::DATE AS published_on,
           max(view_count) AS view_count
    FROM video_stats WHERE published_at IS NOT NULL AND view_count >= 0 GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER earlier AS baseline_videos, sum(view_count) OVER earlier AS total
    FROM videos
    WINDOW earlier AS (PARTITION BY channel_id ORDER BY published_on
                       RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT * EXCLUDE (total), total / baseline_videos AS baseline_views,
       view_count / baseline_views AS lift
FROM compared
WHERE baseline_videos >= 5 AND total > 0 AND view_count::HUGEINT * baseline_videos >= 5 * total
