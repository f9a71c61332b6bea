WITH ages AS (
    SELECT channel_id, video_id, (run_date - published_at::DATE)::INTEGER AS age_days,
           max(view_count) AS views
    FROM (${valid_readings}) WHERE view_count >= 0 GROUP BY ALL
)
SELECT channel_id, a.age_days, count(*) AS videos, avg(a.views / w.views) AS mean_share,
       median(a.views / w.views) AS median_share
FROM ages a JOIN ages w USING (channel_id, video_id)
WHERE w.age_days = 6 AND w.views > 0 AND a.age_days BETWEEN 0 AND 6
GROUP BY ALL
