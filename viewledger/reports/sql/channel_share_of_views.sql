WITH totals AS (
    SELECT date_trunc('month', published_at)::DATE AS month_start, channel_id,
           sum(view_count)::BIGINT AS total_views
    FROM video_stats WHERE published_at IS NOT NULL AND view_count > 0 GROUP BY ALL
)
SELECT *, total_views / sum(total_views) OVER one_month AS view_share,
       sum(total_views) OVER (one_month ORDER BY total_views DESC) / sum(total_views) OVER one_month
           AS cumulative_share
FROM totals
WINDOW one_month AS (PARTITION BY month_start)
