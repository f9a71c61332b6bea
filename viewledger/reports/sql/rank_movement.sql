WITH videos AS (
    SELECT run_date, channel_id, video_id, coalesce(max(view_count), 0) AS views
    FROM staged_videos GROUP BY ALL
), ranked AS (
    SELECT run_date, channel_id, sum(views)::BIGINT AS total_views,
           rank() OVER (PARTITION BY run_date ORDER BY sum(views) DESC) AS rank_by_views
    FROM videos GROUP BY run_date, channel_id
)
SELECT r.*, p.rank_by_views AS previous_rank, p.rank_by_views - r.rank_by_views AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.channel_id = r.channel_id AND p.run_date = r.run_date - 1
