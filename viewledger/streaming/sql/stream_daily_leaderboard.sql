WITH videos AS (
    SELECT run_date, channel_id, video_id, coalesce(max(view_count), 0) AS views,
           coalesce(max(like_count), 0) AS likes, coalesce(max(comment_count), 0) AS comments
    FROM staged_videos GROUP BY ALL
), totals AS (
    SELECT run_date, channel_id, sum(views)::BIGINT AS total_views,
           sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments
    FROM videos GROUP BY ALL
), averaged AS (
    SELECT *, (rank() OVER (PARTITION BY run_date ORDER BY total_views DESC)
               + rank() OVER (PARTITION BY run_date ORDER BY total_likes DESC)
               + rank() OVER (PARTITION BY run_date ORDER BY total_comments DESC)) / 3 AS mean_rank
    FROM totals
)
SELECT *, rank() OVER (PARTITION BY run_date ORDER BY mean_rank) AS place
FROM averaged
QUALIFY place <= 10
