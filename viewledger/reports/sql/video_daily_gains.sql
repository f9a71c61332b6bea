WITH readings AS (
    SELECT DISTINCT ON (video_id, run_date) * FROM staged_videos
    ORDER BY view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
)
SELECT video_id, run_date, view_count, (run_date - lag(run_date) OVER in_time)::INT AS days_elapsed,
       view_count - lag(view_count) OVER in_time AS views_gained,
       like_count - lag(like_count) OVER in_time AS likes_gained,
       comment_count - lag(comment_count) OVER in_time AS comments_gained
FROM readings
WINDOW in_time AS (PARTITION BY video_id ORDER BY run_date)
