WITH readings AS (${valid_readings}), earliest AS (
    SELECT DISTINCT ON (video_id) * FROM readings ORDER BY run_date, row_id
), fresh AS (
    SELECT DISTINCT ON (video_id) * FROM readings
    WHERE published_at >= run_date - 7
    ORDER BY run_date DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST
), counted AS (
    FROM fresh UNION ALL FROM earliest ANTI JOIN fresh USING (video_id)
)
SELECT video_id, e.channel_id, e.channel_name, e.title, e.published_at, e.video_type, c.view_count,
       c.like_count, c.comment_count, e.duration_seconds, c.run_date AS updated_on,
       e.run_date AS inserted_on
FROM earliest e JOIN counted c USING (video_id)
