WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, channel_id, page ORDER BY position) AS n
    FROM (${read_listing_responses})
), measured AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, channel_id, page ORDER BY position) AS n
    FROM (${read_statistics_responses})
)
SELECT run_date, channel_id, page, (n - 1)::INTEGER AS ordinal, listed.video_id, title,
       measured.video_id AS statistics_video_id, view_count, like_count, comment_count,
       duration_seconds, listed.video_id <> measured.video_id AS mispaired
FROM listed JOIN measured USING (run_date, channel_id, page, n)
