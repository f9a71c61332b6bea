WITH videos AS (
    SELECT DISTINCT ON (channel_id, video_id) * FROM video_stats
    WHERE view_count IS NOT NULL
    ORDER BY view_count DESC, like_count DESC NULLS LAST, comment_count DESC NULLS LAST
)
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id))::INT
           AS place,
       video_id, view_count, ${engagement_ratios}
FROM videos
QUALIFY place <= 10
