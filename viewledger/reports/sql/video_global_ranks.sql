WITH videos AS (
    SELECT video_id, max(view_count) AS view_count, max(like_count) AS like_count,
           max(comment_count) AS comment_count
    FROM video_stats GROUP BY ALL
)
SELECT *,
       if(view_count IS NULL, NULL, rank() OVER (ORDER BY view_count DESC NULLS LAST))
           AS rank_by_views,
       if(like_count IS NULL, NULL, rank() OVER (ORDER BY like_count DESC NULLS LAST))
           AS rank_by_likes,
       if(comment_count IS NULL, NULL, rank() OVER (ORDER BY comment_count DESC NULLS LAST))
           AS rank_by_comments
FROM videos
