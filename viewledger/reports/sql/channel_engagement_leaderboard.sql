WITH channels AS (
    SELECT channel_id, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
           sum(like_count) / total_views AS likes_per_view,
           sum(comment_count) / total_views AS comments_per_view
    FROM video_stats WHERE view_count > 0 AND like_count >= 0 AND comment_count >= 0
    GROUP BY channel_id
)
SELECT *, rank() OVER (ORDER BY likes_per_view DESC) AS rank_by_likes_per_view,
       rank() OVER (ORDER BY comments_per_view DESC) AS rank_by_comments_per_view
FROM channels
