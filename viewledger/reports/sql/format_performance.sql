WITH labelled AS (
    SELECT *, CASE WHEN duration_seconds < 60 THEN 'short'
                   WHEN duration_seconds >= 60 THEN 'long' ELSE 'unknown' END AS length_label,
           if(video_type IN ('none', 'live', 'upcoming'), video_type, 'unknown') AS type_label,
           coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS month_label,
           view_count > 0 AND like_count >= 0 AS has_likes,
           view_count > 0 AND comment_count >= 0 AS has_comments
    FROM video_stats
)
SELECT coalesce(length_label, 'all') AS length_class, coalesce(type_label, 'all') AS video_type,
       coalesce(month_label, 'all') AS publish_month, count(*) AS videos,
       count(DISTINCT channel_id) AS channels, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       sum(like_count) FILTER (has_likes) / sum(view_count) FILTER (has_likes) AS likes_per_view,
       sum(comment_count) FILTER (has_comments) / sum(view_count) FILTER (has_comments)
           AS comments_per_view
FROM labelled
GROUP BY CUBE (length_label, type_label, month_label)
HAVING videos > 0
