-- The four ranking measures of each channel that published from 2025-02-22 on.
SELECT channel_id, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
       (SELECT coalesce(max(subscriber_count), 0)::BIGINT FROM subscriber_log s
        WHERE s.channel_id = v.channel_id AND snapshot_date = DATE '2025-03-01') AS subscriber_count
FROM video_stats v
WHERE published_at >= DATE '2025-02-22'
GROUP BY channel_id
