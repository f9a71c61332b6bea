SELECT 'videos' AS batch_kind, run_date, channel_id, channel_name, video_id, title, published_at,
       video_type, view_count, like_count, comment_count, duration_seconds
FROM (${landed_videos})
UNION ALL BY NAME
SELECT 'subscribers' AS batch_kind, * FROM (${landed_subscribers})
