SELECT row_id, run_date, video_id, channel_id, channel_name, title, published_at, video_type,
       view_count, like_count, comment_count, duration_seconds
FROM staged_videos
