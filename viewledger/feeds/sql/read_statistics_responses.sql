SELECT run_date, channel_id, page, position, video_id, counts[1] AS view_count,
       counts[2] AS like_count, counts[3] AS comment_count, duration_seconds,
       duration_seconds < 60 AS is_short
FROM (${statistics_items})
WHERE is_latest AND video_id IS NOT NULL AND has_statistics AND duration_text IS NOT NULL
