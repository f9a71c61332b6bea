SELECT channel_id, video_id, min(run_date) FILTER (video_type = 'upcoming') AS announced_on,
       min(run_date) FILTER (video_type = 'live') AS live_on,
       min(run_date) FILTER (video_type = 'none') AS ended_on,
       last(video_type ORDER BY run_date, row_id) AS latest_type,
       last(duration_seconds ORDER BY run_date, row_id) AS duration_seconds,
       last(view_count ORDER BY run_date, row_id) AS view_count
FROM staged_videos
WHERE video_type IN ('none', 'live', 'upcoming')
GROUP BY channel_id, video_id
HAVING bool_or(video_type <> 'none')
