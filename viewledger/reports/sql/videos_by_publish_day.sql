SELECT run_date, channel_id, split_part(published_at, 'T', 1) AS publish_day,
       (row_number() OVER (PARTITION BY run_date, channel_id ORDER BY min(row_id)))::INT
           AS day_order,
       count(*) AS video_count,
       list(struct_pack(video_id, title, published_at) ORDER BY row_id) AS videos
FROM staged_videos
WHERE published_at IS NOT NULL
GROUP BY run_date, channel_id, publish_day
