SELECT response_id, position, run_date, channel_id, video_id, title,
       (${publication_instant}) AS published_at, video_type
FROM (${listing_items})
WHERE video_id IS NOT NULL AND channel_id IN (FROM tracked_channels)
