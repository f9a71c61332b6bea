SELECT run_date, channel_id, page, position, video_id, title, published_at, video_type
FROM (${listing_items})
WHERE is_latest AND video_id IS NOT NULL
