SELECT response_id, position, coalesce(video_id, 'N/A') AS video_label, title, published_at
FROM (${listing_items})
