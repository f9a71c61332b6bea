-- The video staging rows of every landed day.
WITH measured AS (
    FROM (${read_statistics_responses})
    QUALIFY position = min(position) OVER (PARTITION BY run_date, channel_id, page, video_id)
)
SELECT l.run_date, video_id, c.channel_id, channel_name, title, published_at, video_type,
       view_count, like_count, comment_count, duration_seconds
FROM (${read_listing_responses}) l
JOIN measured USING (run_date, channel_id, page, video_id)
JOIN (${read_channel_responses}) c ON c.run_date = l.run_date AND c.requested_id = l.channel_id
WHERE l.channel_id IN (FROM tracked_channels) AND (${publication_instant}) >= l.run_date - 7
