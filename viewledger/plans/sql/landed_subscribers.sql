-- The subscriber staging rows of every landed day.
SELECT run_date, channel_id, channel_name, run_date::VARCHAR AS snapshot_day, subscriber_count
FROM (${read_channel_responses})
WHERE requested_id IN (FROM tracked_channels)
