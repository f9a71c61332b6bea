WITH channels AS (${read_channel_responses}), measured AS (${read_statistics_responses})
SELECT run_date,
       CASE WHEN channel_id NOT IN (FROM tracked_channels) THEN 'untracked_channel'
            WHEN (run_date, channel_id) NOT IN (SELECT (run_date, requested_id) FROM channels)
            THEN 'no_channel_response'
            WHEN instant IS NULL THEN 'bad_published_at'
            WHEN instant < run_date - 7 THEN 'too_old'
            WHEN (run_date, channel_id, page, video_id)
                 NOT IN (SELECT (run_date, channel_id, page, video_id) FROM measured)
            THEN 'no_statistics'
            ELSE 'staged' END AS outcome,
       count(*) AS videos, count(DISTINCT channel_id) AS channels
FROM (SELECT *, (${publication_instant}) AS instant FROM (${read_listing_responses}))
GROUP BY run_date, outcome
