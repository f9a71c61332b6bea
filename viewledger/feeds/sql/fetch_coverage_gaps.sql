WITH calls AS (
    SELECT feed, run_date, channel_id, page, bool_or(reason IS NULL) AS usable
    FROM (${judged_responses})
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT run_date) FROM calls)) AS run_date, channel_id
    FROM tracked_channels
), coverage AS (
    SELECT run_date, channel_id,
           count(*) FILTER (c.feed = 'channel' AND c.usable) > 0 AS has_channel,
           count(*) FILTER (c.feed = 'listing' AND c.usable) AS listing_pages,
           count(*) FILTER (c.feed = 'listing' AND NOT c.usable) AS failed_pages,
           count(*) FILTER (c.feed = 'listing' AND c.usable AND s.feed IS NULL) AS unanswered_pages
    FROM expected
    LEFT JOIN calls c USING (run_date, channel_id)
    LEFT JOIN (FROM calls WHERE feed = 'statistics' AND usable) s USING (run_date, channel_id, page)
    GROUP BY ALL
)
SELECT * FROM coverage
WHERE NOT has_channel OR listing_pages = 0 OR failed_pages > 0 OR unanswered_pages > 0
