WITH checks AS (
    SELECT feed, response_id, position,
           unnest([CASE WHEN video_id IS NULL THEN 'no_id' END,
                   CASE WHEN (${publication_instant}) IS NULL THEN 'bad_published_at' END])
                       AS reason
    FROM (${listing_items})
    UNION ALL
    SELECT feed, response_id, position,
           unnest([CASE WHEN video_id IS NULL THEN 'no_id' END,
                   CASE WHEN NOT has_statistics THEN 'no_statistics' END,
                   CASE WHEN duration_text IS NULL THEN 'no_duration'
                        WHEN duration_seconds IS NULL THEN 'bad_duration' END,
                   CASE WHEN list_count(counts) < 3 THEN 'bad_count' END])
    FROM (${statistics_items})
)
SELECT * FROM checks WHERE reason IS NOT NULL
