WITH listed AS (
    SELECT run_date, channel_id, video_id, count(*) AS n
    FROM (${read_listing_responses}) GROUP BY ALL
), measured AS (
    SELECT run_date, channel_id, video_id, count(*) AS n
    FROM (${read_statistics_responses}) GROUP BY ALL
)
SELECT run_date, channel_id, video_id, coalesce(listed.n, 0) AS listed_rows,
       coalesce(measured.n, 0) AS statistics_rows,
       CASE WHEN measured.n IS NULL THEN 'no_statistics'
            WHEN listed.n IS NULL THEN 'not_listed' ELSE 'unequal_repeats' END AS problem
FROM listed FULL JOIN measured USING (run_date, channel_id, video_id)
WHERE listed.n IS DISTINCT FROM measured.n
