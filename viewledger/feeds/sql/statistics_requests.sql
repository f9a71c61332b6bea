WITH answers AS (
    SELECT DISTINCT run_date, channel_id, page, true AS answered
    FROM (${judged_responses})
    WHERE feed = 'statistics' AND reason IS NULL
)
SELECT run_date, channel_id, page, strftime(run_date - 7, '%Y-%m-%dT00:00:00Z') AS published_after,
       string_agg(video_id, ',' ORDER BY position) AS video_ids, count(*) AS id_count,
       count(answers.answered) > 0 AS answered
FROM (${read_listing_responses}) LEFT JOIN answers USING (run_date, channel_id, page)
GROUP BY run_date, channel_id, page
