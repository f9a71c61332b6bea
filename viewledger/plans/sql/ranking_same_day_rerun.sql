WITH first_pass AS (${daily_channel_ranking}),
     video_batches AS (FROM staged_videos WHERE run_date = DATE '2025-03-01'),
     subscriber_batches AS (FROM staged_subscribers WHERE run_date = DATE '2025-03-01'),
     known_videos AS (SELECT DATE '2025-03-01' AS ranking_date, * FROM (${merged_videos})),
     known_log AS (${appended_log})
SELECT *, 1 AS pass_no FROM first_pass
UNION ALL
SELECT *, 2 FROM (${stored_ranking}) ANTI JOIN first_pass USING (channel_id, ranking_date)
