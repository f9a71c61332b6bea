-- Named subqueries: the video table and the log after the run of 2025-03-01.
video_batches AS (FROM (${landed_videos}) WHERE run_date = DATE '2025-03-01'),
subscriber_batches AS (FROM (${landed_subscribers}) WHERE run_date = DATE '2025-03-01'),
known_videos AS (SELECT DATE '2025-03-01' AS ranking_date, * FROM (${merged_videos})),
known_log AS (${appended_log})
