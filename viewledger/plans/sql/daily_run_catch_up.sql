-- Each landed day is ranked from the tables as they stand after all batches up to that day.
WITH days AS (SELECT DISTINCT run_date AS run_day FROM (${judged_responses})),
     all_videos AS MATERIALIZED (${landed_videos}),
     all_subscribers AS MATERIALIZED (${landed_subscribers})
SELECT ranking.*
FROM days, LATERAL (
    WITH video_batches AS (FROM all_videos WHERE run_date <= days.run_day),
         subscriber_batches AS (FROM all_subscribers WHERE run_date <= days.run_day),
         known_videos AS (SELECT days.run_day AS ranking_date, * FROM (${merged_videos})),
         known_log AS (${appended_log})
    SELECT * FROM (${stored_ranking})
) ranking
