WITH known_videos AS (SELECT DATE '2025-03-01' AS ranking_date, * FROM video_stats),
     known_log AS (FROM subscriber_log)
SELECT * FROM (${stored_ranking})
