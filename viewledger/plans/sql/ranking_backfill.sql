WITH days AS (SELECT DISTINCT snapshot_date AS ranking_date FROM subscriber_log),
     known_videos AS (FROM days JOIN video_stats ON inserted_on <= ranking_date),
     known_log AS (FROM subscriber_log)
SELECT * FROM (${ranked_channels})
