WITH stored AS (
    SELECT video_id, count(*) AS n, max(view_count) AS views FROM video_stats GROUP BY ALL
), staged AS (
    SELECT *, (${publication_instant}) AS instant FROM staged_videos
)
SELECT row_id, run_date, video_id,
       CASE WHEN instant IS NULL THEN 'reject' WHEN n IS NULL THEN 'insert'
            WHEN instant < run_date - 7 THEN 'frozen' ELSE 'update' END AS action,
       coalesce(n, 0) AS stored_rows,
       CASE WHEN action = 'update' THEN view_count - views END AS view_change
FROM staged LEFT JOIN stored USING (video_id)
