WITH rejected AS (
    SELECT row_id, run_date, video_id, coalesce(stored, staged) AS repaired_at,
           CASE WHEN stored IS NOT NULL THEN 'warehouse' WHEN staged IS NOT NULL THEN 'staging'
                ELSE 'none' END AS time_source
    FROM staged_videos
    LEFT JOIN (SELECT video_id, min(published_at) AS stored FROM video_stats GROUP BY ALL)
        USING (video_id)
    LEFT JOIN (SELECT video_id, min(published_at) AS staged FROM (${valid_readings}) GROUP BY ALL)
        USING (video_id)
    WHERE (${publication_instant}) IS NULL
), earlier AS (
    SELECT video_id, max(view_count) AS views_before FROM (${replay_video_batches}) GROUP BY ALL
), later AS (
    WITH video_batches AS (
        SELECT s.* REPLACE (
            coalesce(strftime(repaired_at, '%Y-%m-%dT%H:%M:%S.%fZ'), published_at) AS published_at)
        FROM staged_videos s LEFT JOIN rejected USING (row_id)
    )
    SELECT video_id, max(view_count) AS views_after FROM (${merged_videos}) GROUP BY ALL
)
SELECT row_id, run_date, video_id, repaired_at AS published_at, time_source, views_before,
       views_after
FROM rejected LEFT JOIN earlier USING (video_id) LEFT JOIN later USING (video_id)
