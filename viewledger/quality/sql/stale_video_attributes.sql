WITH latest AS (
    SELECT DISTINCT ON (video_id) * FROM staged_videos ORDER BY run_date DESC, row_id DESC
), compared AS (
    SELECT video_id, run_date AS seen_on,
           unnest(['channel_name', 'title', 'video_type', 'duration_seconds']) AS attribute,
           unnest([v.channel_name, v.title, v.video_type, v.duration_seconds::VARCHAR]) AS kept,
           unnest([l.channel_name, l.title, l.video_type, l.duration_seconds::VARCHAR])
               AS current_value
    FROM video_stats v JOIN latest l USING (video_id)
)
SELECT video_id, attribute, min(kept) AS stored_value, current_value,
       count(*) AS stale_rows, seen_on
FROM compared
WHERE current_value IS NOT NULL AND kept IS DISTINCT FROM current_value
GROUP BY ALL
