WITH videos AS (
    SELECT 'video_stats' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT video_id) AS repeated_key,
           count(*) FILTER ((view_count >= 0 AND like_count >= 0 AND comment_count >= 0)
                            IS NOT TRUE) AS bad_count,
           count(*) FILTER (channel_id NOT IN (FROM tracked_channels)) AS untracked_channel,
           count(*) FILTER (published_at IS NULL) AS no_publication,
           count(*) FILTER (like_count > view_count) AS likes_above_views,
           count(*) FILTER (NOT EXISTS (
               FROM subscriber_log s
               WHERE s.channel_id = v.channel_id AND snapshot_date = updated_on
           )) AS no_snapshot
    FROM video_stats v
), snapshots AS (
    SELECT 'subscriber_log' AS table_name, count(*) AS checked_rows,
           count(*) - count(DISTINCT (channel_id, snapshot_date)) AS repeated_key,
           count(*) FILTER ((subscriber_count >= 0) IS NOT TRUE) AS bad_count,
           count(*) FILTER (channel_id NOT IN (FROM tracked_channels)) AS untracked_channel
    FROM subscriber_log
)
SELECT table_name, check_name, checked_rows, failed_rows FROM (
    UNPIVOT (FROM videos UNION ALL BY NAME FROM snapshots)
    ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME check_name VALUE failed_rows
)
