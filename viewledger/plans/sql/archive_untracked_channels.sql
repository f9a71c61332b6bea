SELECT table_name, channel_id,
       count(*) FILTER (channel_id IN (FROM tracked_channels)) AS live_rows,
       count(*) FILTER (channel_id NOT IN (FROM tracked_channels)) AS archived_rows,
       max(written_on) AS last_written_on
FROM (SELECT 'video_stats' AS table_name, channel_id, updated_on AS written_on FROM video_stats
      UNION ALL
      SELECT 'subscriber_log', channel_id, inserted_on FROM subscriber_log)
GROUP BY table_name, channel_id
