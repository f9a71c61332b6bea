WITH days AS (
    SELECT channel_id, snapshot_date, max(channel_name) AS channel_name
    FROM subscriber_log WHERE channel_name IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY channel_id, channel_name ORDER BY snapshot_date)
                  AS run
    FROM days
), runs AS (
    SELECT channel_id, channel_name, min(snapshot_date) AS valid_from, count(*) AS logged_days
    FROM islands GROUP BY channel_id, channel_name, run
)
SELECT channel_id, (row_number() OVER in_time)::INTEGER AS version_no, channel_name, valid_from,
       lead(valid_from) OVER in_time AS valid_to, logged_days
FROM runs
WINDOW in_time AS (PARTITION BY channel_id ORDER BY valid_from)
