-- subscriber_log after appending the enclosing statement's subscriber_batches, oldest first.
SELECT * FROM subscriber_log
UNION ALL
SELECT channel_id, channel_name, snapshot_date, subscriber_count, run_date, 'daily_etl'
FROM (${valid_snapshots}) ANTI JOIN subscriber_log USING (channel_id, snapshot_date)
QUALIFY run_date = min(run_date) OVER (PARTITION BY channel_id, snapshot_date)
