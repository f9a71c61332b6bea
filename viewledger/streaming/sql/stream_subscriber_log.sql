WITH subscriber_batches AS (FROM staged_subscribers)
SELECT channel_id, snapshot_date, channel_name, subscriber_count, run_date AS inserted_on
FROM (${valid_snapshots}) ANTI JOIN subscriber_log USING (channel_id, snapshot_date)
QUALIFY row_number() OVER (PARTITION BY channel_id, snapshot_date ORDER BY run_date, row_id) = 1
