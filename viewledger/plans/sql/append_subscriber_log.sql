WITH subscriber_batches AS (FROM staged_subscribers)
SELECT * FROM (${appended_log})
