SELECT feed, response_id, run_date, channel_id, reason
FROM (${judged_responses})
WHERE reason IS NOT NULL
