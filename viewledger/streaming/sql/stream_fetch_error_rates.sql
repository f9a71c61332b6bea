SELECT feed, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status IN (403, 429)) AS throttled,
       count(*) FILTER (attempt > 1) AS retries, failures / responses AS failure_rate
FROM (${judged_responses})
GROUP BY feed, window_start
