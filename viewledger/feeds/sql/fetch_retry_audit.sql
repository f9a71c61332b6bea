SELECT feed, run_date, channel_id, page, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       last(http_status ORDER BY fetched_at, response_id) FILTER (http_status IS DISTINCT FROM 200)
           AS last_error,
       CASE WHEN bool_or(http_status = 200) THEN 'recovered'
            WHEN failures >= 3 THEN 'exhausted' ELSE 'pending' END AS outcome
FROM (${judged_responses})
GROUP BY feed, run_date, channel_id, page
HAVING failures > 0
