-- Every item of a usable response; is_latest marks the answer that stands for its call.
WITH usable AS (
    SELECT * EXCLUDE (body, reason),
           response_id = max(response_id) OVER (PARTITION BY feed, run_date, channel_id, page)
               AS is_latest
    FROM (${judged_responses})
    WHERE reason IS NULL
)
SELECT * EXCLUDE (items), unnest(range(len(items)))::INTEGER AS position, unnest(items) AS item
FROM usable
