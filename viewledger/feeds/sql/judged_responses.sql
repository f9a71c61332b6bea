-- Every landed response with its feed, its items and the reason why it is unusable, if any.
WITH attempts AS (
    SELECT 'channel' AS feed, 1 AS page, * FROM channel_responses
    UNION ALL BY NAME SELECT 'listing' AS feed, * FROM listing_responses
    UNION ALL BY NAME SELECT 'statistics' AS feed, * FROM statistics_responses
), documents AS (
    SELECT *, try_cast(body AS JSON) AS document FROM attempts
)
SELECT * EXCLUDE (document), json_extract(document, '$.items[*]') AS items,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
            WHEN feed = 'channel' AND ((document ->> '$.items[0].id') IS NULL
                                       OR (document ->> '$.items[0].snippet') IS NULL
                                       OR (document ->> '$.items[0].statistics') IS NULL)
            THEN 'no_channel'
       END AS reason
FROM documents
