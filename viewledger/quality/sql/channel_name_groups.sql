WITH RECURSIVE borne AS (
    SELECT channel_id, nullif(lower(trim(channel_name, ' ')), '') AS name FROM subscriber_log
    UNION
    SELECT channel_id, nullif(lower(trim(channel_name, ' ')), '') FROM video_stats
), reachable AS (
    SELECT channel_id, channel_id AS member FROM borne
    UNION
    SELECT r.channel_id, b.channel_id
    FROM reachable r JOIN borne a ON a.channel_id = r.member JOIN borne b ON b.name = a.name
)
SELECT channel_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
