SELECT run_date, channel_id AS requested_id, item ->> '$.id' AS channel_id,
       item ->> '$.snippet.title' AS channel_name,
       CASE WHEN json_exists(item, '$.statistics.subscriberCount')
            THEN item ->> '$.statistics.subscriberCount' ELSE '0' END AS subscriber_count
FROM (${usable_items})
WHERE feed = 'channel' AND is_latest AND position = 0
