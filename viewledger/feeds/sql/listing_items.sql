-- The fields of every usable listing item.
SELECT * EXCLUDE (item),
       coalesce(nullif(item ->> '$.video_id', ''), nullif(item ->> '$.id.videoId', '')) AS video_id,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.publishedAt' AS published_at,
       CASE WHEN json_exists(item, '$.snippet.liveBroadcastContent')
            THEN item ->> '$.snippet.liveBroadcastContent' ELSE 'none' END AS video_type
FROM (${usable_items})
WHERE feed = 'listing'
