SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY max(published_at) DESC, video_id))::INT
           AS recency,
       video_id, max(published_at) AS published_at
FROM video_stats
WHERE published_at IS NOT NULL
GROUP BY channel_id, video_id
QUALIFY recency <= 5
