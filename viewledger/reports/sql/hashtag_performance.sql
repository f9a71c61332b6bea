WITH words AS (
    SELECT channel_id, video_id, view_count,
           unnest(regexp_split_to_array(title, '[ \t\r\n]')) AS word
    FROM video_stats
), videos AS (
    SELECT lower(regexp_extract(word, '^#([\p{L}\p{Nd}_]+)', 1)) AS hashtag, channel_id, video_id,
           coalesce(max(view_count), 0) AS views
    FROM words WHERE hashtag <> '' GROUP BY ALL
), channels AS (
    SELECT hashtag, channel_id, count(*) AS n, sum(views) AS views FROM videos GROUP BY ALL
)
SELECT hashtag, sum(n)::BIGINT AS videos, count(*) AS channels, sum(views)::BIGINT AS total_views,
       first(channel_id ORDER BY views DESC, channel_id) AS top_channel_id
FROM channels GROUP BY hashtag
