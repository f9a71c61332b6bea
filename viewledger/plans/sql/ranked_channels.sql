-- The ranking of the enclosing statement's known_videos, which carry a ranking_date, and known_log.
WITH totals AS (
    SELECT ranking_date, channel_id, channel_name, sum(view_count)::BIGINT AS total_views,
           sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
           count(*) AS total_videos
    FROM known_videos
    WHERE published_at >= ranking_date - 7
    GROUP BY ALL
), measured AS (
    SELECT t.*, coalesce(s.subscriber_count, 0)::BIGINT AS subscriber_count
    FROM totals t
    LEFT JOIN known_log s ON s.channel_id = t.channel_id AND s.snapshot_date = t.ranking_date
), ranked AS (
    SELECT *, rank() OVER (one_day ORDER BY total_views DESC NULLS FIRST) AS rank_by_views,
           rank() OVER (one_day ORDER BY total_likes DESC NULLS FIRST) AS rank_by_likes,
           rank() OVER (one_day ORDER BY total_comments DESC NULLS FIRST) AS rank_by_comments,
           rank() OVER (one_day ORDER BY subscriber_count DESC) AS rank_by_subscribers
    FROM measured
    WINDOW one_day AS (PARTITION BY ranking_date)
)
SELECT *, rank() OVER (
    PARTITION BY ranking_date
    ORDER BY rank_by_views + rank_by_likes + rank_by_comments + rank_by_subscribers DESC
) AS rank_of_day
FROM ranked
