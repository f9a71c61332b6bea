WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY total_views DESC) AS rank_by_views,
           rank() OVER (ORDER BY total_likes DESC) AS rank_by_likes,
           rank() OVER (ORDER BY total_comments DESC) AS rank_by_comments,
           rank() OVER (ORDER BY subscriber_count DESC) AS rank_by_subscribers
    FROM (${channel_standings})
)
SELECT *, (rank_by_views + rank_by_likes + rank_by_comments + rank_by_subscribers) / 4 AS mean_rank,
       rank() OVER (ORDER BY mean_rank) AS rank_of_day
FROM ranked
