-- A channel's tier is the length of the longest chain of dominating channels that ends in it.
WITH RECURSIVE standings AS (${channel_standings}), dominates AS (
    SELECT a.channel_id AS better, b.channel_id AS worse
    FROM standings a JOIN standings b
      ON a.total_views >= b.total_views AND a.total_likes >= b.total_likes
     AND a.total_comments >= b.total_comments AND a.subscriber_count >= b.subscriber_count
    WHERE a.total_views > b.total_views OR a.total_likes > b.total_likes
       OR a.total_comments > b.total_comments OR a.subscriber_count > b.subscriber_count
), chains AS (
    SELECT channel_id, 1 AS links FROM standings
    UNION
    SELECT worse, links + 1 FROM chains JOIN dominates ON better = channel_id WHERE links <= 5
)
SELECT standings.*, max(links) AS tier
FROM standings JOIN chains USING (channel_id)
GROUP BY ALL
HAVING tier <= 5
