WITH uploads AS (
    SELECT channel_id, date_trunc('week', published_at)::DATE AS week_start, count(*) AS n,
           sum(view_count) AS views, sum(like_count) AS likes, sum(comment_count) AS comments
    FROM video_stats WHERE published_at IS NOT NULL GROUP BY ALL
), audiences AS (
    SELECT channel_id, date_trunc('week', snapshot_date)::DATE AS week_start,
           arg_max(subscriber_count, snapshot_date) AS subscribers
    FROM (${daily_snapshots}) GROUP BY ALL
), weeks AS (
    SELECT channel_id, week_start, coalesce(n, 0) AS videos,
           coalesce(views, 0)::BIGINT AS total_views, coalesce(likes, 0)::BIGINT AS total_likes,
           coalesce(comments, 0)::BIGINT AS total_comments, subscribers
    FROM uploads FULL JOIN audiences USING (channel_id, week_start)
)
SELECT w.*, w.subscribers - a.subscribers AS subscriber_change
FROM weeks w LEFT JOIN audiences a
  ON a.channel_id = w.channel_id AND a.week_start = w.week_start - 7
