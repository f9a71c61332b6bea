SELECT channel_id, video_id, max(published_at)::DATE AS published_on, max(updated_on) AS updated_on,
       (max(updated_on) - published_on)::INTEGER AS days_followed, max(view_count) AS view_count
FROM video_stats
WHERE published_at IS NOT NULL
GROUP BY channel_id, video_id
HAVING published_on < DATE '2025-02-22' AND days_followed < 7
