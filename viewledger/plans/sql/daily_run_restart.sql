WITH ${tables_after_run},
videos AS (
    SELECT channel_id, count(*) AS n, count(*) FILTER (updated_on = ranking_date) AS refreshed,
           sum(view_count)::BIGINT AS views
    FROM known_videos GROUP BY ALL
), snapshots AS (
    SELECT channel_id, count(*) AS n FROM known_log GROUP BY ALL
), ranking AS (
    SELECT channel_id, count(*) AS n, min(rank_of_day) AS rank_of_day
    FROM (${ranked_channels}) GROUP BY ALL
)
SELECT channel_id, coalesce(videos.n, 0) AS video_rows, coalesce(refreshed, 0) AS refreshed_rows,
       coalesce(views, 0) AS total_views, coalesce(snapshots.n, 0) AS log_rows,
       coalesce(ranking.n, 0) AS ranking_rows, rank_of_day
FROM videos FULL JOIN snapshots USING (channel_id) FULL JOIN ranking USING (channel_id)
