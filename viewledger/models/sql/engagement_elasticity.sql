SELECT channel_id, count(*) AS videos,
       CASE WHEN count(DISTINCT view_count) < 3 THEN NULL
            WHEN count(DISTINCT like_count) = 1 THEN 0
            ELSE regr_slope(ln(like_count), ln(view_count)) END AS elasticity
FROM video_stats WHERE view_count > 0 AND like_count > 0
GROUP BY channel_id
