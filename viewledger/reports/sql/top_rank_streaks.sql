WITH totals AS (
    SELECT published_at::DATE AS published_on, channel_id, sum(view_count) AS views
    FROM video_stats WHERE published_at IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL
), leaders AS (
    SELECT *, rank() OVER (PARTITION BY published_on ORDER BY views DESC) AS place
    FROM totals
    QUALIFY place <= ceil(count(*) OVER (PARTITION BY published_on) / 10)
), streaks AS (
    SELECT *,
           published_on - (row_number() OVER (PARTITION BY channel_id ORDER BY published_on))::INT
                  AS streak
    FROM leaders
)
SELECT channel_id, min(published_on) AS first_day, max(published_on) AS last_day,
       count(*) AS streak_days, min(place) AS best_rank
FROM streaks GROUP BY channel_id, streak
