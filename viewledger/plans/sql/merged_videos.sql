-- video_stats after merging the enclosing statement's video_batches, oldest first.
WITH readings AS (
    FROM (SELECT * REPLACE ((${publication_instant}) AS published_at) FROM video_batches)
    WHERE published_at IS NOT NULL
), all_rows AS (
    SELECT *, true AS was_stored FROM video_stats
    UNION ALL
    SELECT video_id, channel_id, channel_name, title, published_at, video_type, view_count,
           like_count, comment_count, duration_seconds, run_date, run_date, 'daily_etl', false
    FROM readings ANTI JOIN video_stats USING (video_id)
    QUALIFY run_date = min(run_date) OVER (PARTITION BY video_id)
), latest AS (
    SELECT DISTINCT ON (video_id) * FROM readings
    WHERE published_at >= run_date - 7
    ORDER BY run_date DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST
), refreshed AS (
    SELECT a.* REPLACE (if(l.video_id IS NULL, a.view_count, l.view_count) AS view_count,
                        if(l.video_id IS NULL, a.like_count, l.like_count) AS like_count,
                        if(l.video_id IS NULL, a.comment_count, l.comment_count) AS comment_count,
                        if(l.video_id IS NULL, a.updated_on, l.run_date) AS updated_on,
                        if(l.video_id IS NULL, a.writer, 'daily_etl') AS writer)
    FROM all_rows a
    LEFT JOIN latest l ON l.video_id = a.video_id AND (a.was_stored OR l.run_date > a.inserted_on)
)
SELECT * EXCLUDE (updated_on, inserted_on, writer, was_stored), duration_seconds < 60 AS is_short,
       ${engagement_ratios}, updated_on, inserted_on, writer
FROM refreshed
