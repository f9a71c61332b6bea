WITH offered AS (
    SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS milestone FROM staged_videos
)
SELECT DISTINCT ON (video_id, milestone) video_id, milestone, run_date AS reached_on, view_count
FROM offered
WHERE view_count >= milestone
ORDER BY run_date, view_count DESC
